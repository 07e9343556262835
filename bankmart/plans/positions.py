"""The bank's position at every month end, as the deliveries up to then showed it.

Nothing is recomputed per month.  Each account or loan is a chain of versions,
at most one per month; a version counts from its month until the month of the next one.  So
it is added to its month's change and taken off the later month's, and the
position is the running total of all changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.numeric import dec
from bankmart.operators.snapshot import newest_per_key

NON_PERFORMING = ("Defaulted", "Delinquent")


def _changes(versions: DataFrame, key: str, count: str, amounts: dict[str, Column]) -> DataFrame:
    """What each month adds to ``count`` and to every amount, with the number of its values (``{name}_n``)."""
    ends = F.lead("month_end").over(Window.partitionBy(key).orderBy("month_end"))
    rows = versions.select("month_end", ends.alias("until"), *[dec(value).alias(name) for name, value in amounts.items()])
    signed = rows.select(*amounts, F.inline(F.array(
        F.struct(F.col("month_end"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month_end"), F.lit(-1).alias("sign")),
    ))).where("month_end IS NOT NULL")
    totals = [F.sum("sign").alias(count)]
    for name in amounts:
        totals += [F.sum(F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name))).alias(name),
                   F.sum(F.when(F.col(name).isNotNull(), F.col("sign"))).alias(f"{name}_n")]
    return signed.groupBy("month_end").agg(*totals)


def month_end_position(customers: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Customers, deposits and the loan book at the end of every month, from the first delivery's to the last one's.

    Takes the customer, account and loan records of all deliveries.  An account
    or loan stands as its newest delivery up to that day showed it.  Sums are
    exact and missing where no value is known.
    """
    records = customers.select("rec_id", "src_ts", "src_file", F.last_day("src_ts").alias("month_end")).dropDuplicates(["rec_id"])

    def versions(children: DataFrame, key: str) -> DataFrame:
        """The newest row of every key in every month; of several in one record the greatest."""
        return newest_per_key(children.join(records, "rec_id"), [key, "month_end"], children.columns)

    first = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(F.last_day("src_ts")).alias("month_end"))
    failing = F.when(F.col("loan_status").isin(*NON_PERFORMING), F.col("outstanding_balance"))
    changes = [
        first.groupBy("month_end").agg(F.count(F.lit(1)).alias("customers")),
        _changes(versions(accounts, "account_id"), "account_id", "accounts", {"deposits": F.col("current_balance")}),
        _changes(versions(loans, "loan_id"), "loan_id", "loans", {"outstanding": F.col("outstanding_balance"), "npl_outstanding": failing}),
    ]
    span = customers.agg(F.trunc(F.min("src_ts"), "month").alias("a"), F.trunc(F.max("src_ts"), "month").alias("b")).where("a IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month")).select(F.last_day("month").alias("month_end"))
    for change in changes:
        months = months.join(change, "month_end", "left")
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)  # one row per month

    def count(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint")

    def amount(name: str) -> Column:
        return F.when(count(f"{name}_n") > 0, F.sum(name).over(so_far).cast("double")).alias(name)

    totals = months.select("month_end", count("customers").alias("customers"), count("accounts").alias("accounts"), amount("deposits"),
                           count("loans").alias("loans"), amount("outstanding"), amount("npl_outstanding"))
    return totals.withColumn("npl_ratio", F.when(F.col("outstanding") != 0, F.col("npl_outstanding") / F.col("outstanding")))
