"""How loans, customers and payments change over time: reports over all deliveries, not just the newest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.numeric import dec
from bankmart.operators.snapshot import RECORD_ORDER, newest_per_key
from bankmart.plans.gold import CURRENT_KEYS, Gold, candidates
from bankmart.plans.history import CUSTOMER_TRACKED
from bankmart.sources.records import Feed


def loan_status_transitions(feed: Feed) -> DataFrame:
    """How often loans went from one status to another between deliveries, and what they owed then.

    A loan that keeps its status counts as moving from it to itself, so the
    shares of each ``from_status`` add up to 1.  Loans delivered once add nothing.
    """
    loan, ties = CURRENT_KEYS["loans"]
    deliveries = newest_per_key(candidates(feed, "loans"), [loan, "rec_id"], ties)
    oldest_first = Window.partitionBy(loan).orderBy(*RECORD_ORDER)
    steps = deliveries.select(
        F.lag("loan_status").over(oldest_first).alias("from_status"), F.col("loan_status").alias("to_status"),
        "loan_outstanding_balance", F.row_number().over(oldest_first).alias("delivery")).where("delivery > 1")
    moves = steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.sum(dec("loan_outstanding_balance")).cast("double").alias("outstanding"))
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_status")))


def history_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The version of each customer that was valid at the end of ``day``."""
    begun = history.where(F.col("valid_from") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))
    return newest_per_key(begun, ["customer_id"], order=["version"]).select(
        "customer_id", "version", *CUSTOMER_TRACKED, "valid_from")


def unusual_transactions(gold: Gold, lookback: int = 365, min_history: int = 3, factor: float = 10) -> DataFrame:
    """Transactions over ``factor`` times the customer's average of the ``lookback`` days before.

    Amounts are summed per customer and day first, so the window over a
    customer holds one row per day however many transactions there are.
    """
    transactions = gold.fact_transactions.select("transaction_id", "customer_id", "transaction_date", "amount").dropna()
    days = transactions.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(dec("amount")).alias("total"))
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-lookback, -1)
    usual = days.select("customer_id", "transaction_date", F.sum("n").over(before).alias("history"),
                        F.sum("total").over(before).cast("double").alias("total")).where(F.col("history") >= min_history)
    return (transactions.join(usual, ["customer_id", "transaction_date"])
            .withColumn("usual_amount", F.col("total") / F.col("history"))
            .where(F.col("amount") > factor * F.col("usual_amount"))
            .select("transaction_id", "customer_id", "transaction_date", "amount", "history", "usual_amount"))


def transactions_with_history(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Every transaction with the version of its customer that was valid at the end of its day.

    Transactions older than all versions take the first, and ``before_history``
    says so.  Versions are looked up once per customer and day, and the final
    join has the day in its key, so a busy customer is spread over its days.
    """
    at = F.struct("version", "risk_rating", "customer_segment", "credit_score", "kyc_status")
    begun = history.groupBy("customer_id", F.to_date("valid_from").alias("day")).agg(F.max_by(at, "version").alias("begun"))
    days = transactions.select("customer_id", F.col("transaction_date").alias("day")).dropna().distinct()
    until = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = history.where("version = 1").select("customer_id", at.alias("first"))
    valid = (days.join(begun, ["customer_id", "day"], "full").withColumn("valid", F.last("begun", ignorenulls=True).over(until))
             .join(first, "customer_id").select(
                 "customer_id", F.col("day").alias("transaction_date"), F.coalesce("valid", "first").alias("held"),
                 F.col("valid").isNull().alias("before_history")))
    return transactions.join(valid, ["customer_id", "transaction_date"], "left").select(
        "transaction_id", "customer_id", "transaction_date", "amount", "held.version", "before_history",
        "held.risk_rating", "held.customer_segment", "held.credit_score", "held.kyc_status")
