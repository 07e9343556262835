"""What the current loan book will bring in, month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.plans.gold import current
from bankmart.sources.records import Feed

#: A balance below half a cent is repaid.
REPAID = 0.005
AT_RISK = ("Defaulted", "Delinquent")


def loan_repayment_forecast(feed: Feed, last_month: dt.date = dt.date(2059, 12, 1)) -> DataFrame:
    """Interest, principal and remaining balance of all loans per month until ``last_month``, at-risk loans apart.

    Each loan pays its instalment once a month from the month of its next
    payment.  The balance after any number of payments follows from the annuity
    formula, so months don't depend on each other; a loan's months are added
    up where they arise and never shuffled one by one.
    """
    loans = current(feed, "loans").select(
        F.coalesce(F.col("loan_status").isin(*AT_RISK), F.lit(False)).alias("at_risk"),
        F.trunc("loan_next_payment_date", "month").alias("first"), F.col("loan_outstanding_balance").alias("owed"),
        F.col("loan_emi_amount").alias("instalment"), (F.col("loan_interest_rate") / 1200).alias("rate"),
    ).where((F.col("owed") >= REPAID) & (F.col("instalment") > 0) & (F.col("rate") >= 0) & (F.col("first") <= F.lit(last_month)))
    months = F.months_between(F.lit(last_month), "first") + 1
    payments = F.ceil(F.least(months, _payments() + 1))
    due = loans.withColumn("paid", F.explode(F.sequence(F.lit(0), payments.cast("int") - 1)))
    due = due.withColumn("before", F.col("owed") - _repaid_after("paid")).where(F.col("before") >= REPAID)
    due = due.withColumn("interest", F.col("before") * F.col("rate"))
    due = due.withColumn("principal", F.least("instalment", F.col("before") + F.col("interest")) - F.col("interest"))
    after = F.col("before") - F.col("principal")
    return due.groupBy(F.add_months("first", F.col("paid")).alias("due_month"), "at_risk").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("interest").alias("interest"), F.sum("principal").alias("principal"),
        F.sum(F.when(after < REPAID, 0.0).otherwise(after)).alias("remaining"))


def _repaid_after(paid: str) -> Column:
    """How far the balance has fallen after so many payments; it rises if instalments don't cover the interest."""
    growth = F.expm1(F.col(paid) * F.log1p("rate"))
    return F.coalesce(growth * (F.try_divide("instalment", "rate") - F.col("owed")), F.col(paid) * F.col("instalment"))


def _payments() -> Column:
    """After how many payments a loan is repaid; missing if it never is."""
    covered = F.log1p(-F.col("rate") * F.col("owed") / F.col("instalment"))
    return F.when(F.col("rate") == 0, F.col("owed") / F.col("instalment")).otherwise(-F.try_divide(covered, F.log1p("rate")))
