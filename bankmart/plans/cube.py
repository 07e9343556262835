"""One small table that answers every chart of the dashboard for any filter choice.

Counts and sums are kept per chart, category, customer segment, risk rating and
region.  They add up, so a filter picks rows of the stored table and sums them,
without reading customers or facts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.numeric import MONEY, dec
from bankmart.plans.gold import Gold
from bankmart.plans.insights import aml_band

FILTERS = ["customer_segment", "risk_rating", "region"]
INCOME_STEP = 10000


def _charts(rows: DataFrame, charts: dict[str, Column]) -> DataFrame:
    """Count and sum ``rows`` (``items``, ``amount``) once for every chart; each is given by its category."""
    opened = rows.select(*FILTERS, "items", "amount", F.inline(F.array(*[
        F.struct(F.lit(chart).alias("chart"), category.cast("string").alias("category")) for chart, category in charts.items()])))
    return opened.groupBy("chart", "category", *FILTERS).agg(F.sum("items").alias("items"), F.sum("amount").cast("double").alias("amount"))


def dashboard_cube(gold: Gold) -> DataFrame:
    """Items and amounts of every chart by category, segment, rating and region.

    Customers count as one item without an amount.  Accounts, loans and
    transactions count for their customer's segment, rating and region; those
    of unknown customers are left out.
    """
    regions = gold.dim_branch.select(F.col("branch_id").alias("primary_branch_id"), "region")
    customers = gold.dim_customer.join(regions, "primary_branch_id", "left").select(
        "customer_id", *FILTERS, "credit_score", "annual_income", "employment_status", "kyc_status", aml_band().alias("aml_band"))
    sides = customers.select("customer_id", *FILTERS, "aml_band")

    def of(fact: DataFrame, amount: str, *categories: Column | str) -> DataFrame:
        """A fact by customer and category, so that a customer with very many rows is few rows in the join."""
        per = fact.groupBy("customer_id", *categories).agg(F.count(F.lit(1)).alias("items"), F.sum(dec(amount)).alias("amount"))
        return per.join(sides, "customer_id")

    month = F.date_format("transaction_date", "yyyy-MM").alias("month")
    payments = of(gold.fact_transactions, "amount", "channel", month, F.coalesce(F.col("status") == "Failed", F.lit(False)).alias("failed"))
    parts = [
        _charts(customers.select("*", F.lit(1).alias("items"), F.lit(None).cast(MONEY).alias("amount")), {
            "credit_score": F.col("credit_score").cast("bigint"),
            "income": (F.floor(F.col("annual_income") / INCOME_STEP) * INCOME_STEP).cast("bigint"),
            "employment_status": F.col("employment_status"), "kyc_status": F.col("kyc_status")}),
        _charts(of(gold.fact_account_balances, "current_balance"), {"aum": F.lit(None), "aml_band": F.col("aml_band")}),
        _charts(of(gold.fact_loans, "outstanding_balance", "loan_type", "loan_status"),
                {"loan_type": F.col("loan_type"), "loan_status": F.col("loan_status")}),
        _charts(payments, {"channel": F.col("channel"), "month": F.col("month")}),
        _charts(payments.where("failed"), {"failed_month": F.col("month")}),
    ]
    cube = parts[0]
    for part in parts[1:]:
        cube = cube.unionByName(part)
    return cube.select("chart", "category", *FILTERS, F.col("items").cast("bigint").alias("items"), "amount")


def chart(cube: DataFrame, name: str, segments: Sequence[str] | None = None, ratings: Sequence[str] | None = None,
          regions: Sequence[str] | None = None) -> DataFrame:
    """One chart (``category``, ``items``, ``amount``) for a filter choice, from the cube alone; None is no limit."""
    rows = cube.where(F.col("chart") == name)
    for column, chosen in zip(FILTERS, (segments, ratings, regions)):
        if chosen is not None:
            rows = rows.where(F.col(column).isin(list(chosen)))
    return rows.groupBy("category").agg(F.sum("items").alias("items"), F.sum("amount").alias("amount"))
