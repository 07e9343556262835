"""Customer, compliance, fraud, loan-book and calendar reports.

Like the views in :mod:`bankmart.plans.reports`, each function is a single
lazy plan over the gold tables.  Facts are aggregated to the customer or
branch before any join, stacked category columns are counted in one pass, and
grand totals come from a ``rollup``, a scalar subquery or a join on a small
per-dimension total,
never from a single-partition window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.numeric import is_true
from bankmart.plans import reports
from bankmart.plans.gold import Gold, current


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def _count_if(cond: Column) -> Column:
    """Conditional count that is 0 over no rows."""
    return F.count(F.when(cond, F.lit(1)))


# -- one row per customer -------------------------------------------------------

def customer_360(gold: Gold) -> DataFrame:
    """Each current customer with their current accounts, loans, cards and activity."""
    acc = gold.fact_account_balances.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("current_balance").alias("deposits"))
    loans = gold.fact_loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("outstanding_balance").alias("outstanding"))
    cards = gold.fact_cards.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("current_balance").alias("card_balance"))
    txns = gold.fact_transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("txn_volume"),
        F.max("transaction_date").alias("last_txn_date"))
    out = gold.dim_customer.select("customer_id")
    for part in (acc, loans, cards, txns):
        out = out.join(part, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "customer_id",
        F.coalesce("accounts", zero).alias("accounts"), "deposits",
        F.coalesce("loans", zero).alias("loans"), "outstanding",
        F.coalesce("cards", zero).alias("cards"), "card_balance",
        F.coalesce("transactions", zero).alias("transactions"), "txn_volume", "last_txn_date",
    )


def kyc_refresh_due(gold: Gold, as_of: str | dt.date = "2025-01-01", horizon_days: int = 90) -> DataFrame:
    """Current customers whose KYC has expired or expires within the horizon."""
    d = gold.dim_customer
    as_of_c = _date(as_of)
    expiry = F.col("kyc_expiry_date")
    reason = (F.when((F.col("kyc_status") == "Expired") | (expiry < as_of_c), F.lit("expired"))
              .when(expiry < F.date_add(as_of_c, horizon_days), F.lit("expiring")))
    return (d.select("customer_id", "kyc_status", "kyc_expiry_date",
                     F.datediff(expiry, as_of_c).cast("int").alias("days_left"),
                     reason.alias("reason"), "risk_rating")
            .where(F.col("reason").isNotNull()))


def fraud_review_queue(gold: Gold) -> DataFrame:
    """Flagged, not yet reviewed transactions, largest amounts first."""
    pending = gold.fact_transactions.where(is_true("fraud_is_flagged") & ~is_true("fraud_reviewed"))
    ratings = gold.dim_customer.select("customer_id", "risk_rating")
    return (pending.join(ratings, "customer_id", "left")
            .select("transaction_id", "customer_id", "amount", "transaction_date",
                    F.coalesce("fraud_flag_reason", F.lit("Unspecified")).alias("reason"), "risk_rating")
            .orderBy(F.col("amount").desc_nulls_first(), F.col("transaction_id").asc()))


def dormant_accounts(gold: Gold, as_of: str | dt.date = "2025-01-01", days: int = 365) -> DataFrame:
    """Active accounts with no activity for more than ``days`` before ``as_of``."""
    as_of_c = _date(as_of)
    a = gold.fact_account_balances
    return (a.where((F.col("account_status") == "Active")
                    & (F.col("last_activity_date") < F.date_sub(as_of_c, days)))
            .select("account_id", "customer_id", "last_activity_date",
                    F.datediff(as_of_c, F.col("last_activity_date")).cast("int").alias("days_inactive"),
                    "current_balance"))


def settlement_lag(gold: Gold) -> DataFrame:
    """Days from transaction to settlement per processor, completed transactions only."""
    t = gold.fact_transactions.where(
        (F.col("status") == "Completed") & F.col("transaction_date").isNotNull()
        & F.col("settlement_date").isNotNull())
    lag = F.datediff("settlement_date", "transaction_date")
    return (t.withColumn("lag", lag).groupBy("processor").agg(
        F.count(F.lit(1)).alias("txns"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        (_count_if(F.col("lag") == 0) / F.count(F.lit(1))).alias("same_day_share"),
    ))


def loan_delinquency_buckets(gold: Gold) -> DataFrame:
    """Loan book by missed-payment bucket with each bucket's share of outstanding."""
    m = F.col("missed_payments")
    bucket = (F.when(m.isNull(), "unknown").when(m == 0, "0").when(m.between(1, 2), "1-2")
              .when(m.between(3, 5), "3-5").when(m >= 6, "6+").otherwise("unknown"))
    loans = gold.fact_loans
    per = loans.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("outstanding_balance").alias("outstanding"))
    total = per.agg(F.sum("outstanding")).scalar()
    return per.select("bucket", "loans", "outstanding", F.try_divide("outstanding", total).alias("share"))


# -- calendar ---------------------------------------------------------------------

def dim_date(gold: Gold) -> DataFrame:
    """One row per calendar date from the first to the last transaction date."""
    bounds = gold.fact_transactions.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    days = (bounds.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("date_key")))
    dow = (F.weekday("date_key") + 1).cast("int")
    return days.select(
        "date_key",
        F.year("date_key").cast("int").alias("year"),
        F.quarter("date_key").cast("int").alias("quarter"),
        F.month("date_key").cast("int").alias("month"),
        F.dayofmonth("date_key").cast("int").alias("day"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


# -- portfolio -------------------------------------------------------------------

FILTER_GOLD_DEFAULTS = (("Mass Market", "Affluent"), ("High", "Medium"), ("Northeast", "West"))


def filter_customers(gold: Gold, segments: Sequence[str] | None = None, ratings: Sequence[str] | None = None,
                     regions: Sequence[str] | None = None) -> DataFrame:
    """Current customers restricted by segment, risk rating and branch region (None: no limit)."""
    c = gold.dim_customer
    if segments is not None:
        c = c.where(F.col("customer_segment").isin(list(segments)))
    if ratings is not None:
        c = c.where(F.col("risk_rating").isin(list(ratings)))
    if regions is not None:
        branches = (gold.dim_branch.where(F.col("region").isin(list(regions)))
                    .select(F.col("branch_id").alias("primary_branch_id")))
        c = c.join(branches, "primary_branch_id", "left_semi")
    return c


class FilteredGold:
    """Gold restricted to customers that pass the filters, usable by any report.

    The customer dimension is filtered; every fact keeps only rows of those
    customers (a semi-join), and the branch dimension keeps only branches in
    the chosen regions.
    """

    def __init__(self, gold: Gold, segments: Sequence[str] | None = None, ratings: Sequence[str] | None = None,
                 regions: Sequence[str] | None = None):
        self.dim_customer = filter_customers(gold, segments, ratings, regions)
        ids = self.dim_customer.select("customer_id")
        self.dim_branch = (gold.dim_branch if regions is None
                           else gold.dim_branch.where(F.col("region").isin(list(regions))))
        self.dim_product = gold.dim_product
        for name in ("fact_account_balances", "fact_transactions", "fact_loans", "fact_cards"):
            if hasattr(gold, name):  # stored gold has no card fact
                setattr(self, name, getattr(gold, name).join(ids, "customer_id", "left_semi"))


def filter_gold_kpis(gold: Gold, segments: Sequence[str] | None = FILTER_GOLD_DEFAULTS[0],
                     ratings: Sequence[str] | None = FILTER_GOLD_DEFAULTS[1],
                     regions: Sequence[str] | None = FILTER_GOLD_DEFAULTS[2]) -> DataFrame:
    """Bank summary over the customers that pass the filters, and their facts."""
    k = reports.kpi_summary(FilteredGold(gold, segments, ratings, regions))
    return k.select("total_customers", "total_accounts", "total_deposit_balance", "total_transactions",
                    "total_transaction_volume", "total_loans", "total_loan_outstanding", "avg_credit_score",
                    "flagged_transactions")


def aum_by_region(gold: Gold) -> DataFrame:
    """Deposit balances per branch region, and one bank-wide row even when there are no accounts."""
    regions = gold.dim_branch.select("branch_id", "region")
    per_region = gold.fact_account_balances.join(regions, "branch_id", "left").groupBy("region").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("current_balance").alias("total_balance"))
    total = per_region.agg(F.coalesce(F.sum("accounts"), F.lit(0)).alias("accounts"), F.sum("total_balance").alias("total_balance"))
    return per_region.select(F.lit("region").alias("level"), "region", "accounts", "total_balance").unionByName(
        total.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("region"), "accounts", "total_balance"))


def npl_ratio(gold: Gold) -> DataFrame:
    """Non-performing share of the loan book by outstanding balance."""
    npl = F.col("loan_status").isin("Defaulted", "Delinquent")
    out = gold.fact_loans.agg(
        _count_if(npl).alias("npl_loans"),
        F.sum(F.when(npl, F.col("outstanding_balance"))).alias("npl_outstanding"),
        F.sum("outstanding_balance").alias("total_outstanding"),
    )
    ratio = F.when(F.col("total_outstanding") != 0, F.col("npl_outstanding") / F.col("total_outstanding"))
    return out.select("npl_loans", "npl_outstanding", "total_outstanding", ratio.alias("npl_ratio"))


def income_histogram(gold: Gold, width: int = 10000) -> DataFrame:
    bucket = (F.floor(F.col("annual_income") / F.lit(width)) * F.lit(width)).cast("double")
    return (gold.dim_customer.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("bucket").asc_nulls_last()))


def category_mix(gold: Gold) -> DataFrame:
    """Count and share of customers by segment, employment and KYC status, and of transactions by channel."""
    cust = gold.dim_customer.selectExpr(
        "stack(3, 'customer_segment', customer_segment, 'employment_status', employment_status, "
        "'kyc_status', kyc_status) AS (dimension, value)")
    txn = gold.fact_transactions.select(F.lit("channel").alias("dimension"), F.col("channel").alias("value"))
    stacked = cust.unionByName(txn)
    counts = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("dimension").agg(F.sum("cnt").alias("_total"))
    return counts.join(totals, "dimension").select(
        "dimension", "value", "cnt", (F.col("cnt") / F.col("_total")).alias("share"))


def rate_vs_amount(gold: Gold) -> DataFrame:
    """Loans binned by order of magnitude of amount and by whole percent of rate."""
    amount_bin = F.when(F.col("loan_amount") > 0, F.floor(F.log10("loan_amount"))).cast("bigint")
    rate_bin = F.floor("interest_rate").cast("bigint")
    return gold.fact_loans.groupBy(amount_bin.alias("amount_bin"), rate_bin.alias("rate_bin")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg("interest_rate").alias("avg_rate"),
        F.sum("loan_amount").alias("total_amount"))


def failed_txn_trend(gold: Gold, status: str = "Failed") -> DataFrame:
    failed = F.col("status") == status
    return gold.fact_transactions.groupBy(F.trunc("transaction_date", "month").alias("txn_month")).agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(failed).alias("failed"),
        F.sum(F.when(failed, F.col("amount"))).alias("failed_amount"),
    ).withColumn("failed_share", F.col("failed") / F.col("total"))


AML_BANDS = (("0-20", 0, 20), ("20-40", 20, 40), ("40-60", 40, 60), ("60-80", 60, 80))


def aml_band() -> F.Column:
    """The band of ``aml_risk_score``; missing for scores outside 0 to 100."""
    s = F.col("aml_risk_score")
    band = None
    for label, lo, hi in AML_BANDS:
        cond = (s >= lo) & (s < hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return band.when((s >= 80) & (s <= 100), "80-100")


def aml_exposure(gold: Gold) -> DataFrame:
    """Customers and their deposit balances per band of AML risk score."""
    deposits = gold.fact_account_balances.groupBy("customer_id").agg(F.sum("current_balance").alias("dep"))
    per = gold.dim_customer.select("customer_id", aml_band().alias("band")).join(deposits, "customer_id", "left")
    return per.groupBy("band").agg(F.count(F.lit(1)).alias("customers"), F.sum("dep").alias("deposits"))


def credit_risk_matrix(gold: Gold) -> DataFrame:
    """Customers by credit tier (rows) and risk rating (columns)."""
    s = F.col("credit_score")
    tier = (F.when(s < 580, "Poor").when(s < 670, "Fair").when(s < 740, "Good")
            .when(s < 800, "Very Good").when(s >= 800, "Exceptional"))
    r = F.col("risk_rating")
    return gold.dim_customer.groupBy(tier.alias("tier")).agg(
        _count_if(r == "High").alias("high"),
        _count_if(r == "Medium").alias("medium"),
        _count_if(r == "Low").alias("low"),
        _count_if(r.isNull() | ~r.isin("High", "Medium", "Low")).alias("other"),
    )


# -- consistency checks on current rows ---------------------------------------------

def summary_reconciliation(gold: Gold) -> DataFrame:
    """Current customers whose declared account, loan and card totals differ from the delivered rows."""
    cur = gold.current_customers.select("customer_id", "rec_id", "total_accounts", "total_loans",
                                        "total_credit_cards")
    ids = cur.select("rec_id")
    feed = gold.feed

    def actual(children: DataFrame, alias: str) -> DataFrame:
        return (children.join(ids, "rec_id", "left_semi").dropDuplicates()
                .groupBy("rec_id").agg(F.count(F.lit(1)).alias(alias)))

    out = cur
    for children, alias in ((feed.accounts, "actual_accounts"), (feed.loans, "actual_loans"),
                            (feed.cards, "actual_cards")):
        out = out.join(actual(children, alias), "rec_id", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "customer_id",
        F.col("total_accounts").alias("declared_accounts"), F.coalesce("actual_accounts", zero).alias("actual_accounts"),
        F.col("total_loans").alias("declared_loans"), F.coalesce("actual_loans", zero).alias("actual_loans"),
        F.col("total_credit_cards").alias("declared_cards"), F.coalesce("actual_cards", zero).alias("actual_cards"),
    )
    differs = None
    for kind in ("accounts", "loans", "cards"):
        d, a = F.col(f"declared_{kind}"), F.col(f"actual_{kind}")
        c = d.isNull() | (d != a)
        differs = c if differs is None else differs | c
    return out.where(differs)


def beneficiary_share_check(gold: Gold) -> DataFrame:
    """Current accounts whose beneficiary shares do not add up to 100 percent."""
    a = gold.current_accounts.select("account_id", "customer_id", "beneficiaries")
    pct = "b.beneficiary_percentage"
    shares = F.expr(f"filter(beneficiaries, b -> {pct} IS NOT NULL)")
    total = F.when(F.size(shares) > 0, F.expr(f"aggregate(filter(beneficiaries, b -> {pct} IS NOT NULL), "
                                             f"CAST(0 AS DOUBLE), (acc, b) -> acc + {pct})"))
    has_null = F.expr(f"exists(beneficiaries, b -> {pct} IS NULL)")
    out = a.where(F.col("beneficiaries").isNotNull() & (F.size("beneficiaries") > 0)).select(
        "account_id", "customer_id", F.size("beneficiaries").cast("bigint").alias("beneficiaries"),
        total.alias("share_total"), has_null.alias("_has_null"))
    return out.where(F.col("_has_null") | (F.abs(F.col("share_total") - F.lit(100.0)) > 0.01)).drop("_has_null")


def card_over_limit(gold: Gold) -> DataFrame:
    """Current credit cards whose balance exceeds the credit limit."""
    c = gold.fact_cards
    return (c.where(F.col("current_balance").isNotNull() & F.col("credit_limit").isNotNull()
                    & (F.col("current_balance") > F.col("credit_limit")))
            .select("card_id", "customer_id", "branch_id", "credit_limit", "current_balance",
                    (F.col("current_balance") - F.col("credit_limit")).alias("excess")))


def credit_card_utilisation(gold: Gold) -> DataFrame:
    """Balances against limits of current credit cards, per branch and rewards tier."""
    return utilisation(current(gold.feed, "cards").selectExpr(
        "primary_branch_id AS branch_id", "card_rewards_tier AS rewards_tier",
        "card_current_balance AS current_balance", "card_credit_limit AS credit_limit"))


def utilisation(cards: DataFrame) -> DataFrame:
    """Card counts, balances and limits per branch and rewards tier, with the share of the limit in use.

    The percentage covers the cards that have both figures.
    """
    both = F.col("current_balance").isNotNull() & F.col("credit_limit").isNotNull()
    return cards.groupBy("branch_id", "rewards_tier").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("current_balance").alias("total_balance"),
        F.sum("credit_limit").alias("total_limit"),
        F.try_divide(100 * F.sum(F.when(both, F.col("current_balance"))),
                     F.sum(F.when(both, F.col("credit_limit")))).alias("utilisation_pct"))
