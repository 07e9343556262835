"""Runnable jobs: one function per published query, taking ``(spark, root)``.

``root`` is the folder holding the record tables (``customer_records.parquet``
and its four children).  Each job builds the feed, the gold tables it needs
and its report, and returns a lazy DataFrame with the published columns; the
caller decides whether to collect, show or write it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.plans import (activity, approx, changes, clustered, clusters, cube, forecast, history, insights, movements, positions, quality,
                            reports)
from bankmart.plans.gold import Gold
from bankmart.session import new_workspace
from bankmart.sources.records import RECORD_TABLES, read_feed, read_table


def gold_of(spark: SparkSession, root: str) -> Gold:
    return Gold(read_feed(spark, root))


def _cols(df: DataFrame, spec: str) -> DataFrame:
    return df.select(*spec.split())


# -- dimensions and facts ---------------------------------------------------

DIM_CUSTOMER_OUT = (
    "customer_id full_name age annual_income credit_score customer_segment customer_tier risk_rating "
    "primary_branch_id primary_branch_name employment_status kyc_status kyc_expiry_date aml_risk_score "
    "pep_status fatca_status last_login_date total_deposit_balance total_loan_outstanding "
    "estimated_net_worth lifetime_value_score churn_risk_score"
)
DIM_BRANCH_OUT = "branch_id branch_name branch_type city state region staff_count established_year"
DIM_PRODUCT_OUT = "product_id product_name product_type product_category"
FACT_ACCOUNT_OUT = (
    "account_id customer_id branch_id product_id account_status opened_date currency current_balance "
    "available_balance interest_earned_ytd last_activity_date"
)
FACT_TRANSACTION_OUT = (
    "transaction_id customer_id branch_id transaction_type transaction_date amount status channel "
    "merchant_name is_international fraud_is_flagged fraud_flag_reason fraud_reviewed settlement_date"
)
FACT_CARD_OUT = (
    "card_id customer_id branch_id card_type status credit_limit current_balance available_credit "
    "utilization_pct due_date expiry_date"
)
FACT_LOAN_OUT = (
    "loan_id customer_id branch_id loan_type loan_purpose loan_status loan_amount outstanding_balance "
    "interest_rate term_months emi_amount missed_payments origination_fee"
)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Newest delivered snapshot of each customer."""
    return _cols(gold_of(spark, root).dim_customer, DIM_CUSTOMER_OUT)


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    """One row per branch with its newest delivered attributes."""
    return _cols(gold_of(spark, root).dim_branch, DIM_BRANCH_OUT)


def dim_branch_wide(spark: SparkSession, root: str) -> DataFrame:
    """Distinct whole branch rows of the kept documents."""
    return _cols(gold_of(spark, root).dim_branch_wide, DIM_BRANCH_OUT)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with its newest delivered name, type and category."""
    return _cols(gold_of(spark, root).dim_product, DIM_PRODUCT_OUT)


def dim_product_wide(spark: SparkSession, root: str) -> DataFrame:
    """Distinct whole product rows from accounts of the kept documents."""
    return _cols(gold_of(spark, root).dim_product_wide, DIM_PRODUCT_OUT)


def fact_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each account once, from its newest delivery."""
    return _cols(gold_of(spark, root).fact_account_balances, FACT_ACCOUNT_OUT)


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction once, from its newest delivery."""
    return _cols(gold_of(spark, root).fact_transactions, FACT_TRANSACTION_OUT)


def fact_loans(spark: SparkSession, root: str) -> DataFrame:
    """Each loan once, from its newest delivery."""
    return _cols(gold_of(spark, root).fact_loans, FACT_LOAN_OUT)


def fact_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each credit card once, from its newest delivery."""
    return _cols(gold_of(spark, root).fact_cards, FACT_CARD_OUT)


# -- report views -------------------------------------------------------------

def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary(gold_of(spark, root))


def kpi_summary_wide(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_summary_wide(gold_of(spark, root))


def segment_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_stats(gold_of(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_distribution(gold_of(spark, root))


def loan_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_portfolio(gold_of(spark, root))


def loan_portfolio_wide(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_portfolio_wide(gold_of(spark, root))


def monthly_txn_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_txn_trends(gold_of(spark, root))


def monthly_txn_trends_wide(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_txn_trends_wide(gold_of(spark, root))


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_performance(gold_of(spark, root))


def regional_performance_wide(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_performance_wide(gold_of(spark, root))


# -- dashboard ------------------------------------------------------------------

def risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_kpis(gold_of(spark, root))


def risk_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_rating_counts(gold_of(spark, root))


def credit_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.credit_score_histogram(gold_of(spark, root))


def loan_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_status_summary(gold_of(spark, root))


def loan_status_summary_wide(spark: SparkSession, root: str) -> DataFrame:
    return reports.loan_status_summary_wide(gold_of(spark, root))


def fraud_reasons(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_reasons(gold_of(spark, root))


def fraud_reasons_wide(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_reasons_wide(gold_of(spark, root))


def top_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_risk_exposure(gold_of(spark, root))


def top_risk_exposure_wide(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_risk_exposure_wide(gold_of(spark, root))


# -- customer, compliance, fraud and loan-book reports ------------------------------

def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return insights.customer_360(gold_of(spark, root))


def kyc_refresh_due(spark: SparkSession, root: str) -> DataFrame:
    return insights.kyc_refresh_due(gold_of(spark, root))


def fraud_review_queue(spark: SparkSession, root: str) -> DataFrame:
    return insights.fraud_review_queue(gold_of(spark, root))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    return insights.dormant_accounts(gold_of(spark, root))


def settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    return insights.settlement_lag(gold_of(spark, root))


def loan_delinquency_buckets(spark: SparkSession, root: str) -> DataFrame:
    return insights.loan_delinquency_buckets(gold_of(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return insights.dim_date(gold_of(spark, root))


def filter_gold_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.filter_gold_kpis(gold_of(spark, root))


def aum_by_region(spark: SparkSession, root: str) -> DataFrame:
    return insights.aum_by_region(gold_of(spark, root))


def npl_ratio(spark: SparkSession, root: str) -> DataFrame:
    return insights.npl_ratio(gold_of(spark, root))


def income_histogram(spark: SparkSession, root: str) -> DataFrame:
    return insights.income_histogram(gold_of(spark, root))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    return insights.category_mix(gold_of(spark, root))


def rate_vs_amount(spark: SparkSession, root: str) -> DataFrame:
    return insights.rate_vs_amount(gold_of(spark, root))


def failed_txn_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.failed_txn_trend(gold_of(spark, root))


def aml_exposure(spark: SparkSession, root: str) -> DataFrame:
    return insights.aml_exposure(gold_of(spark, root))


def credit_risk_matrix(spark: SparkSession, root: str) -> DataFrame:
    return insights.credit_risk_matrix(gold_of(spark, root))


def summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return insights.summary_reconciliation(gold_of(spark, root))


def beneficiary_share_check(spark: SparkSession, root: str) -> DataFrame:
    return insights.beneficiary_share_check(gold_of(spark, root))


def card_over_limit(spark: SparkSession, root: str) -> DataFrame:
    return insights.card_over_limit(gold_of(spark, root))


# -- approximate figures and identity clusters -------------------------------------

def approx_customers_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_customers_by_branch(gold_of(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_amount_quantiles(gold_of(spark, root))


def approx_top_merchants(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_merchants(gold_of(spark, root))


def shared_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clusters.shared_identity_clusters(gold_of(spark, root))


# -- histories -----------------------------------------------------------------

def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned customer attributes, merged into a history in the shared folder, earlier deliveries first."""
    folder, records = new_workspace(spark, "customer-history"), history.customer_tracked_records(read_feed(spark, root))
    middle = records.agg(F.percentile_approx("src_ts", 0.5)).first()[0]
    later = F.coalesce(F.col("src_ts") > F.lit(middle), F.lit(False))
    history.merge_customer_history(spark, folder, records.where(~later))
    return history.merge_customer_history(spark, folder, records.where(later))


def customer_history_as_of(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Tracked customer attributes as they stood at the end of ``day``, from the stored history."""
    return movements.history_as_of(customer_history(spark, root), day)


def loan_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return movements.loan_status_transitions(read_feed(spark, root))


def month_end_position(spark: SparkSession, root: str) -> DataFrame:
    """Deposits, loan book and non-performing share at every month end."""
    return positions.month_end_position(*(read_table(spark, root, t) for t in ("customer_records", "account_records", "loan_records")))


#: Key and published columns of every gold table.
GOLD_TABLES = {
    "dim_customer": ("customer_id", DIM_CUSTOMER_OUT), "dim_branch": ("branch_id", DIM_BRANCH_OUT),
    "dim_product": ("product_id", DIM_PRODUCT_OUT), "fact_account_balances": ("account_id", FACT_ACCOUNT_OUT),
    "fact_transactions": ("transaction_id", FACT_TRANSACTION_OUT), "fact_loans": ("loan_id", FACT_LOAN_OUT),
}


def stored_version(spark: SparkSession, root: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Store the gold tables as of the end of a day, or of all deliveries, and read them back."""
    feed = read_feed(spark, root)
    if as_of:  # rows of later records lose their parent, and so drop out of every table
        end = F.lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
        feed = replace(feed, customers=feed.customers.where(F.col("src_ts") < end))
    gold = Gold(feed)
    return {name: _stored(spark, _cols(getattr(gold, name), columns), name) for name, (_, columns) in GOLD_TABLES.items()}


def gold_changes(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Every gold row added, changed or removed since the end of ``as_of``."""
    keys = {name: key for name, (key, _) in GOLD_TABLES.items()}
    return changes.version_changes(stored_version(spark, root, as_of), stored_version(spark, root), keys)


def _stored(spark: SparkSession, table: DataFrame, label: str) -> DataFrame:
    folder = new_workspace(spark, label)
    table.write.parquet(folder)
    return spark.read.parquet(folder)


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per month, quarter and year, from a stored table of monthly activity."""
    monthly = activity.monthly_activity(gold_of(spark, root).fact_transactions, new_workspace(spark, "customer-numbers"))
    return activity.active_customers(_stored(spark, monthly, "activity"))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The stored table behind the dashboard's charts and filters."""
    return _stored(spark, cube.dashboard_cube(gold_of(spark, root)), "cube")


def transactions_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its customer's attributes as they stood on its day."""
    gold = gold_of(spark, root)
    versions = history.customer_history(history.customer_tracked_records(gold.feed))
    return movements.transactions_with_history(gold.fact_transactions, versions)


def loan_repayment_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Interest and principal that the loan book will bring in per month, at-risk loans apart."""
    return forecast.loan_repayment_forecast(read_feed(spark, root))


def clustered_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Store the transaction fact by date and customer, and list the range of values in each of its parts."""
    folder = new_workspace(spark, "clustered-transactions")
    clustered.store_clustered(fact_transactions(spark, root), folder)
    return clustered.part_ranges(spark, folder)


def unusual_transactions(spark: SparkSession, root: str) -> DataFrame:
    return movements.unusual_transactions(gold_of(spark, root))


def branch_history(spark: SparkSession, root: str) -> DataFrame:
    return history.branch_history(read_feed(spark, root))


# -- data quality ----------------------------------------------------------------

def _record_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in RECORD_TABLES}


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    gold = gold_of(spark, root)
    tables = _record_tables(spark, root)
    tables.update({
        "dim_customer": gold.dim_customer, "dim_branch": gold.dim_branch, "dim_product": gold.dim_product,
        "fact_account_balances": gold.fact_account_balances, "fact_transactions": gold.fact_transactions,
        "fact_loans": gold.fact_loans,
    })
    return quality.row_counts(tables)


def null_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_keys(_record_tables(spark, root), quality.RECORD_KEYS)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(read_table(spark, root, "customer_records"))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(gold_of(spark, root))


def smoke_views(spark: SparkSession, root: str) -> DataFrame:
    gold = gold_of(spark, root)
    return quality.smoke_views({name: view(gold) for name, view in quality.REPORT_VIEWS.items()})


def credit_card_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return insights.credit_card_utilisation(gold_of(spark, root))
