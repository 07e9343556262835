"""Gold tables and reports against their DuckDB expected-result SQL."""

import pytest

from bankmart import jobs
from bankmart.plans import gold_sql, reports_sql
from compare import assert_same, duck

CASES = [
    ("dim_customer", gold_sql.DIM_CUSTOMER_SQL, False),
    ("dim_branch", gold_sql.DIM_BRANCH_SQL, False),
    ("dim_branch_wide", gold_sql.DIM_BRANCH_WIDE_SQL, False),
    ("dim_product", gold_sql.DIM_PRODUCT_SQL, False),
    ("dim_product_wide", gold_sql.DIM_PRODUCT_WIDE_SQL, False),
    ("fact_account_balances", gold_sql.FACT_ACCOUNT_BALANCES_SQL, False),
    ("fact_transactions", gold_sql.FACT_TRANSACTIONS_SQL, False),
    ("fact_loans", gold_sql.FACT_LOANS_SQL, False),
    ("fact_cards", gold_sql.FACT_CARDS_SQL, False),
    ("kpi_summary", reports_sql.KPI_SUMMARY_SQL, False),
    ("kpi_summary_wide", reports_sql.KPI_SUMMARY_WIDE_SQL, False),
    ("segment_stats", reports_sql.SEGMENT_STATS_SQL, False),
    ("risk_distribution", reports_sql.RISK_DISTRIBUTION_SQL, False),
    ("loan_portfolio", reports_sql.LOAN_PORTFOLIO_SQL, False),
    ("loan_portfolio_wide", reports_sql.LOAN_PORTFOLIO_WIDE_SQL, False),
    ("monthly_txn_trends", reports_sql.MONTHLY_TXN_TRENDS_SQL, False),
    ("monthly_txn_trends_wide", reports_sql.MONTHLY_TXN_TRENDS_WIDE_SQL, False),
    ("regional_performance", reports_sql.REGIONAL_PERFORMANCE_SQL, False),
    ("regional_performance_wide", reports_sql.REGIONAL_PERFORMANCE_WIDE_SQL, False),
    ("risk_kpis", reports_sql.RISK_KPIS_SQL, False),
    ("risk_rating_counts", reports_sql.RISK_RATING_COUNTS_SQL, True),
    ("credit_score_histogram", reports_sql.CREDIT_SCORE_HISTOGRAM_SQL, True),
    ("loan_status_summary", reports_sql.LOAN_STATUS_SUMMARY_SQL, True),
    ("loan_status_summary_wide", reports_sql.LOAN_STATUS_SUMMARY_WIDE_SQL, True),
    ("fraud_reasons", reports_sql.FRAUD_REASONS_SQL, True),
    ("fraud_reasons_wide", reports_sql.FRAUD_REASONS_WIDE_SQL, True),
    ("top_risk_exposure", reports_sql.TOP_RISK_EXPOSURE_SQL, True),
    ("top_risk_exposure_wide", reports_sql.TOP_RISK_EXPOSURE_WIDE_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf, name, sql, ordered):
    assert_same(getattr(jobs, name)(spark, sf), duck(sf, sql), ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES[:10], ids=[c[0] for c in CASES[:10]])
def test_odd_tables(spark, data_root, name, sql, ordered):
    odd = str(data_root / "odd")
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql), ordered=ordered)
