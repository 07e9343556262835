"""Customer, compliance, loan-book and quality reports against expected-result SQL."""

import pytest

from bankmart import jobs
from bankmart.plans import insights_sql as q
from compare import assert_same, duck

CASES = [
    ("customer_360", q.CUSTOMER_360_SQL, False),
    ("kyc_refresh_due", q.KYC_REFRESH_DUE_SQL, False),
    ("fraud_review_queue", q.FRAUD_REVIEW_QUEUE_SQL, True),
    ("dormant_accounts", q.DORMANT_ACCOUNTS_SQL, False),
    ("settlement_lag", q.SETTLEMENT_LAG_SQL, False),
    ("loan_delinquency_buckets", q.LOAN_DELINQUENCY_BUCKETS_SQL, False),
    ("dim_date", q.DIM_DATE_SQL, False),
    ("filter_gold_kpis", q.FILTER_GOLD_KPIS_SQL, False),
    ("aum_by_region", q.AUM_BY_REGION_SQL, False),
    ("npl_ratio", q.NPL_RATIO_SQL, False),
    ("income_histogram", q.INCOME_HISTOGRAM_SQL, True),
    ("category_mix", q.CATEGORY_MIX_SQL, False),
    ("rate_vs_amount", q.RATE_VS_AMOUNT_SQL, False),
    ("failed_txn_trend", q.FAILED_TXN_TREND_SQL, False),
    ("aml_exposure", q.AML_EXPOSURE_SQL, False),
    ("credit_risk_matrix", q.CREDIT_RISK_MATRIX_SQL, False),
    ("card_over_limit", q.CARD_OVER_LIMIT_SQL, False),
    ("beneficiary_share_check", q.BENEFICIARY_SHARE_CHECK_SQL, False),
    ("summary_reconciliation", q.SUMMARY_RECONCILIATION_SQL, False),
    ("row_counts", q.ROW_COUNTS_SQL, False),
    ("null_keys", q.NULL_KEYS_SQL, False),
    ("duplicate_keys", q.DUPLICATE_KEYS_SQL, False),
    ("orphan_rows", q.ORPHAN_ROWS_SQL, False),
    ("branch_history", q.BRANCH_HISTORY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf, name, sql, ordered):
    assert_same(getattr(jobs, name)(spark, sf), duck(sf, sql), ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, data_root, name, sql, ordered):
    odd = str(data_root / "odd")
    assert_same(getattr(jobs, name)(spark, odd), duck(odd, sql), ordered=ordered)
