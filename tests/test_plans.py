"""Physical plans of the reports stay JVM-side and never pair rows blindly."""

import pytest

from bankmart import jobs
from bankmart.plans.gold import candidates
from bankmart.plans.silver import build_silver, feed_from_silver

REPORTS = [
    "kpi_summary", "kpi_summary_wide", "segment_stats", "risk_distribution", "loan_portfolio", "loan_portfolio_wide",
    "monthly_txn_trends", "monthly_txn_trends_wide", "regional_performance", "regional_performance_wide",
    "risk_kpis", "risk_rating_counts", "credit_score_histogram", "loan_status_summary", "fraud_reasons",
    "top_risk_exposure", "top_risk_exposure_wide", "customer_360", "fraud_review_queue", "settlement_lag",
    "loan_delinquency_buckets", "filter_gold_kpis", "aum_by_region", "npl_ratio", "category_mix",
    "aml_exposure", "credit_risk_matrix", "approx_top_merchants", "orphan_rows", "summary_reconciliation",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_blind_pairing(spark, sf, name):
    plan = getattr(jobs, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_summary_scans_only_the_columns_it_needs(spark, sf):
    plan = jobs.kpi_summary(spark, sf)._jdf.queryExecution().executedPlan().toString()
    customer_scans = [line for line in plan.splitlines() if "customer_records.parquet" in line or
                      ("ReadSchema" in line and "src_file" in line)]
    assert customer_scans
    assert not any("digital_profile" in line or "address" in line for line in customer_scans)


@pytest.mark.parametrize("table", ["products", "accounts", "transactions", "loans", "cards"])
def test_stored_rows_are_not_collected_to_join_their_parents(spark, table):
    bronze = spark.sql("""SELECT 'a.json' AS _stg_file_name, 0L AS _doc_pos, TIMESTAMP_NTZ '2024-01-01' AS index_record_ts,
        TIMESTAMP_NTZ '2024-01-01' AS _copy_data_ts, '1.0' AS json_version, parse_json('{"customers": [{}]}') AS json_data FROM range(1)""")
    plan = candidates(feed_from_silver(build_silver(bronze)), table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
