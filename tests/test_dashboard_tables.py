"""Stored tables that serve the dashboard, against expected-result SQL and the reports they replace."""

import pytest

from bankmart import jobs
from bankmart.plans import cube, insights
from bankmart.plans.dashboard_sql import ACTIVE_CUSTOMERS_SQL, DASHBOARD_CUBE_SQL
from compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", [("active_customers", ACTIVE_CUSTOMERS_SQL), ("dashboard_cube", DASHBOARD_CUBE_SQL)])
def test_matches_expected_sql(spark, data_root, tables, name, sql):
    root = str(data_root / tables)
    assert_same(getattr(jobs, name)(spark, root), duck(root, sql))


def test_cube_answers_the_filtered_summary(spark, sf):
    stored, gold = jobs.dashboard_cube(spark, sf), jobs.gold_of(spark, sf)
    for choice in (insights.FILTER_GOLD_DEFAULTS, (None, ("High",), None), (None, None, None)):
        summary = insights.filter_gold_kpis(gold, *choice).first()
        aum = cube.chart(stored, "aum", *choice).first()
        assert aum["items"] == summary["total_accounts"] and aum["amount"] == pytest.approx(summary["total_deposit_balance"])
