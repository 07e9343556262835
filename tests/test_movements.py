"""Reports over all deliveries against expected-result SQL, on regular and dirty tables."""

import pytest

from bankmart import jobs
from bankmart.plans import movements_sql as q
from bankmart.plans.forecast_sql import LOAN_REPAYMENT_FORECAST_SQL
from bankmart.plans.positions_sql import MONTH_END_POSITION_SQL
from compare import assert_same, duck

CASES = [
    ("loan_status_transitions", q.LOAN_STATUS_TRANSITIONS_SQL),
    ("unusual_transactions", q.UNUSUAL_TRANSACTIONS_SQL),
    ("customer_history_as_of", q.CUSTOMER_HISTORY_AS_OF_SQL),
    ("month_end_position", MONTH_END_POSITION_SQL),
    ("transactions_with_history", q.TRANSACTIONS_WITH_HISTORY_SQL),
    ("loan_repayment_forecast", LOAN_REPAYMENT_FORECAST_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_root, tables, name, sql):
    root = str(data_root / tables)
    expected = duck(root, sql)
    assert len(expected)
    assert_same(getattr(jobs, name)(spark, root), expected)
