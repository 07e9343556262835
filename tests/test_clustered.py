"""The clustered transaction store: nothing lost, and either filter skips most parts."""

import datetime as dt

import pytest

from bankmart import jobs
from bankmart.plans import clustered


def _check(spark, table, folder, parts):
    """Compare the store with the table, and each value's parts with the bound on other rows in them."""
    clustered.store_clustered(table, folder)
    ranges, rows = clustered.part_ranges(spark, folder).collect(), table.collect()
    assert len(ranges) == parts and all(r.rows > 0 for r in ranges) and sum(r.rows for r in ranges) == len(rows)
    assert sorted(map(str, clustered.read_clustered(spark, folder).select(table.columns).collect())) == sorted(map(str, rows))
    for column, name in (("transaction_date", "date"), ("customer_id", "customer_id")):
        values = [r[column] for r in rows if r[column] is not None]
        for value in set(values):
            read = sum(r.rows for r in ranges if r[f"min_{name}"] is not None and r[f"min_{name}"] <= value <= r[f"max_{name}"])
            assert values.count(value) <= read
            assert len(rows) < 64 or read - values.count(value) <= len(rows) / 2


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_parts_hold_every_transaction_once(spark, data_root, scratch, tables):
    _check(spark, jobs.fact_transactions(spark, str(data_root / tables)), f"{scratch}/store", 64)


@pytest.mark.parametrize("rows, parts", [(0, 0), (5, 5), (3000, 64)])
def test_few_rows_and_one_busy_day_and_customer(spark, scratch, rows, parts):
    # Made up: half of all rows fall on one day, a third belong to one customer, some have neither.
    table = spark.range(rows).selectExpr(
        "cast(id AS string) AS transaction_id", "if(id % 3 = 0, 'c1', if(id % 50 = 1, NULL, concat('c', id % 97))) AS customer_id",
        "if(id % 2 = 0, DATE'2024-05-05', if(id % 50 = 3, NULL, date_add(DATE'2024-01-01', cast(id % 300 AS int)))) AS transaction_date")
    _check(spark, table, f"{scratch}/store", parts)


def test_filters_read_only_the_parts_that_hold_the_value(spark, scratch):
    table = spark.range(5000).selectExpr("cast(id AS string) AS transaction_id", "concat('c', id % 89) AS customer_id",
                                         "date_add(DATE'2024-01-01', cast(id % 211 AS int)) AS transaction_date")
    clustered.store_clustered(table, f"{scratch}/store")
    for found, want in ((clustered.read_clustered(spark, f"{scratch}/store", day=dt.date(2024, 3, 1)), "transaction_date = DATE'2024-03-01'"),
                        (clustered.read_clustered(spark, f"{scratch}/store", customer_id="c7"), "customer_id = 'c7'")):
        assert {r.transaction_id for r in found.collect()} == {r.transaction_id for r in table.where(want).collect()}
        assert "dynamicpruning" in found._jdf.queryExecution().toString()
