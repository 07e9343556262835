"""The newest row per key, with repeated records and rows that tie."""

import datetime as dt

from bankmart import jobs
from bankmart.operators.snapshot import newest_per_key


def test_newest_row_per_key(spark):
    # Made-up records: key K delivered three times, one record copied; M twice in one record; L once; a NULL key.
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [("K", t[0], "f1", 1, "a"), ("K", t[2], "f3", 3, "c"), ("K", t[2], "f3", 3, "c"),
            ("K", t[1], "f2", 2, "b"), ("L", t[0], "f1", 4, None), (None, t[2], "f9", 9, "z"),
            ("M", t[0], "f1", 5, None), ("M", t[0], "f1", 5, "x")]
    df = spark.createDataFrame(rows, "k string, src_ts timestamp_ntz, src_file string, rec_id long, v string")
    assert sorted(tuple(r) for r in newest_per_key(df, ["k"], ["v"]).collect()) == [
        ("K", t[2], "f3", 3, "c"), ("L", t[0], "f1", 4, None), ("M", t[0], "f1", 5, "x")]


def test_fact_scans_skip_unused_columns(spark, sf):
    plan = jobs.failed_txn_trend(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "transaction_date" in plan and "description" not in plan and "WindowGroupLimit" in plan
