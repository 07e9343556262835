"""Helpers that compare a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RECORD_TABLES = ("customer_records", "account_records", "txn_records", "loan_records", "card_records")


def duck(root: str, sql: str, tables=RECORD_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sortable(v):
    if v is None:
        return (1, "")
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return (0, f"{float(v):+.6e}")
    if isinstance(v, dt.date):
        return (0, str(v)[:10] if type(v) is dt.date or v.time() == dt.time() else str(v))
    return (0, str(v))


def _key(row):
    return tuple(_sortable(v) for v in row)


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got, exp = rows_of(got_pdf), rows_of(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert all(same_value(x, y, rel) for x, y in zip(g, e)), (g, e)
