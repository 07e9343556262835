"""Small made-up record tables for tests.

Rows are written with the schemas of the real record tables; fields a test
does not set are NULL.  Names, ids and amounts are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

TABLES = ("customer_records", "account_records", "txn_records", "loan_records", "card_records")


def _fill(dtype, value):
    if isinstance(dtype, StructType):
        value = value or {}
        if value is None:
            return None
        return tuple(_fill(f.dataType, value.get(f.name)) for f in dtype.fields)
    if isinstance(dtype, ArrayType) and value is not None:
        return [_fill(dtype.elementType, v) for v in value]
    return value


def write_tables(spark: SparkSession, schema_root: str, out_root: str, rows: dict[str, list[dict]]) -> str:
    for table in TABLES:
        schema = spark.read.parquet(f"{schema_root}/{table}.parquet").schema
        data = [tuple(_fill(f.dataType, r.get(f.name)) for f in schema.fields) for r in rows.get(table, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{out_root}/{table}.parquet")
    return out_root


T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def three_customers() -> dict[str, list[dict]]:
    """One file, three customers: C1 and C2 at branch B1, C3 at branch B2."""
    def cust(rec, cid, branch, risk, score, **extra):
        return {"rec_id": rec, "src_file": "f1.json", "src_ts": T0, "customer_id": cid, "risk_rating": risk,
                "credit_score": score, "full_name": f"Name {cid}",
                "primary_branch": {"branch_id": branch, "branch_name": f"Branch {branch}", "region": "R1"},
                **extra}

    ben = [{"beneficiary_id": "X1", "percentage": 50.0}, {"beneficiary_id": "X2", "percentage": 50.0}]
    return {
        "customer_records": [cust(1, "C1", "B1", "High", 600), cust(2, "C2", "B1", "Low", 800),
                             cust(3, "C3", "B2", "High", 700)],
        "account_records": [
            {"rec_id": 1, "customer_id": "C1", "account_id": "A1", "current_balance": 100.0, "beneficiaries": ben},
            {"rec_id": 1, "customer_id": "C1", "account_id": "A2", "current_balance": 50.0},
            {"rec_id": 3, "customer_id": "C3", "account_id": "A3", "current_balance": 200.0},
        ],
        "txn_records": [
            {"rec_id": 1, "customer_id": "C1", "transaction_id": "T1", "amount": 10.0,
             "fraud_flags": {"is_flagged": True}},
            {"rec_id": 1, "customer_id": "C1", "transaction_id": "T2", "amount": 20.0},
            {"rec_id": 3, "customer_id": "C3", "transaction_id": "T3", "amount": 5.0},
        ],
        "loan_records": [
            {"rec_id": 1, "customer_id": "C1", "loan_id": "L1", "outstanding_balance": 1000.0},
            {"rec_id": 3, "customer_id": "C3", "loan_id": "L2", "outstanding_balance": 300.0},
            {"rec_id": 3, "customer_id": "C3", "loan_id": "L3", "outstanding_balance": 400.0},
        ],
        "card_records": [
            {"rec_id": 1, "customer_id": "C1", "card_id": "K1"},
            {"rec_id": 1, "customer_id": "C1", "card_id": "K2"},
        ],
    }
