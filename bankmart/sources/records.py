"""Typed record tables as a silver-shaped feed.

Earlier deliveries arrive already typed, one row per array element, in five
tables (customer, account, transaction, loan and card records) that keep the
document's field names and nesting.  :func:`read_feed` projects them onto the
silver column names of :mod:`bankmart.schema`, so every gold builder works the
same on these tables and on silver built from landed documents.

Lineage columns of a feed:

* ``rec_id``   identity of the customer record; children carry it.
* ``src_ts``   modification time of the delivering file.
* ``src_file`` the delivering file.
* ``doc_key``  the document within its time stamp (the file here; file and
  position for silver built from documents), used by the as-written grain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bankmart.schema import (
    ACCOUNT_FIELDS,
    BENEFICIARY_FIELDS,
    CARD_FIELDS,
    CUSTOMER_FIELDS,
    LOAN_FIELDS,
    TRANSACTION_FIELDS,
    Field,
)

RECORD_TABLES = ("customer_records", "account_records", "txn_records", "loan_records", "card_records")


@dataclass(frozen=True)
class Feed:
    """Silver-shaped customer, account, transaction, loan and card rows."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    loans: DataFrame
    cards: DataFrame


def _typed(f: Field) -> str:
    return f"CAST({f.column_path} AS {f.dtype}) AS `{f.name}`"


def customers_from_records(cr: DataFrame) -> DataFrame:
    return cr.selectExpr(
        "rec_id",
        "src_ts",
        "src_file",
        "src_file AS doc_key",
        "bank AS bank_name",
        *[_typed(f) for f in CUSTOMER_FIELDS],
    )


def accounts_from_records(ar: DataFrame) -> DataFrame:
    ben = ", ".join(f"CAST(b.`{f.path[0]}` AS {f.dtype}) AS `{f.name}`" for f in BENEFICIARY_FIELDS)
    return ar.selectExpr(
        "rec_id", "customer_id", *[_typed(f) for f in ACCOUNT_FIELDS],
        f"transform(beneficiaries, b -> struct({ben})) AS beneficiaries",
    )


def children_from_records(df: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    return df.selectExpr("rec_id", "customer_id", *[_typed(f) for f in fields])


def feed_from_records(
    customer_records: DataFrame,
    account_records: DataFrame,
    txn_records: DataFrame,
    loan_records: DataFrame,
    card_records: DataFrame,
) -> Feed:
    return Feed(
        customers=customers_from_records(customer_records),
        accounts=accounts_from_records(account_records),
        transactions=children_from_records(txn_records, TRANSACTION_FIELDS),
        loans=children_from_records(loan_records, LOAN_FIELDS),
        cards=children_from_records(card_records, CARD_FIELDS),
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str) -> Feed:
    """Feed over ``{root}/{customer,account,txn,loan,card}_records.parquet``."""
    return feed_from_records(*(read_table(spark, root, t) for t in RECORD_TABLES))
