"""Silver: landed documents flattened and typed.

Every array is flattened at its own grain with ``posexplode`` (customers,
then each customer's accounts, transactions, loans and cards, then each
account's beneficiaries), carrying the parent keys and positions.  The
customer envelope is dropped as soon as customers are exploded, so later
stages never move whole documents.  Customer rows are repartitioned after the
explode: a large whole-file document is one input split, and the repartition
spreads its customers over the cluster before typing and the child explodes.

The as-written flat table (the cross product of a customer's
accounts-with-beneficiaries, transactions, loans and cards) is never
materialised: the as-written grain of :mod:`bankmart.plans.gold` carries each
row's multiplicity in that product as a weight instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.casts import field_sql
from bankmart.schema import BENEFICIARY_FIELDS, CHILD_ARRAYS, CUSTOMER_FIELDS, Field
from bankmart.sources.records import Feed

DOC_KEYS = ["_stg_file_name", "_doc_pos", "cust_pos"]
POS_NAMES = {"accounts": "acc_pos", "transactions": "txn_pos", "loans": "loan_pos", "cards": "card_pos"}


def _fields(parent: str, fields: tuple[Field, ...], on_cast_error: str) -> list[str]:
    return [field_sql(parent, f.json_path, f.dtype, f.name, on_cast_error) for f in fields]


def customer_elements(bronze: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ``customers`` element: lineage, position and the element as a variant."""
    rows = bronze.select(
        "_stg_file_name", "_doc_pos", "index_record_ts", "_copy_data_ts", "json_version",
        F.try_variant_get("json_data", "$.bank", "string").alias("bank_name"),
        F.posexplode(F.try_variant_get("json_data", "$.customers", "array<variant>")).alias("cust_pos", "c"),
    ).withColumn("cust_pos", F.col("cust_pos").cast("bigint"))
    return rows.repartition(partitions, *DOC_KEYS) if partitions else rows.repartition(*DOC_KEYS)


def silver_customers(elements: DataFrame, on_cast_error: str = "null") -> DataFrame:
    return elements.selectExpr(
        *DOC_KEYS, "index_record_ts", "_copy_data_ts", "json_version", "bank_name",
        *_fields("c", CUSTOMER_FIELDS, on_cast_error),
    )


def _children(elements: DataFrame, entity: str) -> DataFrame:
    """Elements of one child array under each customer, with the customer's id."""
    path, _ = CHILD_ARRAYS[entity]
    pos = POS_NAMES[entity]
    return elements.select(
        *DOC_KEYS,
        F.expr("try_variant_get(c, '$.customer_id', 'string')").alias("customer_id"),
        F.posexplode(F.try_variant_get("c", f"$.{path}", "array<variant>")).alias(pos, "e"),
    ).withColumn(pos, F.col(pos).cast("bigint"))


def silver_child(elements: DataFrame, entity: str, on_cast_error: str = "null") -> DataFrame:
    _, fields = CHILD_ARRAYS[entity]
    pos = POS_NAMES[entity]
    extra = []
    if entity == "accounts":
        ben = ", ".join(field_sql("b", f.json_path, f.dtype, f.name, on_cast_error) for f in BENEFICIARY_FIELDS)
        extra = [f"transform(try_variant_get(e, '$.beneficiaries', 'array<variant>'), b -> struct({ben})) "
                 f"AS beneficiaries"]
    return _children(elements, entity).selectExpr(
        *DOC_KEYS, pos, "customer_id", *_fields("e", fields, on_cast_error), *extra)


def silver_beneficiaries(elements: DataFrame, on_cast_error: str = "null") -> DataFrame:
    accounts = _children(elements, "accounts").select(
        *DOC_KEYS, "acc_pos", "customer_id",
        F.expr("try_variant_get(e, '$.account_id', 'string')").alias("account_id"),
        F.posexplode(F.try_variant_get("e", "$.beneficiaries", "array<variant>")).alias("ben_pos", "b"),
    ).withColumn("ben_pos", F.col("ben_pos").cast("bigint"))
    return accounts.selectExpr(*DOC_KEYS, "acc_pos", "ben_pos", "customer_id", "account_id",
                               *_fields("b", BENEFICIARY_FIELDS, on_cast_error))


@dataclass(frozen=True)
class Silver:
    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    loans: DataFrame
    cards: DataFrame
    beneficiaries: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "silver_customers": self.customers, "silver_accounts": self.accounts,
            "silver_transactions": self.transactions, "silver_loans": self.loans,
            "silver_cards": self.cards, "silver_beneficiaries": self.beneficiaries,
        }


def build_silver(bronze: DataFrame, on_cast_error: str = "null", elements_path: str | None = None) -> Silver:
    """The six silver tables of ``bronze``.

    With ``elements_path`` the exploded customer elements are written there
    once and every table is built from that copy, so the documents are
    parsed and exploded once rather than once per table.
    """
    elements = customer_elements(bronze)
    if elements_path:
        elements.write.mode("overwrite").parquet(elements_path)
        elements = bronze.sparkSession.read.parquet(elements_path)
    return Silver(
        customers=silver_customers(elements, on_cast_error),
        accounts=silver_child(elements, "accounts", on_cast_error),
        transactions=silver_child(elements, "transactions", on_cast_error),
        loans=silver_child(elements, "loans", on_cast_error),
        cards=silver_child(elements, "cards", on_cast_error),
        beneficiaries=silver_beneficiaries(elements, on_cast_error),
    )


def feed_from_silver(silver: Silver) -> Feed:
    """Silver tables as a feed: a record is one customer element of one document."""
    rec_id = F.struct(*[F.col(c) for c in DOC_KEYS]).alias("rec_id")
    customers = silver.customers.select(
        rec_id,
        F.col("index_record_ts").alias("src_ts"),
        F.col("_stg_file_name").alias("src_file"),
        F.struct("_stg_file_name", "_doc_pos").alias("doc_key"),
        "bank_name",
        *[f.name for f in CUSTOMER_FIELDS],
    )

    def child(df: DataFrame, pos: str) -> DataFrame:
        # The element position stays, so equal elements of one customer remain distinct rows.
        # Stored silver is compressed so well that Spark takes large tables for small ones, and would
        # collect them in the driver to join them with their parents.
        return df.select(rec_id, *[c for c in df.columns if c not in DOC_KEYS]).hint("merge")

    return Feed(
        customers=customers,
        accounts=child(silver.accounts, "acc_pos"),
        transactions=child(silver.transactions, "txn_pos"),
        loans=child(silver.loans, "loan_pos"),
        cards=child(silver.cards, "card_pos"),
    )


def wide_row_counts(bronze: DataFrame) -> DataFrame:
    """Rows that each customer would have in the as-written flat table, from the lengths of its arrays.

    An empty or missing array still leaves one row, as does a document without customers.
    """
    def length(array: F.Column) -> F.Column:
        return F.greatest(F.size(array), F.lit(0)).cast("bigint")

    def elements(parent: F.Column | str, path: str) -> F.Column:
        return F.try_variant_get(parent, f"$.{path}", "array<variant>")

    def children(entity: str) -> F.Column:
        return elements("c", CHILD_ARRAYS[entity][0])

    one = F.lit(1).cast("bigint")
    per_account = F.transform(children("accounts"), lambda a: F.greatest(one, length(elements(a, "beneficiaries"))))
    counted = bronze.select(
        "_stg_file_name", "_doc_pos", F.posexplode_outer(elements("json_data", "customers")).alias("cust_pos", "c"),
    ).select(
        "_stg_file_name", "_doc_pos", F.col("cust_pos").cast("bigint").alias("cust_pos"),
        F.try_variant_get("c", "$.customer_id", "string").alias("customer_id"),
        F.coalesce(F.aggregate(per_account, F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0)).alias("account_rows"),
        *[length(children(entity)).alias(entity) for entity in ("transactions", "loans", "cards")])
    return counted.withColumn("silver_rows", F.greatest("account_rows", one) * F.greatest("transactions", one)
                              * F.greatest("loans", one) * F.greatest("cards", one))
