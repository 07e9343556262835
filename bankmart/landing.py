"""Jobs over the landing stage: load, audit, flatten, refresh.

Each function takes the stage folder and a work folder in shared storage
(for the bronze store, silver and gold tables and logs) and returns a lazy
DataFrame with the published columns.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.casts import convert_sql, present_sql, whole_number_sql
from bankmart.plans import audit, fields, quality
from bankmart.plans.gold import Gold
from bankmart.plans.silver import Silver, build_silver, customer_elements, feed_from_silver, wide_row_counts
from bankmart.schema import CUSTOMER_FIELDS
from bankmart.sources import stage as stage_source
from bankmart.sources.bronze import BronzeStore, now_utc
from bankmart.sources.documents import LENIENT
from bankmart.sources.stage import ntz_literal

BRONZE_OUT = ["id", "index_record_ts", "json_data", "record_count", "json_version", "_stg_file_name",
              "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts", "_doc_pos"]


def list_stage(spark: SparkSession, stage: str) -> DataFrame:
    return stage_source.list_stage(spark, stage)


def ingest_bronze(spark: SparkSession, stage: str, work: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """Load new stage files into the bronze table under ``work``; return the whole table."""
    store = BronzeStore(f"{work}/store")
    store.ingest(spark, stage, load_ts)
    return store.bronze(spark).select(*BRONZE_OUT)


def lenient_load(spark: SparkSession, stage: str, work: str) -> DataFrame:
    """Load the stage with every tolerant parse option on, so that documents strict JSON refuses arrive too."""
    store = BronzeStore(f"{work}/lenient", LENIENT)
    store.ingest(spark, stage)
    return store.bronze(spark).select("_stg_file_name", "_doc_pos", "record_count", "json_data")


def bronze_column_rules(spark: SparkSession, stage: str, work: str) -> DataFrame:
    """How many documents were checked against each column rule of the bronze table, and how many break it."""
    store = BronzeStore(f"{work}/store")
    store.ingest(spark, stage)
    return store.column_checks(spark)


def split_rejects(spark: SparkSession, stage: str, work: str) -> DataFrame:
    store = BronzeStore(f"{work}/store")
    store.ingest(spark, stage)
    return store.rejects(spark).select("path", "doc_pos", "reason")


def load_history(spark: SparkSession, stage: str, work: str, hours: float = 1,
                 now: dt.datetime | None = None) -> DataFrame:
    store = BronzeStore(f"{work}/store")
    store.ingest(spark, stage)
    return audit.load_history(store.load_log(spark), now or now_utc(), hours)


def reload_bronze(spark: SparkSession, stage: str, work: str) -> DataFrame:
    store = BronzeStore(f"{work}/store")
    store.reload(spark, stage)
    return store.bronze(spark).select("id", "index_record_ts", "json_data", "record_count", "_stg_file_name",
                                      "_doc_pos")


def recent_loads(spark: SparkSession, stage: str, work: str, n: int = 3) -> DataFrame:
    return audit.recent_loads(ingest_bronze(spark, stage, work), n)


def reconcile_counts(spark: SparkSession, stage: str, work: str, expected: int) -> DataFrame:
    return audit.reconcile_counts(ingest_bronze(spark, stage, work), expected)


def latest_file_wide(spark: SparkSession, stage: str, work: str) -> DataFrame:
    return audit.latest_file_wide(ingest_bronze(spark, stage, work))


def silver_wide_weights(spark: SparkSession, stage: str, work: str) -> DataFrame:
    """Rows of the as-written flat table per customer of the documents that it keeps."""
    bronze = ingest_bronze(spark, stage, work)
    kept = audit.latest_file_wide(bronze).select("index_record_ts", "_stg_file_name", "_doc_pos")
    return wide_row_counts(bronze.join(kept, kept.columns, "left_semi"))


def silver(spark: SparkSession, stage: str, work: str, on_cast_error: str = "null") -> Silver:
    return build_silver(ingest_bronze(spark, stage, work), on_cast_error)


def whole_number_cast(bronze: DataFrame) -> DataFrame:
    """Delivered ages of any JSON kind and their whole-number conversion."""
    el = customer_elements(bronze)
    age = "variant_get(c, '$.age', 'variant')"
    return el.where(F.expr(present_sql(age))).selectExpr(
        "_stg_file_name", "_doc_pos", "cust_pos", f"to_json({age}) AS raw_age",
        f"{whole_number_sql(age)} AS age_int")


TYPE_CHECKED = ["age", "number_of_dependents", "credit_score", "annual_income", "aml_risk_score",
                "date_of_birth", "onboarding_date", "mailing_address_same"]


def type_violations(bronze: DataFrame, names: list[str] = TYPE_CHECKED) -> DataFrame:
    """Per customer-level field: values present, and present values that do not convert."""
    specs = {f.name: f for f in CUSTOMER_FIELDS}
    el = customer_elements(bronze)
    aggs = []
    for name in names:
        f = specs[name]
        v = f"variant_get(c, '{f.json_path}', 'variant')"
        present = present_sql(v)
        aggs.append(f"count_if({present}) AS `p_{name}`")
        aggs.append(f"count_if({present} AND ({convert_sql(v, f.dtype)}) IS NULL) AS `b_{name}`")
    counts = el.selectExpr(*aggs)
    stack = ", ".join(f"'{n}', `p_{n}`, `b_{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) AS (field, present, bad)")


def document_field_profile(spark: SparkSession, stage: str, work: str) -> DataFrame:
    """Every field of the loaded documents with its kinds of value, to notice new or changed fields."""
    return fields.field_profile(ingest_bronze(spark, stage, work))


# -- full and counted refreshes ----------------------------------------------------

def materialize(df: DataFrame, path: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Store a derived table as a full refresh and return it read back.

    ``cluster_by`` sorts rows within each output file so Parquet min/max
    statistics let later scans skip row groups on those columns.
    """
    out = df.sortWithinPartitions(*cluster_by) if cluster_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

GOLD_TABLES = ["dim_customer", "dim_branch", "dim_product", "fact_account_balances", "fact_transactions",
               "fact_loans"]
# Stored as well, for reports on cards and filtered reports, but not part of the refresh report.
STORED_TABLES = [*GOLD_TABLES, "fact_cards"]
# Columns the reports filter and join on most, used to order rows within gold files.
GOLD_CLUSTER_BY = {
    "fact_transactions": ["transaction_date", "customer_id"],
    "fact_account_balances": ["branch_id", "customer_id"],
    "fact_loans": ["customer_id"],
    "dim_customer": ["customer_id"],
}


def full_refresh(spark: SparkSession, stage: str, work: str, refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild bronze, six silver and seven gold tables from the whole stage; publish the views.

    Every table is overwritten, so a rerun gives the same tables.  One row per
    table is appended to ``{work}/refresh_log``.
    """
    store = BronzeStore(f"{work}/bronze-{uuid.uuid4().hex[:12]}")
    store.ingest(spark, stage, refreshed_at)
    bronze = store.bronze(spark)
    silver_parts = {name: materialize(df, f"{work}/silver/{name}")
                    for name, df in build_silver(bronze, elements_path=f"{work}/silver_elements").tables().items()}
    rebuilt = Gold(feed_from_silver(Silver(**{n.removeprefix("silver_"): df for n, df in silver_parts.items()})))
    gold = {name: materialize(getattr(rebuilt, name), f"{work}/gold/{name}", GOLD_CLUSTER_BY.get(name))
            for name in STORED_TABLES}
    register_views(spark, gold)
    return log_refresh(spark, work, {"bronze": bronze, **silver_parts, **{n: gold[n] for n in GOLD_TABLES}}, refreshed_at)


def log_refresh(spark: SparkSession, work: str, tables: dict[str, DataFrame],
                refreshed_at: dt.datetime | None = None) -> DataFrame:
    """Append one row per table to the refresh log; return the counts."""
    stamp = ntz_literal(refreshed_at or now_utc())
    counts = quality.row_counts(tables)
    run = f"{work}/refresh_log/run={uuid.uuid4().hex}"
    counts.select("table_name", stamp.alias("refreshed_at"), F.col("rows").alias("rows_written")).write.parquet(run)
    return spark.read.parquet(run).select("table_name", F.col("rows_written").alias("rows"))


def register_views(spark: SparkSession, gold_tables: dict[str, DataFrame]) -> list[str]:
    """Publish gold tables and the six report views as temporary views."""
    for name, df in gold_tables.items():
        df.createOrReplaceTempView(name)
    stored = StoredGold(gold_tables)
    for name, view in quality.REPORT_VIEWS.items():
        view(stored).createOrReplaceTempView(name)
    return list(gold_tables) + list(quality.REPORT_VIEWS)


class StoredGold:
    """Gold tables read back from storage, usable wherever reports expect gold.

    Scans of stored tables are pruned to the columns and row groups a report
    needs, so reports over a materialised lake read far less than reports
    that rebuild the current tables from deliveries.
    """

    def __init__(self, tables: dict[str, DataFrame]):
        for name, df in tables.items():
            setattr(self, name, df)


def stored_gold(spark: SparkSession, work: str) -> StoredGold:
    """The gold tables a :func:`full_refresh` wrote under ``work``."""
    return StoredGold({name: spark.read.parquet(f"{work}/gold/{name}") for name in STORED_TABLES})


def refresh_history(log: DataFrame, table_name: str, n: int = 5) -> DataFrame:
    """The newest ``n`` refreshes of one table, newest first."""
    return (log.where(F.col("table_name") == table_name)
            .select("table_name", "refreshed_at", "rows_written")
            .orderBy(F.col("refreshed_at").desc()).limit(n))


def count_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts per table before and after a load, with the difference."""
    b = before.select("table_name", F.col("rows").alias("rows_before"))
    a = after.select("table_name", F.col("rows").alias("rows_after"))
    zero = F.lit(0).cast("bigint")
    return b.join(a, "table_name", "full").select(
        "table_name", F.coalesce("rows_before", zero).alias("rows_before"),
        F.coalesce("rows_after", zero).alias("rows_after"),
        (F.coalesce("rows_after", zero) - F.coalesce("rows_before", zero)).alias("delta"))
