"""Incremental refresh: newly landed files carried through bronze, silver and gold.

Two streaming queries, each checkpointed:

1. stage folder -> bronze (:mod:`bankmart.streaming.bronze_stream`);
2. published bronze loads -> silver and gold.

Each micro-batch of the second query flattens only the documents of its new
loads, writes their silver rows under the batch's label, and merges them into
each current table with :func:`upsert_latest`.  A load is published once, so a
retried bronze batch can't be carried over twice.  Gold tables are the current
tables with their published columns, so after any sequence of batches (any
arrival order, replays included) they equal a full refresh over everything
that has landed.  Every batch renews the report views and appends to the same
refresh log as a full refresh.

After a reload of bronze, start with new work and checkpoint folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankmart.landing import GOLD_TABLES, STORED_TABLES, log_refresh, register_views
from bankmart.operators.commits import exists, make_folder
from bankmart.operators.lineage import cut_lineage
from bankmart.operators.snapshot import newest_per_key
from bankmart.plans.gold import CURRENT_KEYS, GOLD_FROM_CURRENT, candidates, publish
from bankmart.plans.quality import REPORT_VIEWS
from bankmart.plans.silver import Silver, build_silver, feed_from_silver
from bankmart.sources.bronze import BronzeStore
from bankmart.streaming.upsert import read_latest, upsert_latest


def refresh_batch(spark: SparkSession, store: BronzeStore, work: str, loads: DataFrame, label: str) -> None:
    """Carry the documents of some bronze ``loads`` into silver and the current tables."""
    silver = build_silver(store.bronze(spark, loads), elements_path=f"{work}/_elements/{label}")
    parts = {}
    for name in Silver.__dataclass_fields__:
        path = f"{work}/silver/silver_{name}/load={label}"
        getattr(silver, name).write.mode("overwrite").parquet(path)
        parts[name] = spark.read.parquet(path)
    feed = feed_from_silver(Silver(**parts))
    for table, (key, ties) in CURRENT_KEYS.items():
        upsert_latest(spark, f"{work}/current/{table}", candidates(feed, table), key, ties, label)
    register_views(spark, {name: gold_table(spark, work, name) for name in STORED_TABLES})
    log_refresh(spark, work, refreshed_tables(spark, store, work))


def gold_table(spark: SparkSession, work: str, name: str) -> DataFrame:
    table = GOLD_FROM_CURRENT[name][0]
    return publish(name, read_latest(spark, f"{work}/current/{table}", *CURRENT_KEYS[table]))


def silver_table(spark: SparkSession, work: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{work}/silver/{name}").drop("load")


def stream_refresh(spark: SparkSession, store: BronzeStore, work: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start carrying newly published bronze loads into silver and gold."""
    commits = store.path(spark, "commits")
    make_folder(spark, commits)
    source = spark.readStream.schema("load string").option("maxFileAge", "36500d").text(commits)
    writer = (source.writeStream
              .foreachBatch(lambda df, batch_id: refresh_batch(spark, store, work, df, f"inc-{batch_id:012d}"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()


def refreshed_tables(spark: SparkSession, store: BronzeStore, work: str) -> dict[str, DataFrame]:
    """Bronze, silver and gold as the incremental refresh left them, by the names a full refresh reports."""
    return {"bronze": store.bronze(spark),
            **{f"silver_{n}": silver_table(spark, work, f"silver_{n}") for n in Silver.__dataclass_fields__},
            **{n: gold_table(spark, work, n) for n in GOLD_TABLES}}


#: What a report view counts; the first of these that it has says how many entities it covers.
ENTITY_COUNTS = ("total_customers", "customer_count", "loan_count", "txn_count")


def published_state(spark: SparkSession, store: BronzeStore, work: str) -> DataFrame:
    """What readers find after the last batch: every table's rows, and the rows and entities of the six report views.

    Tables answer from the refresh log, views are read by name.  The figures are
    stored, so later batches don't change them.
    """
    if not exists(spark, f"{work}/refresh_log"):  # nothing that can be loaded has landed yet
        refresh_batch(spark, store, work, spark.createDataFrame([], "load string"), "inc-")
    log = newest_per_key(spark.read.parquet(f"{work}/refresh_log"), ["table_name"], order=["refreshed_at"])
    state = [log.select(F.col("table_name").alias("object_name"), F.col("rows_written").alias("rows"),
                        F.lit(None).cast("bigint").alias("entities"))]
    for name in REPORT_VIEWS:
        view = spark.table(name)
        counted = next(c for c in view.columns if c in ENTITY_COUNTS)
        state.append(view.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("entities"))
                     .select(F.lit(name).alias("object_name"), "rows", "entities"))
    return cut_lineage(reduce(DataFrame.unionByName, state))
