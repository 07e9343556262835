"""The bronze table: one row per valid landed document, with lineage.

A :class:`BronzeStore` lives in one folder of shared storage and holds four
tables, each a folder of ``load=<label>`` parts:

* ``bronze``   id, file time, the document as a variant, customer count,
  version label, file name, load time, MD5 of the file, position in the file.
* ``rejects``  every refused value with its file, position and reason.
* ``column_checks`` per load and column rule: rows checked and rows that break it.
* ``load_log`` one row per file and load: status, rows parsed and loaded,
  first error, load time.  Files already in the log (same path and
  modification time) are not loaded again.

A load writes its parts and then publishes its label under ``commits``.
Readers see published loads only, so a load that dies on the way leaves no
trace and is simply run again; a published one is never rewritten.  A reload
fills a new generation of all tables, which replaces the old one for every
reader when it is published.

The id of a document is a hash of its path, file time and position, so it
doesn't depend on what else was loaded.  A load whose ids are not unique over
the table is refused.

Document splitting runs once per load: its output is written to the load's
work folder and every table is derived from that written copy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.batches import small_batches
from bankmart.operators.commits import exists, following, newest, publish
from bankmart.sources.documents import JsonFormat, split_documents
from bankmart.sources.stage import list_stage, loadable_files, ntz_literal

JSON_VERSION = "1.0"
#: Files that a Python worker holds at once while it splits them.
FILES_TOGETHER = 8

BRONZE_COLUMNS = [
    "id", "index_record_ts", "json_data", "record_count", "json_version", "_stg_file_name",
    "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts", "_doc_pos",
]
BRONZE_SCHEMA = (
    "id bigint, index_record_ts timestamp_ntz, json_data variant, record_count bigint, json_version string, "
    "_stg_file_name string, _stg_file_load_ts timestamp_ntz, _stg_file_md5 string, "
    "_copy_data_ts timestamp_ntz, _doc_pos bigint"
)
REJECT_SCHEMA = "path string, modified_at timestamp_ntz, doc_pos bigint, reason string"
#: Columns of the bronze table that need a value, and the most characters of its texts.
REQUIRED = ("id", "index_record_ts", "json_data", "record_count", "json_version")
MAX_LENGTH = {"json_version": 255, "_stg_file_name": 500, "_stg_file_md5": 64}
CHECK_SCHEMA = "column_name string, rule string, max_chars bigint, checked bigint, violations bigint"
LOG_SCHEMA = (
    "path string, modified_at timestamp_ntz, status string, rows_loaded bigint, rows_parsed bigint, "
    "first_error string, last_load_time timestamp_ntz"
)


def column_rules() -> list[tuple[str, str, int | None, Column]]:
    """(column, rule, limit, whether a bronze row breaks it) of every column rule."""
    return [*[(c, "not_null", None, F.col(c).isNull()) for c in REQUIRED],
            *[(c, "max_length", most, F.coalesce(F.length(c) > most, F.lit(False))) for c, most in MAX_LENGTH.items()]]


def column_checks(rows: DataFrame) -> DataFrame:
    """One row per column rule, counted in one pass over candidate bronze rows."""
    rules = column_rules()
    counts = rows.agg(F.count(F.lit(1)).alias("checked"), *[F.count_if(broken).alias(f"v{i}") for i, (*_, broken) in enumerate(rules)])
    return counts.select("checked", F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.lit(most).cast("bigint").alias("max_chars"),
                 F.col(f"v{i}").alias("violations")) for i, (column, rule, most, _) in enumerate(rules)]))).select(
        "column_name", "rule", "max_chars", "checked", "violations")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class BronzeStore:
    def __init__(self, root: str, fmt: JsonFormat = JsonFormat(), version: str = JSON_VERSION,
                 generation: str | None = None):
        """``generation`` fixes the generation to work on; by default it is the newest published one."""
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.version = version
        self.generation = generation

    # -- tables ----------------------------------------------------------------

    def path(self, spark: SparkSession, table: str) -> str:
        generation = self.generation or newest(spark, f"{self.root}/generations") or "start"
        return f"{self.root}/{generation}/{table}"

    def loads(self, spark: SparkSession) -> DataFrame:
        """The labels (``load``) of all published loads."""
        commits = self.path(spark, "commits")
        if not exists(spark, commits):
            return spark.createDataFrame([], "load string")
        return spark.read.schema("load string").text(commits)

    def _read(self, spark: SparkSession, table: str, schema: str, loads: DataFrame | None = None) -> DataFrame:
        path = self.path(spark, table)
        if not exists(spark, path):
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, load string").parquet(path)
        return rows.join(self.loads(spark) if loads is None else loads, "load", "left_semi").drop("load")

    def bronze(self, spark: SparkSession, loads: DataFrame | None = None) -> DataFrame:
        """The bronze table, or the part of it that came with some ``loads``."""
        return self._read(spark, "bronze", BRONZE_SCHEMA, loads)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "rejects", REJECT_SCHEMA)

    def column_checks(self, spark: SparkSession) -> DataFrame:
        """Rows checked and rows that break each column rule, over all loads."""
        return self._read(spark, "column_checks", CHECK_SCHEMA).groupBy("column_name", "rule", "max_chars").agg(
            F.sum("checked").alias("checked"), F.sum("violations").alias("violations"))

    def load_log(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "load_log", LOG_SCHEMA)

    # -- loads -------------------------------------------------------------------

    def ingest(self, spark: SparkSession, stage: str, load_ts: dt.datetime | None = None) -> None:
        """Append every loadable stage file not loaded before."""
        listed = list_stage(spark, stage).where("loadable").select("path", "modified_at")
        self.load(spark, listed, loadable_files(spark, stage), f"batch-{uuid.uuid4().hex[:12]}", load_ts)

    def reload(self, spark: SparkSession, stage: str, load_ts: dt.datetime | None = None) -> None:
        """Replace the tables by a load of the whole stage, forgetting every earlier load."""
        generation = following(newest(spark, f"{self.root}/generations"))
        BronzeStore(self.root, self.fmt, self.version, generation).ingest(spark, stage, load_ts)
        publish(spark, f"{self.root}/generations", generation)

    def load(self, spark: SparkSession, listed: DataFrame, contents: DataFrame, label: str,
             load_ts: dt.datetime | None = None) -> None:
        """Load one batch of files under ``label``; a label that was published is left as it is.

        ``listed`` holds (path, modified_at) of every file of the batch, empty
        ones included; ``contents`` adds md5 and content for the non-empty ones.
        """
        if exists(spark, f"{self.path(spark, 'commits')}/{label}"):
            return
        load_ts = load_ts or now_utc()
        work, file = self.path(spark, f"_work/{label}"), ["path", "modified_at"]
        # Written first: its size is then known, and file bodies are not shuffled to join a short list.
        (listed.join(self.load_log(spark).select(*file), file, "left_anti")
         .write.mode("overwrite").parquet(f"{work}/files"))
        listed = spark.read.parquet(f"{work}/files")
        with small_batches(spark, FILES_TOGETHER):
            split_documents(contents.join(listed, file, "left_semi"), self.fmt).write.mode("overwrite").parquet(f"{work}/docs")
        stamp = ntz_literal(load_ts)
        rows = spark.read.parquet(f"{work}/docs").select(
            "path", "modified_at", "doc_pos", "reason",
            F.xxhash64("path", "modified_at", "doc_pos").alias("id"),
            F.col("modified_at").alias("index_record_ts"),
            "json_data",
            F.col("record_count").cast("bigint").alias("record_count"),
            F.lit(self.version).alias("json_version"),
            F.col("path").alias("_stg_file_name"),
            F.col("modified_at").alias("_stg_file_load_ts"),
            F.col("md5").alias("_stg_file_md5"),
            stamp.alias("_copy_data_ts"),
            F.col("doc_pos").alias("_doc_pos"),
        )
        column_checks(rows.where("reason IS NULL OR reason NOT IN ('not_utf8', 'parse', 'too_large')")).write.mode("overwrite").parquet(
            f"{self.path(spark, 'column_checks')}/load={label}")
        # What the splitter refused keeps its reason; other rows name the first column rule that they break.
        docs = rows.withColumn("reason", F.coalesce("reason", *[
            F.when(broken, F.lit(f"{rule}:{column}")) for column, rule, _, broken in column_rules()]))
        bronze = docs.where(F.col("reason").isNull()).select(*BRONZE_COLUMNS)
        part = f"{self.path(spark, 'bronze')}/load={label}"
        bronze.write.mode("overwrite").parquet(part)
        self._refuse_taken_ids(spark, spark.read.parquet(part))

        rejects = docs.where(F.col("reason").isNotNull()).select("path", "modified_at", "doc_pos", "reason")
        rejects.write.mode("overwrite").parquet(f"{self.path(spark, 'rejects')}/load={label}")

        stats = docs.groupBy("path", "modified_at").agg(
            F.count(F.lit(1)).alias("rows_parsed"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
            F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(), F.coalesce(F.col("doc_pos"), F.lit(-1))))
            .alias("first_error"),
        )
        zero = F.lit(0).cast("bigint")
        log = listed.join(stats, ["path", "modified_at"], "left").select(
            "path", "modified_at",
            F.when(F.coalesce("rows_parsed", zero) == F.coalesce("rows_loaded", zero), "Loaded")
            .when(F.coalesce("rows_loaded", zero) == 0, "Load failed")
            .otherwise("Partially loaded").alias("status"),
            F.coalesce("rows_loaded", zero).alias("rows_loaded"),
            F.coalesce("rows_parsed", zero).alias("rows_parsed"),
            "first_error",
            stamp.alias("last_load_time"),
        )
        log.write.mode("overwrite").parquet(f"{self.path(spark, 'load_log')}/load={label}")
        publish(spark, self.path(spark, "commits"), label)

    def _refuse_taken_ids(self, spark: SparkSession, loaded: DataFrame) -> None:
        """Raise if two documents share an id, within the load or with the table; reads ids only."""
        new = loaded.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        taken = new.where("n > 1").select("id").unionByName(
            self.bronze(spark).select("id").join(new.select("id"), "id", "left_semi"))
        if clash := taken.take(1):
            raise ValueError(f"two documents hash to id {clash[0].id}; deliver one of their files under another name")
