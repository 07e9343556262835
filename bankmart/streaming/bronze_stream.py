"""Continuous bronze loading from a watched stage folder.

The stage is read with the file stream source (``binaryFile`` format, ``.json``
files only), which records every file it has handed out in its checkpoint, so
a restart resumes where it stopped and a file is never loaded twice.  Each
micro-batch is loaded by :meth:`BronzeStore.load` under the label
``stream-<batch id>``: a batch replayed after a failure rewrites exactly its
own parts, which makes the sink exactly-once.

``maxFileAge`` is lifted so that a file landing late with an old modification
time is still picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankmart.sources.bronze import BronzeStore
from bankmart.sources.stage import LOADABLE_SUFFIX, file_time, relative_path

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stage_stream(spark: SparkSession, stage: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*" + LOADABLE_SUFFIX)
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stage.rstrip("/"))


def load_batch(store: BronzeStore, stage: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    files = batch.select(
        relative_path("path", stage).alias("path"),
        file_time("modificationTime").alias("modified_at"),
        F.col("length"),
        F.md5("content").alias("md5"),
        "content",
    ).where(F.col("path").endswith(LOADABLE_SUFFIX))
    store.load(spark, files.select("path", "modified_at"), files, f"stream-{batch_id:012d}")


def stream_bronze(spark: SparkSession, stage: str, store: BronzeStore, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading the stage continuously into ``store``; returns the running query.

    ``available_now`` processes what has landed and stops (an on-demand
    refresh); ``processing_time`` (for example ``"1 minute"``) keeps running
    with that trigger interval, the refresh lag.
    """
    writer = (stage_stream(spark, stage, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, batch_id: load_batch(store, stage, df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(
        availableNow=available_now)
    return writer.start()
