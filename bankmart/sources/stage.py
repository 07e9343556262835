"""The landing stage: a folder (any Hadoop-compatible path) of delivered files.

Listing uses the ``binaryFile`` source with the ``content`` column pruned, so
no file body is read.  Spark's file sources skip zero-length files; those are
added from a Hadoop ``FileSystem`` listing restricted to empty files, so the
listing holds every landed file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOADABLE_SUFFIX = ".json"


def file_time(col: Column | str) -> Column:
    """A file's modification instant as a zone-less UTC wall-clock time, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A Python datetime as a zone-less timestamp literal, independent of any zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _root(stage: str) -> str:
    return stage.rstrip("/")


def relative_path(col: str, stage: str) -> Column:
    """Path of a file relative to the stage folder, whatever URI scheme Spark reports."""
    root = _root(stage).split(":", 1)[-1].lstrip("/")
    return F.regexp_replace(F.col(col), "^.*?" + _regex_escape(root) + "/", "")


def _regex_escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch)
    return "".join(out)


def _binary_files(spark: SparkSession, stage: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(_root(stage))


def _empty_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Zero-length files: names that Spark's index of ``files`` holds but its rows lack.

    The names go to Spark as one list; only empty files are looked up one by one.
    """
    jvm = spark.sparkContext._jvm
    listing = jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files._jdf.inputFiles()))
    indexed = DataFrame(spark._jsparkSession.createDataset(listing, jvm.org.apache.spark.sql.Encoders.STRING()).toDF(), spark)
    names = indexed.select(F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B"))).alias("path"))
    plain = F.regexp_replace("path", "^[a-z0-9]+:/+", "/")  # file:/a and file:///a are one path
    empty = names.withColumn("_p", plain).join(files.select(plain.alias("_p")), "_p", "left_anti").select("path")
    conf, rows = spark.sparkContext._jsc.hadoopConfiguration(), []
    for row in empty.toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(row.path)
        rows.append((row.path, 0, path.getFileSystem(conf).getFileStatus(path).getModificationTime()))
    found = spark.createDataFrame(rows, "path string, length bigint, mtime_ms bigint")
    return found.select("path", "length", F.timestamp_millis("mtime_ms").alias("modificationTime"))


def list_stage(spark: SparkSession, stage: str) -> DataFrame:
    """One row per landed file: relative path, length, modification time, loadable flag."""
    landed = _binary_files(spark, stage)
    files = landed.select("path", "length", "modificationTime")
    files = files.unionByName(_empty_files(spark, landed))
    rel = relative_path("path", stage)
    return files.select(
        rel.alias("path"),
        F.col("length").cast("bigint").alias("length"),
        file_time("modificationTime").alias("modified_at"),
        rel.endswith(LOADABLE_SUFFIX).alias("loadable"),
    )


def loadable_files(spark: SparkSession, stage: str) -> DataFrame:
    """Loadable files (``.json`` suffix, case-sensitive) with their bytes and MD5."""
    files = _binary_files(spark, stage, "*" + LOADABLE_SUFFIX)
    return files.select(
        relative_path("path", stage).alias("path"),
        file_time("modificationTime").alias("modified_at"),
        F.col("length").cast("bigint").alias("length"),
        F.md5("content").alias("md5"),
        "content",
    ).where(F.col("path").endswith(LOADABLE_SUFFIX))
