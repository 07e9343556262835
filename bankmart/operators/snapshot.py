"""Snapshot resolution: newest row per key, and the as-written file choice.

A customer record is newer than another when its file time is later, then its
file name greater, then its record id greater.  The newest row is the first in
a window per key with the rank filter next to it: Spark keeps only each key's
top row in every map task, so a hot key arrives as one row per task, and it
drops every column that neither the order nor the query uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_ORDER = ("src_ts", "src_file", "rec_id")


def _q(name: str) -> str:
    return f"`{name}`"


def newest_per_key(df: DataFrame, keys: Sequence[str], ties: Sequence[str] = (),
                   order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """One row per non-NULL key: the greatest by ``order``, then by ``ties`` (NULL lowest).

    A record can repeat a key with other values.  ``ties`` names a few narrow
    columns that tell such rows apart; rows equal there should be copies.
    """
    newest_first = Window.partitionBy(*[F.col(_q(k)) for k in keys]).orderBy(
        *[F.col(_q(c)).desc() for c in [*order, *ties]])
    return (df.where(" AND ".join(f"{_q(k)} IS NOT NULL" for k in keys))
            .withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1").drop("_rank"))


def distinct_records(customers: DataFrame) -> DataFrame:
    """Customer rows with copies (same ``rec_id``) counted once."""
    return customers.dropDuplicates(["rec_id"])


def parent_lineage(customers: DataFrame, extra: Sequence[str] = ("primary_branch_id",)) -> DataFrame:
    """One row per record with the columns children need from their parent."""
    return customers.select("rec_id", *RECORD_ORDER[:2], *extra).dropDuplicates(["rec_id"])


def kept_documents(customers: DataFrame) -> DataFrame:
    """Customer records of the one document kept per file time (as-written grain).

    Per distinct ``src_ts`` the greatest ``doc_key`` survives; rows with a NULL
    time are dropped.  The per-time winner is a small aggregate; the records
    are then filtered with a semi-join, which adaptive execution splits when
    one time stamp holds most rows.
    """
    winners = (
        customers.where(F.col("src_ts").isNotNull())
        .groupBy("src_ts")
        .agg(F.max("doc_key").alias("doc_key"))
    )
    return customers.join(winners, ["src_ts", "doc_key"], "left_semi")
