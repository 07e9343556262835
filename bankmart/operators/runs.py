"""Runs of equal values in a per-key order, without sorting a whole key in one task.

A version history needs, for each record, whether its tracked values differ
from the previous record of the same key.  ``Window.partitionBy(key)`` would
sort every record of a key in one task, and one key (a branch, say) may hold a
large share of all rows.  Instead the rows are range-partitioned on
``(key, order)``, so a large key is cut into slices across partitions; changes
are found inside each (partition, key) slice, and slices are stitched with a
per-key window over the slices themselves, of which a key has at most one per
partition.  Version numbers are the slice's offset plus a running count inside
the slice; ``valid_to`` and ``is_current`` come from joins on (key, version).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.operators.lineage import cut_lineage


def version_runs(records: DataFrame, key: str, order: Sequence[str], tracked: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """One row per version: key, version (from 1), the tracked values, the order columns of its
    first record, ``valid_to`` (first order column of the next version) and ``is_current``."""
    order, tracked = list(order), list(tracked)
    values = F.struct(*[F.col(c) for c in tracked])
    position = F.struct(*[F.col(c) for c in order])
    ranged = records.repartitionByRange(partitions, key, *order) if partitions else \
        records.repartitionByRange(key, *order)
    rows = ranged.withColumn("_slice", F.spark_partition_id()).withColumn("_v", values)

    in_slice = Window.partitionBy("_slice", key).orderBy(*order)
    rows = (rows.withColumn("_rn", F.row_number().over(in_slice))
            .withColumn("_prev", F.lag("_v").over(in_slice))
            .withColumn("_chg", F.when((F.col("_rn") > 1) & ~F.col("_prev").eqNullSafe(F.col("_v")), 1).otherwise(0)))
    # Range bounds are sampled: fix the slices once so both uses below see the same ones.
    rows = cut_lineage(rows)

    slices = rows.groupBy("_slice", key).agg(
        F.min_by("_v", position).alias("_first_v"),
        F.max_by("_v", position).alias("_last_v"),
        F.sum("_chg").alias("_inner"),
    )
    across = Window.partitionBy(key).orderBy("_slice")
    slices = (slices.withColumn("_before", F.lag("_last_v").over(across))
              .withColumn("_first_start",
                          F.when(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_first_v")), 1)
                          .otherwise(0))
              .withColumn("_offset", F.coalesce(
                  F.sum(F.col("_first_start") + F.col("_inner")).over(
                      across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))

    starts = (rows.join(slices.select("_slice", key, "_first_start", "_offset"), ["_slice", key])
              .withColumn("_start", F.when(F.col("_rn") == 1, F.col("_first_start")).otherwise(F.col("_chg")))
              .withColumn("version", (F.col("_offset") + F.sum("_start").over(
                  in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))).cast("bigint"))
              .where(F.col("_start") == 1)
              .select(key, "version", *tracked, *order))

    following = starts.select(key, (F.col("version") - 1).alias("version"), F.col(order[0]).alias("valid_to"))
    last = starts.groupBy(key).agg(F.max("version").alias("_last"))
    return (starts.join(following, [key, "version"], "left").join(last, key)
            .withColumn("is_current", F.col("version") == F.col("_last")).drop("_last"))
