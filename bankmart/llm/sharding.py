"""A reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers 0..N-1.  A Feistel network permutes these numbers: its
domain is the smallest rectangle that holds them, and a number that lands
beyond the end walks on along its cycle until it lands inside.  Position p of
the shuffled order is slot ``p div shards`` of shard ``p mod shards``, so
anyone can compute where a row number went.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

#: Fine buckets whose sizes are summed up to number the rows; a fixed count, so that table can be broadcast.
BUCKETS = 1 << 16
ROUNDS = 6


def row_numbers(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Number the rows from 0, without gaps, by a hash of ``columns``; equal rows are interchangeable.

    Equal rows are counted first and spread out at the end, so a row repeated
    any number of times is one row in every shuffle.
    """
    bucket = F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).alias("_bucket")
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).select("*", bucket)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Counted over the rows themselves, so that only bucket numbers are shuffled for it.
    starts = (rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    first = distinct.withColumn("_within", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    return (first.join(F.broadcast(starts), "_bucket")
            .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
            .select(*columns, (F.col("_start") + F.col("_within") + F.col("_copy")).alias("row_number")))


def feistel(number: Column, height: int, width: int, seed: int) -> Column:
    """A permutation of 0..height*width-1: halves of different size take turns."""
    def step(halves: Column, turn: Column) -> Column:
        size = F.when(turn % 2 == 0, F.lit(height)).otherwise(F.lit(width)).cast("bigint")
        mixed = F.pmod(halves["a"] + F.pmod(F.xxhash64(halves["b"], turn, F.lit(seed)), size), size)
        return F.struct(halves["b"].alias("a"), mixed.alias("b"))

    start = F.struct(F.pmod(number, F.lit(height)).cast("bigint").alias("a"),
                     F.floor(number / F.lit(height)).cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step,
                       lambda halves: halves["b"] * F.lit(height) + halves["a"])


def permuted(spark, number: Column, count: int, seed: int = 0) -> Column:
    """A permutation of 0..count-1.

    How many extra steps the longest walk takes is found by walking the few
    numbers beyond the end, fewer than the square root of ``count`` and one.
    With every step each walk that will end has one start less, so once their
    number stays the same, the rest are cycles that no number inside enters.
    """
    height = max(1, math.isqrt(max(count - 1, 0)) + 1)
    width = max(1, -(-count // height))
    walks, before, outside = 0, None, height * width - count
    while outside and outside != before:
        walks += 1
        again = F.aggregate(F.sequence(F.lit(1), F.lit(walks)), F.col("id"), lambda n, _: F.when(
            n < count, n).otherwise(feistel(n, height, width, seed)))
        before, outside = outside, spark.range(count, height * width).where(again >= count).count()
    return F.aggregate(F.sequence(F.lit(0), F.lit(walks)), number, lambda n, step: F.when(
        (step > 0) & (n < count), n).otherwise(feistel(n, height, width, seed)))


def _named(column: str) -> Column:
    return F.col(f"`{column}`")


def sharded(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """All columns of every document, with its ``shard`` and its ``slot`` there.

    Shards differ by at most one row.  The result depends on the rows alone,
    not on their order or partitions; repeated rows each get a place.  Columns
    that were named ``shard`` or ``slot`` are replaced.  Maps count as equal
    whatever the order of their entries; other columns must be of types that
    Spark can sort.
    """
    kept = [field for field in documents.schema if field.name not in ("shard", "slot")]
    maps = {field.name for field in kept if isinstance(field.dataType, MapType)}
    # Sortable, and under names that the numbering can't clash with.
    plain = documents.select(*[(F.array_sort(F.map_entries(_named(f.name))) if f.name in maps else _named(f.name)).alias(f"_{i}")
                               for i, f in enumerate(kept)])
    place = permuted(documents.sparkSession, F.col("row_number"), documents.count(), seed)
    return row_numbers(plain, plain.columns).withColumn("_place", place).select(
        *[(F.map_from_entries(f"_{i}") if f.name in maps else F.col(f"_{i}")).alias(f.name) for i, f in enumerate(kept)],
        (F.col("_place") % shards).cast("int").alias("shard"), F.floor(F.col("_place") / shards).cast("bigint").alias("slot"))
