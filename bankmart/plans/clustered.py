"""The transaction fact stored so that a filter on its date or its customer reads a small part.

Rows are cut into slices by date, and each slice is sorted by customer and cut
again.  With ``n`` parts there are about ``sqrt(n)`` slices, and a date or a
customer shares parts with other values only at the ends of its range: at most
two slices for a date, and two parts of each slice for a customer.  One busy
day or customer fills parts of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.sequence import numbered

LEAST_PARTS = 64
ROWS_PER_PART = 1_000_000


def _date_slices(transactions: DataFrame, rows: int, slices: int) -> DataFrame:
    """Add ``_slice``: equal shares of the rows in order of date; a date on a border, or a busy one, is spread by a hash."""
    days = transactions.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("_n"))
    # One row per calendar day: small enough to add up in one task and to broadcast.
    placed = days.selectExpr("transaction_date AS _day", "_n", "sum(_n) OVER (ORDER BY transaction_date) - _n AS _before")
    place = F.col("_before") + F.pmod(F.xxhash64("transaction_id"), F.col("_n"))
    return (transactions.join(F.broadcast(placed), F.col("transaction_date").eqNullSafe(F.col("_day")))
            .withColumn("_slice", F.floor(place * slices / rows)).drop("_day", "_n", "_before"))


def store_clustered(transactions: DataFrame, folder: str, least_parts: int = LEAST_PARTS, rows_per_part: int = ROWS_PER_PART) -> None:
    """Write ``transactions`` (unique ``transaction_id``) under ``folder``, with the range of values in each part.

    There are ``least_parts`` parts or more, of at most ``rows_per_part`` rows; fewer rows get a part each.
    """
    rows = transactions.count()
    parts = max(1, min(rows, max(least_parts, math.ceil(rows / rows_per_part))))
    sliced = _date_slices(transactions, max(1, rows), math.ceil(math.sqrt(parts)))
    placed = numbered(sliced, ["_slice", "customer_id", "transaction_id"], f"{folder}/sorted")
    # floor(number * parts / rows) in whole numbers, so that every part gets a row.
    part = F.expr(f"_number * {parts} DIV {max(1, rows)}")
    writer = placed.withColumn("part", part).drop("_slice", "_number").write
    (writer.partitionBy("part") if rows else writer).parquet(f"{folder}/rows")  # without rows there is no part to keep the columns
    stored = transactions.sparkSession.read.parquet(f"{folder}/rows")
    stored.groupBy(F.col("part").cast("bigint").alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("transaction_date").alias("min_date"), F.max("transaction_date").alias("max_date"),
        F.min("customer_id").alias("min_customer_id"), F.max("customer_id").alias("max_customer_id")).write.parquet(f"{folder}/parts")


def part_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored part: its rows, and the smallest and largest date and customer in it."""
    return spark.read.parquet(f"{folder}/parts")


def _within(value: Column, name: str) -> Column:
    return value.between(F.col(f"min_{name}"), F.col(f"max_{name}"))


def read_clustered(spark: SparkSession, folder: str, day=None, customer_id: str | None = None) -> DataFrame:
    """Stored transactions, of one day or one customer if given; parts whose range excludes them aren't read."""
    stored = spark.read.parquet(f"{folder}/rows")
    for value, column, name in ((day, "transaction_date", "date"), (customer_id, "customer_id", "customer_id")):
        if value is not None:
            holding = part_ranges(spark, folder).where(_within(F.lit(value), name)).select("part")
            stored = stored.join(F.broadcast(holding), "part", "left_semi").where(F.col(column) == F.lit(value))
    return stored.drop("part")
