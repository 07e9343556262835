"""How many rows travel to a Python worker at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hand over ``rows`` rows at a time to what is run inside the block.

    Spark's default of 10,000 documents with their tokens, or of whole files,
    takes several hundred MB in each worker.
    """
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)
