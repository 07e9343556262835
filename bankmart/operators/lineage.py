"""Cutting lineage of intermediate results that several plans reuse.

A result used by many branches of one plan (the per-record weights of the
as-written grain, for example) is written once with ``checkpoint()`` into the
cluster's shared checkpoint folder.  Later plans read it as a plain scan, so
they neither recompute it nor grow with its lineage, and a lost executor does
not force a recomputation from the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bankmart.session import shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
