"""Versioned (type 2) histories of customer and branch attributes.

Per key, distinct records are ordered oldest first by file time, file name
and record id; consecutive records with equal tracked values (NULLs equal)
form one version.  Versions are found by :func:`version_runs`, which never
sorts all records of one key in one task, so a branch holding a large share
of all customer records is still spread over the cluster.

:func:`merge_customer_history` keeps the history in a persistent folder: it
stores the distinct tracked records, adds a batch, and rewrites only the
histories of customers the batch touched.  Re-running a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators import commits
from bankmart.operators.runs import version_runs
from bankmart.operators.snapshot import RECORD_ORDER
from bankmart.sources.records import Feed

CUSTOMER_TRACKED = ["credit_score", "risk_rating", "customer_segment", "customer_tier", "branch_id", "kyc_status"]
BRANCH_TRACKED = ["branch_name", "branch_type", "city", "state", "region", "staff_count", "established_year"]


def _versions(records: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    v = version_runs(records, key, RECORD_ORDER, tracked)
    return v.withColumn("valid_from", F.col("src_ts"))


def customer_tracked_records(feed: Feed) -> DataFrame:
    """Distinct customer records with the tracked attributes."""
    return (feed.customers.where(F.col("customer_id").isNotNull())
            .select("customer_id", *RECORD_ORDER, "credit_score", "risk_rating", "customer_segment",
                    "customer_tier", F.col("primary_branch_id").alias("branch_id"), "kyc_status")
            .dropDuplicates(["rec_id"]))


def customer_history(records: DataFrame) -> DataFrame:
    v = _versions(records, "customer_id", CUSTOMER_TRACKED)
    return v.select("customer_id", "version", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current")


def branch_history(feed: Feed) -> DataFrame:
    """Versions of each branch's attributes across deliveries."""
    records = (feed.customers.where(F.col("primary_branch_id").isNotNull())
               .select(F.col("primary_branch_id").alias("branch_id"), *RECORD_ORDER,
                       F.col("primary_branch_name").alias("branch_name"),
                       F.col("primary_branch_type").alias("branch_type"),
                       F.col("primary_branch_city").alias("city"), F.col("primary_branch_state").alias("state"),
                       F.col("primary_branch_region").alias("region"),
                       F.col("primary_branch_staff_count").alias("staff_count"),
                       F.col("primary_branch_established_year").alias("established_year"))
               .dropDuplicates(["rec_id"]))
    v = _versions(records, "branch_id", BRANCH_TRACKED)
    return v.select("branch_id", "version", "branch_name", "staff_count", "region", "valid_from", "is_current")


def merge_customer_history(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of tracked records into the history kept under ``folder``.

    Each merge writes a new generation of the distinct tracked records and of
    the published versions, and then publishes its name under ``generations``:
    a run that dies leaves the previous history in place.  A folder that holds
    generations but no published name is damaged and raises an error.
    """
    current = commits.newest(spark, f"{folder}/generations")
    if current is None:
        if commits.exists(spark, f"{folder}/data"):
            raise FileNotFoundError(f"{folder} holds history data, but the list of its generations is missing")
        current = commits.following(None)
        commits.publish(spark, f"{folder}/generations", current)  # an empty history
    cols = ["customer_id", *RECORD_ORDER, *CUSTOMER_TRACKED]
    batch = batch.select(*cols).dropDuplicates(["rec_id"])
    if not commits.exists(spark, f"{folder}/data/{current}"):
        if int(current.split("-")[0]):
            raise FileNotFoundError(f"the published history {folder}/data/{current} is missing")
        records = batch
        history = customer_history(records)
    else:
        old_records = spark.read.parquet(f"{folder}/data/{current}/records")
        old_history = spark.read.parquet(f"{folder}/data/{current}/history")
        new_only = batch.join(old_records.select("rec_id"), "rec_id", "left_anti")
        records = old_records.unionByName(new_only)
        touched = new_only.select("customer_id").distinct()
        rebuilt = customer_history(records.join(touched, "customer_id", "left_semi"))
        history = old_history.join(touched, "customer_id", "left_anti").unionByName(rebuilt)
    generation = commits.following(current)
    records.write.parquet(f"{folder}/data/{generation}/records")
    history.write.parquet(f"{folder}/data/{generation}/history")
    commits.publish(spark, f"{folder}/generations", generation)
    return spark.read.parquet(f"{folder}/data/{generation}/history")
