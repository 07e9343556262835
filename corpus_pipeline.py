"""Prepare the documents of a folder for training a language model.

Each stage works on what the one before it kept.  ``run`` writes every stage
as Parquet into the shared folder of the cluster and reads it again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import langid, packing, pii, quality_rules, simhash
from bankmart.operators.batches import small_batches
from bankmart.session import new_workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language; set ``lang`` to the main language found, also where a label differs."""
    known = langid.language(langid.trained(docs)).asNondeterministic()  # so that it runs once per row
    found = docs.withColumn("_found", known("text")).where(F.col("_found.lang_pred") != langid.UNKNOWN)
    return found.withColumn("lang", F.col("_found.lang_pred")).select(docs.columns)


def keep_running_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule, as a missing or empty text does; repeated rows fare alike."""
    text = F.coalesce("text", F.lit(""))
    return docs.where(quality_rules.verdict(quality_rules.measures(text), text, F.col("lang")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Documents without an id take part; one stays only if its whole group has none.
    An id that two texts share stands for two documents, a repeated row for one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text"))
    marked = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(marked.select(F.col("_row").alias("doc_id"), "text"), shingle=4, distance=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return marked.dropDuplicates(["_row"]).join(first, "_row", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder in place of each piece of personal data; a missing or empty text and repeated rows stay as they are."""
    hidden = docs.withColumn("text", pii.masked(pii.trained(docs)).asNondeterministic()("text"))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences; a missing or empty text is its end token, repeated rows are packed each."""
    # Fewer documents at a time than by default: the workers still hold memory from the stages before.
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), together=200)


STAGES = [
    ("language", keep_known_languages),
    ("quality rules", keep_running_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
