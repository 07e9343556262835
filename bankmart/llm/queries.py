"""Each operator applied to a folder of tables, with production settings.

Every function takes a session and the folder that holds ``documents``,
``labels`` and ``embeddings`` as Parquet.  Vocabulary files come from the
folder that the environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm import (collocations, embeddings, filter_audit, forced, langid, packing, pii, quality_model, quality_rules,
                          repeated_lines, sharding, simhash, token_counts)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    """A fifth of the documents, by a checksum of the id; models never learn their labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the component of near copies it belongs to."""
    return simhash.near_duplicates(_read(spark, folder, "documents"), shingle=4, distance=4)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its tokens and of the text decoded from them."""
    digests = forced.round_trip_digests(_vocabulary("word_bpe_49k.json"))
    return _read(spark, folder, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the labelled documents that aren't held out."""
    documents = _read(spark, folder, "documents")
    model = langid.trained(documents.where(~_held_out()))
    return documents.select("doc_id", _held_out().alias("held_out"), langid.language(model)("text").alias("l")).select(
        "doc_id", "held_out", "l.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled documents that aren't held out."""
    documents = _read(spark, folder, "documents")
    model = quality_model.trained(documents.where(~_held_out()), _read(spark, folder, "labels").where(~_held_out()))
    return documents.select("doc_id", _held_out().alias("held_out"), quality_model.quality(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and component of every embedding."""
    return embeddings.near_duplicates(_read(spark, folder, "embeddings"), threshold=0.9)


def _ids_crc32() -> Callable[[str], Column]:
    """A column function from a list of tokens to their CRC-32, as little-endian numbers of four bytes."""
    @F.arrow_udf("bigint")
    def checks(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<u4")
        return pa.array([zlib.crc32(values[start:end]) for start, end in pairwise(ids.offsets.to_pylist())], pa.int64())

    return checks


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a digest of its tokens."""
    pieces = packing.packed(_read(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), window=1024, end=0)
    return pieces.select("doc_id", "start", "length", _ids_crc32()("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(_read(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), limit=512)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and one, and the CRC-32 of its text.

    A missing text has size 1.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.sharded(_read(spark, folder, "documents"), shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of spans of regular form, and the list of all spans."""
    documents = _read(spark, folder, "documents")
    spans = pii.personal_data(pii.trained(documents))
    found = documents.select("doc_id", spans("text").alias("s")).withColumn("b", F.filter("s", lambda s: s["base"]))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("b", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in pii.KINDS], F.sha2(listed("b"), 256).alias("base_sha256"),
                        listed("s").alias("spans"))


def assessed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return quality_rules.assessed(_read(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them an earlier document holds, and a digest of the text without those."""
    found = repeated_lines.without_repeated_lines(_read(spark, folder, "documents"), least=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations.collocations(_read(spark, folder, "documents"), top=2000, least=30, inside=80)


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove in every order, per source."""
    return filter_audit.filter_interactions(_read(spark, folder, "documents"), _read(spark, folder, "labels"))
