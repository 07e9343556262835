"""Token counts of texts.

Words of a batch are held as ragged arrays and merged in step, each by its own
lowest-ranked pair per round (``bpe.merge``); the surviving symbols are
counted and the tokens themselves are never built.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.bpe import encoder


def token_count(path: str):
    """A column function from text to its number of tokens; a missing text has 0.

    ``path`` is a vocabulary file that every executor can read.
    """
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(path).counts(texts), pa.int64())

    return count


def token_counts(documents: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens, and whether a document is over ``limit`` tokens.

    A missing text counts as empty.  Repeated rows each get a row; other
    columns are ignored.
    """
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                               token_count(path)("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
