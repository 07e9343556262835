"""How filters of documents interact when they are applied one after another.

Which filters a document fails decides where every order of the filters
removes it: at the first filter in that order which it fails.  So Spark counts
the documents of each part by the set of filters they fail, and small matrices
do the rest.  ``fails[m, f]`` says whether set ``m`` holds filter ``f``;
``place[o, f]`` is the place of filter ``f`` in order ``o`` (the inverse of the
order).  Their min-plus product, with 0 for a filter that fails and infinity for
one that doesn't, is the step at which order ``o`` removes the documents of set ``m``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

#: The filters, as letters: short texts, repeated words, capital letters, signs, copies.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(65, 91))
_SIGNS = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")
_MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_by_text(text: str) -> int:
    """The filters that a text fails by itself, as bits: A is 1, B is 2, C is 4, D is 8."""
    data = text.encode()
    words = data.split()  # bytes are split at space and \x09-\x0D only
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, _CAPITALS))) > 2 * len(text)) << 2
            | (len(data) > len(data.translate(None, _SIGNS))) << 3)


@F.arrow_udf(IntegerType())
def _failed(texts: pa.Array) -> pa.Array:
    return pa.array([failed_by_text(text or "") for text in texts.to_pylist()], pa.int32())


def failed_filters(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and the filters that each document fails, as bits.

    A document is a copy if a smaller id has the same text anywhere in the
    table.  A missing text counts as empty; a document without an id is no copy
    and makes none.
    """
    marked = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), _failed("text").alias("failed"))
    originals = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    # The smallest id of a text is joined by both, so many copies of one text are many keys.
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return marked.join(originals, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(copy, F.col("failed") + _COPY).otherwise(F.col("failed")).alias("failed"))


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All orders of the filters, whether each set of filters holds each filter, and each order's removal step of each set.

    Steps count from 0; a set without filters is removed at step ``filters``, that is, never.
    """
    orders = np.array(list(permutations(range(filters))))
    place = np.argsort(orders, axis=1)
    fails = (np.arange(1 << filters)[:, None] >> np.arange(filters) & 1).astype(bool)
    return orders, fails, np.where(fails, place[:, None, :], filters).min(axis=2)


def audit_counts(counts: np.ndarray) -> np.ndarray:
    """For documents counted by failed filters, ``counts[part, set, (all, good, toxic)]``: ``[part, order, step, measure]``."""
    filters = int(counts.shape[1]).bit_length() - 1
    orders, fails, steps = removal_steps(filters)
    out = np.zeros((len(counts), len(orders), filters, len(_MEASURES)), np.int64)
    everything = counts[:, :, 0]
    order = np.repeat(np.arange(len(orders)), steps.shape[1])
    lost = np.zeros((len(orders), filters + 1, len(counts), 3), np.int64)
    np.add.at(lost, (order, steps.ravel()), np.tile(counts.transpose(1, 0, 2), (len(orders), 1, 1)))
    removed = lost[:, :filters].transpose(2, 0, 1, 3)
    out[..., 0] = everything.sum(1)[:, None, None] - np.cumsum(removed[..., 0], axis=2)
    out[..., [1, 4, 5]] = removed
    failing = everything @ fails
    alone = everything[:, 1 << np.arange(filters)]
    out[..., 2] = failing[:, orders] - removed[..., 0]
    out[..., 3] = alone[:, orders]
    shares = np.zeros((filters, len(counts)), np.int64)
    np.add.at(shares, orders.ravel(), removed[..., 0].reshape(len(counts), -1).T)
    out[..., 6] = shares.T[:, orders]
    return out


def _audited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = ["".join(FILTERS[f] for f in order) for order in permutations(range(len(FILTERS)))]
    steps = len(orders) * len(FILTERS)
    for batch in batches:
        for part, sets in zip(batch.column("part"), batch.column("sets").to_pylist()):
            counts = np.zeros((1, 1 << len(FILTERS), 3), np.int64)
            for row in sets:
                counts[0, row["failed"]] = row["n"], row["good"], row["toxic"]
            found = audit_counts(counts).reshape(steps, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * steps, pa.string()), pa.array(np.repeat(orders, len(FILTERS))),
                 pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))), *map(pa.array, found.T.copy())],
                ["part", "filter_order", "step", *_MEASURES])


def _any(flag: str) -> Column:
    return F.max(F.when(F.col(flag) == 1, 1).otherwise(0)).alias(flag)


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters removes, for each source (``part``).

    ``kept`` documents are left after the step and ``removed`` go at it;
    ``redundant`` ones fail its filter but went before, ``unique_fails`` fail no
    other filter, ``good_lost`` and ``toxic_lost`` are removed documents so
    labelled, and ``shapley`` is what the filter removes over all orders together.

    A document without a label is neither good nor toxic; if it has several
    labels, one is enough.  Repeated rows count each, a missing source is the
    empty part, other columns are ignored, and no documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(_any("quality"), _any("toxic"))
    sets = failed_filters(documents).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    # One row for each set of filters, so 32 at most in a part.
    parts = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    columns = ", ".join(f"{name} bigint" for name in _MEASURES)
    return parts.mapInArrow(_audited, f"part string, filter_order string, step int, {columns}")
