"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by pseudo-random rotations (random signs and fast Hadamard
transforms, three times over) and hashed to the nearest signed axis.  Two such
hashes name a bucket of one table.  Besides its own bucket a vector is put in
those it missed by least.  Vectors that meet in a bucket are compared by their
cosine in double precision.

Links found this way give the components; all links inside a component are
then counted by comparing its vectors block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.neighbours import CELLS, dealt, links, whole_groups
from bankmart.llm.simhash import both_ways
from bankmart.operators.lineage import cut_lineage
from bankmart.plans.clusters import connected_components

TABLES = 6
PROBES = 2
HASHES = 2
#: Vectors of one bucket or component that a task compares with each other or with as many others.
BLOCK = 2048


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; vectors are padded to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        turned *= sign
        step = 1
        while step < size:
            halves = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(turned), size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The buckets of each vector: for every table its own and the ``probes`` nearest others."""
    rows = np.arange(len(vectors))
    out = []
    for table in range(tables):
        codes, losses = [], []
        for k in range(HASHES):
            turned = rotated(vectors, table * HASHES + k)
            order = np.argsort(-np.abs(turned), axis=1)[:, :probes + 1]
            reach = np.take_along_axis(turned, order, axis=1)
            codes.append(order * 2 + (reach < 0))
            losses.append(np.abs(reach[:, :1]) - np.abs(reach))
        width = 2 * turned.shape[1]
        # All choices of axes, the least loss first: the vector's own bucket, then the probes.
        choice = np.array([(i, j) for i in range(probes + 1) for j in range(probes + 1 - i)])
        choice = choice[(choice < codes[0].shape[1]).all(axis=1)]
        loss = losses[0][:, choice[:, 0]] ** 2 + losses[1][:, choice[:, 1]] ** 2
        best = choice[np.argsort(loss, axis=1)[:, :probes + 1]]
        out.append((table * width + codes[0][rows[:, None], best[..., 0]]) * width + codes[1][rows[:, None], best[..., 1]])
    return np.concatenate(out, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows of length one; shorter ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(lists), sizes.max(initial=1)))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bucket_column(tables: int, probes: int):
    @F.arrow_udf("array<bigint>")
    def of(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        found: list[list[int]] = [[]] * len(vectors)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for i, row in zip(same.tolist(), buckets(_matrix(vectors.take(pa.array(same))), tables, probes).tolist()):
                found[i] = row
        return pa.array(found, pa.list_(pa.int64()))

    return of


def near_duplicates(embeddings: DataFrame, threshold: float = 0.9, tables: int = TABLES, probes: int = PROBES,
                    block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors are linked when their cosine is at least ``threshold``; those of
    different length never are.  A vector that is missing, empty or zero, or
    holds a missing or non-finite component links with nothing, not even its
    copies.  Equal vectors are compared once.  Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        vector, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.col("embedding")).alias("embedding"))
    classes = cut_lineage(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    hashed = classes.select("rep", "embedding", F.explode(F.array_distinct(_bucket_column(tables, probes)("embedding"))).alias("bucket"),
                            F.size("embedding").alias("dimensions"))
    keyed = hashed.select("rep", "embedding", F.xxhash64("bucket", "dimensions").alias("bucket"))

    def cosines(table: pa.Table):
        unit = _matrix(table["embedding"])

        def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            if i.ndim == 2:
                return unit[i[:, 0]] @ unit[j[0]].T >= threshold
            return np.einsum("nd,nd->n", unit[i], unit[j]) >= threshold

        return near

    labels = connected_components(cut_lineage(both_ways(links(keyed, "bucket", "rep", block, cosines))))
    grouped = classes.join(labels.withColumnRenamed("node", "rep"), "rep")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            unit, copies, ids = _matrix(table["embedding"]), table["copies"].to_numpy(), table["rep"].to_numpy()
            side, crossing = table["_side"].to_numpy(), table["_low"].to_numpy() != table["_high"].to_numpy()
            found = np.zeros(len(ids), np.int64)
            for start, end in zip(bounds[:-1], bounds[1:]):
                for some in np.array_split(np.arange(start, end), 1 + (end - start) ** 2 // CELLS):
                    linked = unit[some] @ unit[start:end].T >= threshold
                    if crossing[start]:
                        linked &= side[some][:, None] != side[start:end]
                    else:
                        linked[np.arange(len(some)), some - start] = False
                    found[some] = linked @ copies[start:end]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], ["rep", "links"])

    others = dealt(grouped, "label", "rep", block).mapInArrow(counts, "rep bigint, links bigint").groupBy("rep").agg(
        F.sum("links").alias("links"))
    known = classes.join(labels.withColumnRenamed("node", "rep"), "rep", "left").join(others, "rep", "left")
    linked = rows.join(known, "embedding", "left")
    return linked.select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("label", "rep", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
