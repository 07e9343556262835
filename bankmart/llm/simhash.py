"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes
of a text's word shingles.  Two fingerprints that differ in at most four bits
have at least four of their eight bytes in common.

Fingerprints are posted in an inverted index under positional bytes.  A list
for one byte would hold every 256th fingerprint, so bytes are posted by three:
``POSTINGS`` is a smallest choice of triples of which any four common bytes
hold one.  For each pair that meets in a list the common bytes are tallied,
pairs with fewer than the guaranteed number are dropped, and the rest are
verified bit by bit.  The candidate search misses no pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.neighbours import links
from bankmart.operators.lineage import cut_lineage
from bankmart.plans.clusters import connected_components

BYTES = 8
SEED = 42
#: Fingerprints of one posting list that a task compares with each other or with as many others.
BLOCK = 1 << 16
_LANES = np.uint64(0x0101010101010101)


def _triples() -> list[tuple[int, int, int]]:
    """Positions in three sets; a triple lies in one set, or has two in a set and one in the next."""
    sets = [(0, 1, 2), (3, 4, 5), (6, 7)]
    inside = [t for s in sets for t in combinations(s, 3)]
    across = [tuple(sorted((*two, one))) for k, s in enumerate(sets) for two in combinations(s, 2) for one in sets[(k + 1) % 3]]
    return inside + across


POSTINGS = _triples()


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle, len(words))
    starts = np.append(0, ends[:len(words) - size])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist())],
                         np.uint64, len(starts))
    # Each byte of a lane sums one bit over up to 255 hashes.
    runs = np.arange(0, len(hashes), 255)
    set_in = np.array([np.add.reduceat((hashes >> np.uint64(k)) & _LANES, runs).view(np.uint8).reshape(-1, BYTES).sum(axis=0)
                       for k in range(8)])
    bits = (set_in * 2 > len(hashes)).T.ravel()
    return int(sum(1 << i for i in np.flatnonzero(bits).tolist()))


def simhash(shingle: int = 4):
    """A column function from text to its fingerprint, as a signed 64-bit integer."""
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64), pa.int64())

    return fingerprints


def _near(distance: int, at_least: int):
    def prepare(table: pa.Table):
        codes = table["fingerprint"].to_numpy().view(np.uint64)

        def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            differing = codes[i] ^ codes[j]
            spread = differing | (differing >> np.uint64(4))
            spread |= spread >> np.uint64(2)
            spread |= spread >> np.uint64(1)
            common = BYTES - np.bitwise_count(spread & _LANES)
            return (common >= at_least) & (np.bitwise_count(differing) <= distance)

        return near

    return prepare


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    (up to 4) bits; ``component_id`` is the smallest ``doc_id`` reachable.  Texts
    without words, missing ones included, have fingerprint zero and are linked
    like any other.  Repeated rows each get a row; rows without ``doc_id`` link
    others but name no component.  Other columns are ignored.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the index guarantees pairs that differ in at most 4 bits")
    marked = cut_lineage(documents.select("doc_id", simhash(shingle)("text").alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    byte = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255)) for i in range(BYTES)]
    keys = [F.lit(n << 24) + F.shiftleft(byte[a], 16) + F.shiftleft(byte[b], 8) + byte[c] for n, (a, b, c) in enumerate(POSTINGS)]
    postings = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("posting"))
    edges = links(postings, "posting", "fingerprint", block, _near(distance, BYTES - distance))
    labels = connected_components(cut_lineage(both_ways(edges)))
    named = (distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("label", F.coalesce("label", "fingerprint")))
    smallest = named.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    classes = named.join(smallest, "label").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
