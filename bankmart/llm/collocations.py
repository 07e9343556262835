"""Phrases whose words belong together, per language.

Phrases grow best first.  A phrase that follows on from ``p`` occurs at most as
often as ``p``, so its score is at most that of an imagined phrase which occurs
exactly as often and splits after its first word.  The same holds for phrases
that end in ``p``, read from their last word.  Each round opens the phrases of
a language with the highest such bounds, counts everything that grows from
them, and thereby knows every phrase that scores at least the round's
threshold.  A language is settled once enough of those survive; the others go
on with a lower threshold, down to zero.

Counting takes one pass over the texts per phrase length.  What a pass counts is chosen
by a Bloom filter of fixed size; an entry too many means phrases counted
exactly but for nothing, so results don't depend on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from bankmart.llm.repeated_lines import text_slices
from bankmart.session import new_workspace

LONGEST = 4
#: Texts whose phrases a task counts together.
SLICE_BYTES = 1 << 22
#: Bits of the filter, as a power of two, and the bits that are gathered in one row.
FILTER_BITS, ROW_BITS = 27, 15
#: What an entry of the filter says of a phrase: it is frequent, phrases that start or that end with it are wanted.
FREQUENT, STARTS, ENDS = range(3)
WORD, GAP, BREAK = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = GAP
_KIND[[*b".,;:!?", *range(10, 14)]] = BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray, more: np.ndarray | int) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes + np.asarray(more, np.uint64)


def _hashed(texts: Iterable[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array([*texts, b""], object), categorize=False)[:-1]


def _position(hashes: np.ndarray, entry: int) -> np.ndarray:
    return (_mixed(_mixed(hashes, entry), 0) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The words of some texts, the text each stands in, and whether the next word follows in the same piece."""
    kinds = _KIND[data]
    inside = kinds == WORD
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.append(False, inside[:-1]) & ~edge[:-1]
    starts = np.flatnonzero(inside & ~before)
    after = np.append(inside[1:], False) & ~edge[1:]
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(kinds == BREAK), starts) + text
    bounds = np.append(0, np.cumsum(lengths))
    letters = pa.py_buffer(_LOWER[data[inside]].tobytes())
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.tobytes()), letters])
    return words.dictionary_encode(), text, np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def _phrases(words: pa.DictionaryArray, langs: np.ndarray, joined: np.ndarray, lang_hashes: np.ndarray, length: int,
             marks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct wanted phrases of ``length`` words: where each stands first, its number of times, its language."""
    ids = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.arange(max(0, len(ids) - length + 1))
    for k in range(length - 1):
        at = at[joined[at + k]]
    if length > 1 and len(at):
        def held(where: np.ndarray, entry: int) -> np.ndarray:
            position = _position(part[where], entry)
            return (marks[position >> 3] >> (position & 7) & 1).astype(bool)

        # part[i] stands for the words from i on, one fewer than the phrases have.
        hashes = _hashed(words.dictionary.to_pylist())[ids]
        part = _mixed(lang_hashes[langs], hashes)
        for k in range(1, length - 1):
            part = _mixed(part[:-1], hashes[k:])
        if length <= 3:  # every word and pair has been counted, but not every phrase of three words
            at = at[held(at, FREQUENT) & held(at + 1, FREQUENT)]
        if length > 2:
            at = at[held(at, STARTS) | held(at + 1, ENDS)]
    # Number the phrases word by word, so that codes stay small and equal codes mean equal phrases.
    codes = langs[at]
    for k in range(length):
        codes = np.unique(codes * len(words.dictionary) + ids[at + k], return_inverse=True)[1]
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    return at[first], counts, langs[at[first]]


def phrase_counts(documents: DataFrame, length: int, least: int, marks: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and its count ``n`` for wanted phrases of ``length`` words that occur ``least`` times or more."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            lang_hashes = _hashed(name.encode() for name in names.dictionary.to_pylist())
            codes = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                words, text, joined = _words(data, offsets)
                at, counts, langs = _phrases(words, codes[first + text], joined, lang_hashes, length, shared.value)
                parts = [words.dictionary.take(words.indices.take(pa.array(at + k))) for k in range(length)]
                phrase = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if length > 1 else parts[0]
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(langs)), phrase.cast(pa.large_string()).cast(pa.string()), pa.array(counts)],
                    ["lang", "phrase", "n"])

    rows = documents.select("lang", "text").mapInArrow(counted, "lang string, phrase string, n bigint")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


@F.arrow_udf(ArrayType(LongType()))
def _entries(langs: pa.Array, phrases: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Where a frequent phrase is marked in the filter."""
    split = [phrase.encode().split(b" ") for phrase in phrases.to_pylist()]
    hashes = _hashed(lang.encode() for lang in langs.to_pylist())
    for k in range(LONGEST):
        going = np.array([len(words) > k for words in split], bool)
        hashes[going] = _mixed(hashes[going], _hashed(words[k] for words in split if len(words) > k))
    found = np.stack([_position(hashes, entry) for entry in (FREQUENT, STARTS, ENDS)], axis=1)
    held = np.stack([np.ones(len(split), bool), *(np.array(x.to_pylist(), bool) for x in (starts, ends))], axis=1)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held.sum(1))), pa.int32()), pa.array(found[held]))


def wanted(phrases: DataFrame, starts: Column, ends: Column) -> np.ndarray:
    """The filter that holds ``phrases`` (``lang``, ``phrase``), and which of them new phrases may start or end with."""
    entries = phrases.select(F.explode(_entries("lang", "phrase", starts, ends)).alias("at"))
    rows = entries.groupBy(F.shiftright("at", ROW_BITS).cast("int").alias("row")).agg(
        F.bitmap_construct_agg(F.col("at").bitwiseAND((1 << ROW_BITS) - 1)).alias("bits")).toArrow()
    marks = np.zeros((1 << (FILTER_BITS - ROW_BITS), 1 << (ROW_BITS - 3)), np.uint8)
    for row, bits in zip(rows["row"].to_pylist(), rows["bits"].to_pylist()):
        marks[row] = np.frombuffer(bits, np.uint8)
    return marks.reshape(-1)


def _bound(count: str, outer: str) -> Column:
    """The highest score of a phrase that grows from one with ``count``, away from a word that occurs ``outer`` times."""
    return F.expr(f"CAST({count} AS DECIMAL(20)) * 2000000 div ({outer} + {count})")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to phrases (``lang``, ``phrase``, ``n``) the cut with the lowest score, and how often their outer words occur.

    ``score`` is missing where a part was not counted.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "n", F.size(words).alias("size"), words.alias("words"),
                          F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "n", "size", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("head"),
                        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    found = parts.join(left, ["lang", "head"], "left").join(right, ["lang", "rest"], "left").withColumn(
        "score", F.expr("CAST(n AS DECIMAL(20)) * 2000000 div (l + r)"))
    return found.groupBy("lang", "phrase", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"),
        F.max(F.when(F.col("k") == F.col("size") - 1, F.col("r"))).alias("last")).select(
        "lang", "phrase", "n", "cut.l", "cut.r", "cut.score", "first", "last")


def _grown(phrases: DataFrame) -> DataFrame:
    """How often the most frequent phrase occurs that is one word longer, for every phrase inside ``phrases``."""
    words = F.split("phrase", " ")
    shorter = F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))
    return phrases.where(F.size(words) > 2).select(
        "lang", "n", F.explode(F.transform(shorter, lambda part: F.array_join(part, " "))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(documents: DataFrame, top: int = 2000, least: int = 30, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of every language, by how much their parts belong together.

    A phrase that occurs ``a`` times (``least`` or more) is cut in two parts that
    occur ``l`` and ``r`` times; its score is 2,000,000 * a / (l + r), rounded down, at the cut
    where that is lowest.  A phrase that is part of a longer one which occurs in
    ``inside`` percent of its places or more is left out.  ``n`` is the number of words of the
    language.  Words are compared without regard to the case of A to Z, and no
    phrase reaches across punctuation or the end of a line.

    Ties are ranked by ``a``, then by the phrase in the order of its bytes.  A
    missing ``lang`` is ``und``, a missing text is empty, repeated rows count
    each, other columns are ignored, and no documents give no rows.
    """
    spark, folder = documents.sparkSession, new_workspace(documents.sparkSession, "phrases")
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = stored(phrase_counts(documents, 1, 1), "words")
    total = every.groupBy("lang").agg(F.sum("n").alias("total"))
    words = every.where(F.col("n") >= least)
    nothing = F.lit(False)
    pairs = stored(phrase_counts(documents, 2, least, wanted(words, nothing, nothing)), "pairs")
    pairs = stored(scored(pairs, words), "scored_pairs")
    langs, results, rank, number = pairs.select("lang").distinct(), [], 2 * top, 0
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    while not langs.isEmpty():
        # The threshold is the score of one pair; where there are fewer pairs, all phrases are counted.
        ranked = pairs.join(langs, "lang", "left_semi").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= rank)
        limits = stored(langs.join(ranked.where(F.col("rank") == rank).select("lang", "score"), "lang", "left").select(
            "lang", F.coalesce("score", F.lit(0)).alias("limit")), f"limits_{number}")
        known = pairs.join(limits, "lang")
        for length in range(3, LONGEST + 1):
            shorter = known.where(F.size(F.split("phrase", " ")) == length - 1)
            marks = wanted(shorter, _bound("n", "first") >= F.col("limit"), _bound("n", "last") >= F.col("limit"))
            grown = stored(phrase_counts(documents, length, least, marks), f"counts_{number}_{length}")
            parts = words.unionByName(known.select("lang", "phrase", "n"))
            grown = stored(scored(grown, parts), f"scored_{number}_{length}")
            known = known.unionByName(grown.join(limits, "lang"))
        alone = known.join(_grown(known), ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer").cast("decimal(20)") * 100 < F.col("n").cast("decimal(20)") * inside))
        ranked = alone.where(F.col("score") >= F.col("limit")).withColumn("rank", F.row_number().over(best)).where(
            F.col("rank") <= top)
        found = stored(ranked, f"ranked_{number}")
        settled = stored(found.groupBy("lang", "limit").agg(F.count(F.lit(1)).alias("n")).where(
            (F.col("n") == top) | (F.col("limit") == 0)).select("lang"), f"settled_{number}")
        results.append(found.join(settled, "lang", "left_semi"))
        exhausted = limits.where(F.col("limit") == 0).select("lang")
        langs = stored(langs.join(settled.unionByName(exhausted), "lang", "left_anti"), f"left_{number}")
        rank, number = 4 * rank, number + 1
    chosen = reduce(DataFrame.unionByName, results) if results else pairs.withColumn("rank", F.lit(0)).where("false")
    return chosen.join(total, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"),
        F.col("score").cast("bigint").alias("score"))
