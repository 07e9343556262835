"""Dropping lines that other documents hold as well.

Most lines of a corpus occur once, and those never leave the task that reads
them.  Two Bloom filters with one hash function tell them apart: one marks
hashes seen once, the other hashes seen twice.  Every task notes the hashes of
its own documents; the notes of all tasks are merged position by position, and
a position noted twice enters the second filter.  A line outside that filter
is unique for certain.  The few others are shuffled as 128-bit BLAKE2 digests,
which settle exactly which lines repeat and which document holds them first.

The filters have a fixed size whatever the corpus.  On a corpus with more
lines than bits, more lines are compared, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from bankmart.llm.chars import span_hashes
from bankmart.session import new_workspace

#: Positions of the filters that are merged together; notes name them by two bytes each.
SEGMENT_BITS = 16
#: Tasks that merge notes.  Each holds its share of the filters only.
MERGERS = 64
#: Noted positions that a task holds before it hands them on.
NOTED = 1 << 22
#: Lines that make up more than one part in so many of the suspects; there are at most as many of them.
HEAVY = 10_000
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``size`` bytes together: the index of the first, their bytes, and where each starts.

    A longer text stands alone and stays whole.  The starts end with the end of
    the last text.  A missing text counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _lines(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """The lines whose key has ``least`` characters or more: their document, number, and where the key starts and ends."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    solid = np.flatnonzero(~_SPACE[data])
    bounds = np.searchsorted(solid, np.append(starts, len(data)))
    long = np.flatnonzero(np.diff(bounds) > 0)
    starts, begins, ends = starts[long], solid[bounds[long]], solid[bounds[long + 1] - 1] + 1
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    held = characters[ends] - characters[begins] >= least
    starts, begins, ends = starts[held], begins[held], ends[held]
    document = np.searchsorted(offsets, starts, "right") - 1
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[document])
    return document, number, begins, ends


def _notes(positions: np.ndarray) -> pa.RecordBatch:
    """The positions by segment: all of them, and those that occur more than once."""
    found, counts = np.unique(positions, return_counts=True)
    segments, starts = np.unique(found >> SEGMENT_BITS, return_index=True)

    def packed(chosen: np.ndarray) -> pa.Array:
        bounds = np.searchsorted(chosen >> SEGMENT_BITS, np.append(segments, segments[-1:] + 1)).astype(np.int32) * 2
        return pa.Array.from_buffers(pa.binary(), len(segments), [
            None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(chosen.astype(np.uint16).tobytes())])

    return pa.RecordBatch.from_arrays(
        [pa.array(segments, pa.int32()), packed(found), packed(found[counts > 1])], ["segment", "once", "twice"])


def seen_twice(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """The filter of line hashes that two documents hold, as packed bits: ``2 ** bits`` of them, whatever the corpus."""
    def noted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                document, _, begins, ends = _lines(data, offsets, least)
                positions = (span_hashes(_LOWER[data], begins, ends) >> np.uint64(64 - bits)).astype(np.int64)
                # A line that one document repeats counts once.
                each = np.unique((document << bits) | positions) & ((1 << bits) - 1)
                held.append(each)
                size += len(each)
                if size > NOTED:
                    yield _notes(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield _notes(np.concatenate(held))

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = {}, {}
        for batch in batches:
            for segment, new, again in zip(*(column.to_pylist() for column in batch.columns)):
                if segment not in once:
                    once[segment], twice[segment] = np.zeros((2, 1 << SEGMENT_BITS), bool)
                new, again = np.frombuffer(new, np.uint16), np.frombuffer(again, np.uint16)
                twice[segment][new[once[segment][new]]] = True
                twice[segment][again] = True
                once[segment][new] = True
        for segment, marks in twice.items():
            if marks.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()),
                                                  "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    notes = texts.mapInArrow(noted, "segment int, once binary, twice binary")
    table = notes.repartition(MERGERS, "segment").mapInArrow(merged, "segment int, marks binary").toArrow()
    size = 1 << (SEGMENT_BITS - 3)
    filled = np.zeros((1 << (bits - 3)) // size * size, np.uint8).reshape(-1, size)
    for segment, marks in zip(table["segment"].to_pylist(), table["marks"].to_pylist()):
        filled[segment] = np.frombuffer(marks, np.uint8)
    return filled.reshape(-1)


def suspects(documents: DataFrame, least: int, bits: int) -> DataFrame:
    """Lines that may repeat: ``doc_id`` and ``version`` of their document, their number in it and their key's digest."""
    spark = documents.sparkSession
    marks = spark.sparkContext.broadcast(seen_twice(documents.select("text"), least, bits))

    def suspected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                document, number, begins, ends = _lines(data, offsets, least)
                data = _LOWER[data]
                positions = (span_hashes(data, begins, ends) >> np.uint64(64 - bits)).astype(np.int64)
                held = np.flatnonzero(marks.value[positions >> 3] >> (positions & 7) & 1)
                whole = data.tobytes()
                keys = [hashlib.blake2b(whole[a:b], digest_size=16).digest()
                        for a, b in zip(begins[held].tolist(), ends[held].tolist())]
                rows = pa.array(document[held] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("version").take(rows),
                     pa.array(number[held], pa.int32()), pa.array(keys, pa.binary())],
                    ["doc_id", "version", "line", "key"])

    schema = documents.select("doc_id", "version", F.lit(0).alias("line"), F.lit(b"").alias("key")).schema
    return documents.select("doc_id", "version", "text").mapInArrow(suspected, schema)


def _without(text: str | None, numbers: list[int] | None) -> tuple[int, int, str]:
    text = text or ""
    if not numbers:
        return text.count("\n") + 1, 0, text
    lines, dropped = text.split("\n"), set(numbers)
    return len(lines), len(dropped), "\n".join(line for i, line in enumerate(lines) if i not in dropped)


@F.arrow_udf(StructType().add("n_lines", LongType()).add("n_dropped", LongType()).add("text", StringType()))
def _cleaned(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    rows = [_without(text, dropped) for text, dropped in zip(texts.to_pylist(), numbers.to_pylist())]
    lines, dropped, kept = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                                      ["n_lines", "n_dropped", "text"])


def without_repeated_lines(documents: DataFrame, least: int = 10, bits: int = 28) -> DataFrame:
    """Every document without the lines that a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the
    ``text`` that is left.  Lines are compared without white space at their ends
    and without regard to the case of A to Z.  Lines of fewer than ``least``
    characters always stay, as do lines that only one document repeats.

    A missing text is one empty line, as is an empty one.  Rows with the same
    id count as one document; rows without an id count as one document that
    comes last.  Repeated rows each get a row, other columns are ignored, and
    no documents give no rows.  ``2 ** bits`` bits are broadcast.
    """
    spark, folder = documents.sparkSession, new_workspace(documents.sparkSession, "lines")
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    suspects(documents, least, bits).write.parquet(f"{folder}/suspects")
    found = spark.read.parquet(f"{folder}/suspects")
    holders = found.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                       F.bool_or(F.col("doc_id").isNull()).alias("nameless"), F.count(F.lit(1)).alias("n"))
    holders.where((F.col("first") < F.col("last")) | F.col("nameless") & F.col("first").isNotNull()).select(
        "key", "first", "n").write.parquet(f"{folder}/repeated")
    repeated, many = spark.read.parquet(f"{folder}/repeated"), found.count() / HEAVY
    # Fewer than HEAVY lines can each be that common, so they are broadcast; no other line is many rows of one key.
    heavy = found.join(F.broadcast(repeated.where(F.col("n") > many)), "key")
    others = found.join(F.broadcast(repeated.where(F.col("n") > many).select("key")), "key", "left_anti").join(
        repeated.where(F.col("n") <= many), "key")
    later = F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first"))
    dropped = heavy.unionByName(others).where(later).groupBy(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_list("line").alias("numbers"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("version").eqNullSafe(F.col("_version"))
    return documents.join(dropped, same, "left").select("doc_id", _cleaned("text", "numbers").alias("c")).select("doc_id", "c.*")
