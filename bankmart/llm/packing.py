"""Packing documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the open window with the least room that still takes it.  Documents longer than a
window are first cut into full windows.

Pieces of one length are alike, so the plan is made for counts of lengths, of
which there are at most as many as the window is long.  The plan says where
the r-th piece of a length goes; Spark numbers the pieces of each length and
looks their places up.  The result is that of packing all pieces one by one,
and no task or driver ever holds them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.bpe import encoder
from bankmart.operators.batches import small_batches
from bankmart.session import new_workspace

#: Slices in which pieces of one length are numbered, so that a very common length is many tasks' work.
SLICES = 1024
PLACEMENT = "length int, first_rank bigint, pieces bigint, first_sequence bigint, per_sequence int, first_offset int"


class RoomTree:
    """A segment tree over room sizes that finds the least room of at least a given size."""

    def __init__(self, most: int) -> None:
        self._leaves = 1 << most.bit_length()
        self._any = [False] * (2 * self._leaves)

    def mark(self, room: int, there: bool) -> None:
        node = self._leaves + room
        self._any[node] = there
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] or self._any[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = self._leaves + least
        if self._any[node]:
            return least
        while node > 1 and (node % 2 or not self._any[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self._leaves:
            node = 2 * node + (not self._any[2 * node])
        return node - self._leaves


def best_fit_decreasing(counts: Mapping[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; rows as in ``PLACEMENT``.

    Windows with the same room are handled together, as are pieces of one
    length: a window that is the tightest for a piece stays the tightest for
    the next one as long as that fits.
    """
    tree, open_windows, plan, opened = RoomTree(window), defaultdict(list), [], 0

    def leave(room: int, first: int, many: int) -> None:
        if many and room:
            open_windows[room].append((first, many))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        placed, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, many = window, opened, -(-left // (window // length))
                opened += many
            else:
                first, many = open_windows[room].pop()
                tree.mark(room, bool(open_windows[room]))
            each = room // length
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            for start, windows, pieces in ((first, full, each), (first + full, int(rest > 0), rest)):
                if windows:
                    plan.append((length, placed, windows * pieces, start, pieces, window - room))
                    placed += windows * pieces
                    left -= windows * pieces
                    leave(room - pieces * length, start, windows)
            used = full + (rest > 0)
            leave(room, first + used, many - used)
    return plan


def token_pieces(path: str, window: int, end: int):
    """A column function from text to its token count and its pieces, cut at full windows."""
    @F.arrow_udf("doc_tokens bigint, pieces array<struct<start: bigint, length: int, ids: array<int>>>")
    def pieces(texts: pa.Array) -> pa.Array:
        last = np.array([end], np.int32)
        tokens, totals, starts, lengths, offsets = [np.empty(0, np.int32)], [], [], [], [0]
        for ids in encoder(path).encode(texts):
            tokens += [ids, last]
            total = len(ids) + 1
            totals.append(total)
            for start in range(0, total, window):
                starts.append(start)
                lengths.append(min(window, total - start))
            offsets.append(len(starts))
        ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(np.concatenate(tokens)))
        parts = pa.StructArray.from_arrays(
            [pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), ids], ["start", "length", "ids"])
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts)],
            ["doc_tokens", "pieces"])

    return pieces


def packed(documents: DataFrame, path: str, window: int = 1024, end: int = 0, together: int = 1000) -> DataFrame:
    """One row per piece: its document, place in it and tokens, and its sequence and offset there.

    The ``ids`` of the pieces of one sequence, in the order of their offsets,
    are the tokens of that sequence.  Every document is followed by the token
    ``end``; a missing or empty text is that token alone.  Repeated rows are
    packed as often as they occur.  Other columns are ignored, and no documents
    give no rows.  A Python worker holds ``together`` documents and their tokens
    at a time.
    """
    spark = documents.sparkSession
    # Stored by column: counting the lengths does not read the tokens.
    folder = new_workspace(spark, "pieces")
    with small_batches(spark, together):
        (documents.select("doc_id", token_pieces(path, window, end)("text").alias("t"))
         .select("doc_id", "t.doc_tokens", F.inline("t.pieces"))
         .withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(SLICES)).cast("int"))
         .write.parquet(folder))
    pieces = spark.read.parquet(folder)
    # At most SLICES rows for each length up to the window.
    slices = pieces.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {row["length"]: row["n"] for row in slices.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_decreasing(counts, window), PLACEMENT)
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "start", "ids")
    ranked = (pieces.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["length", "slice"])
              .withColumn("rank", F.col("before") + F.col("nth")))
    # The plan depends on the lengths that occur, not on how many pieces there are.
    placed = ranked.join(F.broadcast(plan), "length").where(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "start", F.col("length").cast("bigint").alias("length"), "ids", "doc_tokens",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("bigint").alias("sequence_id"),
        (F.col("first_offset") + (nth % F.col("per_sequence")) * F.col("length")).cast("bigint").alias("offset"))
