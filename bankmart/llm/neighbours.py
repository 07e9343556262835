"""Finding links inside groups of candidate rows, however large a group is.

Rows that share a key are candidates for a link.  A group larger than a block
is dealt out so that every two of its rows meet in one task, which then holds
two blocks at most.  Inside a task, links join rows into components as they
are found, and only one edge per linked row leaves it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups up to this size are compared all together, row against row at growing distance.
SMALL = 32
KEYS = ["_key", "_low", "_high"]
#: Cells of a comparison table held at once.
CELLS = 1 << 20


def dealt(rows: DataFrame, key: str, row: str, block: int) -> DataFrame:
    """The rows sorted by ``KEYS``; rows with equal values there are a task's group.

    ``_side`` is the block of a row; a group with ``_low < _high`` is for pairs
    from two different blocks.  Keys with a single row are left out.
    """
    sizes = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    meeting = rows.withColumnRenamed(key, "_key").join(sizes, "_key")
    blocks = F.ceil(F.col("_rows") / block).cast("int")
    return (meeting.withColumn("_side", F.pmod(F.xxhash64(row), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("_low", F.least("_side", "_other")).withColumn("_high", F.greatest("_side", "_other"))
            .drop("_rows", "_other").repartition(*KEYS).sortWithinPartitions(*KEYS))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups, with the start of each group and the end of the last."""
    held: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        whole = pa.Table.from_batches(held)
        keys = [whole[k].to_numpy() for k in KEYS]
        return whole, np.append(0, 1 + np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)))

    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.num_rows - 1
        edge = 0  # where the batch's last group starts
        keys = [batch[k].to_numpy(zero_copy_only=False) for k in KEYS]
        if len(changes := np.flatnonzero(np.any([k != k[last] for k in keys], axis=0))):
            edge = int(changes[-1]) + 1
        elif held and all(held[-1][k][-1].as_py() == batch[k][0].as_py() for k in KEYS):
            held.append(batch)
            continue
        if edge:
            held.append(batch.slice(0, edge))
        if held:
            whole, starts = table()
            yield whole, np.append(starts, whole.num_rows)
        held = [batch.slice(edge)]
    if held:
        whole, starts = table()
        yield whole, np.append(starts, whole.num_rows)


def join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let linked rows share a root, the smallest of their component."""
    while len(a):
        left, right = root[a], root[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (up := root[root])).any():
            root[:] = up


def components(bounds: np.ndarray, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The smallest row that each row reaches by links inside its group.

    ``near(i, j)`` says which rows i and j are linked; it takes two equally
    long arrays, or a column and a row to compare all with all.  Small groups
    are compared together.  In a large one each row is compared, once, with the
    rows that no link has reached so far, so close copies cost little.
    """
    root = np.arange(bounds[-1])
    sizes = np.diff(bounds)
    group = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(sizes[group] <= SMALL)
    for distance in range(1, SMALL):
        at = at[at + distance < len(group)]
        at = at[group[at + distance] == group[at]]
        if not len(at):
            break
        for part in np.array_split(at, 1 + len(at) // (CELLS // 16)):
            linked = near(part, part + distance)
            join(root, part[linked], part[linked] + distance)
    for start, size in zip(bounds[:-1][sizes > SMALL], sizes[sizes > SMALL]):
        waiting = np.arange(start, start + size)
        while len(waiting):
            first, waiting = waiting[0], waiting[1:]
            frontier = np.array([first])
            while len(frontier) and len(waiting):
                some = frontier[:max(1, CELLS // len(waiting))]
                frontier = frontier[len(some):]
                reached = near(some[:, None], waiting[None, :]).any(axis=0)
                root[waiting[reached]] = first
                frontier = np.append(frontier, waiting[reached])
                waiting = waiting[~reached]
    return root


def links(rows: DataFrame, key: str, row: str, block: int,
          prepare: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]) -> DataFrame:
    """Distinct edges (``src``, ``dst``) that connect all rows linked within some key.

    ``prepare`` turns a table of rows into the function ``near`` of ``components``.
    """
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids, root = table[row].to_numpy(), components(bounds, prepare(table))
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["src", "dst"])

    return dealt(rows, key, row, block).mapInArrow(edges, "src bigint, dst bigint").where("src <> dst").distinct()
