"""Batches of texts as numpy arrays of code points.

Texts of one Arrow batch are laid end to end in one array, each followed by a
mark.  Marks are surrogates, which no valid text holds, so they can't be taken
for content.  Work on the array costs a few vector operations per character
instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

END = "\ud800"
SPACE, LETTER, NUMBER, OTHER, MARK = range(5)
_POINTS = 0x110000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _members(pattern: str) -> np.ndarray:
    """Which code points match a pattern for one character."""
    table = np.zeros(_POINTS, bool)
    everything = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, _POINTS)))
    for run in regex.finditer(f"{pattern}+", everything):
        table[ord(run[0][0]):ord(run[0][-1]) + 1] = True
    table[0xD800:0xE000] = False
    return table


@lru_cache(1)
def classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(_POINTS, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\p{White_Space}")):
        table[_members(pattern)] = kind
    table[0xD800:0xE000] = MARK
    return table


@lru_cache(1)
def capitals() -> np.ndarray:
    """Which code points are capital letters."""
    return _members(r"\p{Lu}")


def groups(texts: pa.Array | Sequence[str | None], chars: int = 1 << 18) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``chars`` characters together, with the index of the first.

    A longer text stands alone and stays whole.  A missing text counts as empty.
    An Arrow array is turned into strings bit by bit, so that a worker never holds all of them.
    """
    first, size, group = 0, 0, []
    for start in range(0, len(texts), 64):
        some = texts[start:start + 64]
        for i, text in enumerate(some.to_pylist() if isinstance(some, pa.Array) else some, start):
            text = text or ""
            if group and size + len(text) > chars:
                yield first, group
                first, size, group = i, 0, []
            group.append(text)
            size += len(text)
    if group:
        yield first, group


def points(joined: str) -> np.ndarray:
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)


def laid(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts end to end, each followed by END; their code points; where each text starts."""
    joined = END.join([*texts, ""])
    starts = np.zeros(len(texts), np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))[:-1] + 1, out=starts[1:])
    return joined, points(joined), starts


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    power = np.full(size, base, np.uint64)
    inverse = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    power[0] = inverse[0] = 1
    return np.cumprod(power), np.cumprod(inverse)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``codes[start:end]``, the same wherever the span stands; never 0.

    It is a polynomial over scrambled code points, read off one running sum.
    """
    size = 1 << max(10, int(len(codes)).bit_length())
    power, inverse = _powers(size)
    scrambled = (codes.astype(np.uint64) + np.uint64(1)) * _MIX
    scrambled ^= scrambled >> np.uint64(29)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(scrambled * power[:len(codes)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(29)
    return hashes | np.uint64(1)


class HashSlots:
    """An open-addressing table from non-zero 64-bit keys to whole numbers, looked up for many keys at once."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros(1 << bits, np.int32)
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        at = self._home(keys)
        held = self.keys[at]
        found = np.where(held == keys, self.values[at], np.int32(-1))
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            at[left] = (at[left] + 1) & self._mask
            held = self.keys[at[left]]
            hit = held == keys[left]
            found[left[hit]] = self.values[at[left[hit]]]
            left = left[~hit & (held != 0)]
        return found

    def with_room(self, more: int) -> HashSlots:
        """This table, or a larger copy if ``more`` keys would fill over three quarters of it."""
        held = np.flatnonzero(self.keys)
        bits = self.bits
        while 4 * (len(held) + more) > 3 << bits:
            bits += 1
        if bits == self.bits:
            return self
        larger = HashSlots(bits)
        larger.add(self.keys[held], self.values[held])
        return larger

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that aren't in the table yet."""
        at, left = self._home(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at[left]] == 0
            self.keys[at[left[free]]] = keys[left[free]]
            won = self.keys[at[left]] == keys[left]
            self.values[at[left[won]]] = values[left[won]]
            left = left[~won]
            at[left] = (at[left] + 1) & self._mask
