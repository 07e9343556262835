"""Byte-pair encoding of many texts at once, with numpy.

A vocabulary file in the ``tokenizers`` JSON format gives the merges.  Two
layouts are read: byte-level pieces that keep their leading space, and
lower-cased words that end in ``</w>`` and drop white space.

Texts are cut into pieces (words, numbers, runs of signs) with array
operations.  A piece that the worker has met before is looked up by its 64-bit
hash and compared with the one remembered; only new pieces are merged.  Special
tokens written out in a text are recognised, as the library does by default.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bankmart.llm.chars import LETTER, MARK, NUMBER, OTHER, SPACE, HashSlots, classes, groups, laid, span_hashes

#: Pieces kept by a worker before it starts afresh; bounds its memory, not the result.
REMEMBERED = 400_000
#: Sequences longer than this are merged one by one, since a pass over them for every rank would be slow.
LONG = 4096
#: Text without these is in composed form already.
_COMPOSABLE = re.compile("[\u0300-\ud7ff\ue000-\U0010ffff]")
_MARKS = re.compile("([\ud800-\udfff])")
_NEVER = np.int32(2**31 - 1)
#: Letters that form a piece of their own after an apostrophe.
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def _split_kinds(library: Tokenizer) -> np.ndarray:
    """The class of every code point as the vocabulary's own splitter sees it.

    Its tables may be of another Unicode version.  No letters or numbers lie beyond the first four planes.
    """
    def pieces(text: str) -> list[tuple[str, tuple[int, int]]]:
        return library.pre_tokenizer.pre_tokenize_str(text)

    table, last = classes().copy(), 0x40000
    for low, high in ((0, 0xD800), (0xE000, last)):
        table[low:high] = SPACE
        for _, (start, end) in pieces("".join(map(chr, range(low, high)))):
            one = chr(low + start)
            kind = LETTER if len(pieces("a" + one)) == 1 else OTHER if len(pieces("!" + one)) == 1 else NUMBER
            table[low + start:low + end] = kind
    return table


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merges and tokens of one vocabulary file.

    ``symbols[byte]`` is the token of a byte, ``last[byte]`` that of a byte
    which ends its word (the same where the vocabulary has no word ends).
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.suffix: str = spec["model"].get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = bool(self.suffix)
        self.library = Tokenizer.from_file(path)
        self.kinds = _split_kinds(self.library) if self.words else classes()
        self.size = 1 + max([*self.ids.values(), *self.special.values()])
        self.symbols, self.last = np.zeros(256, np.int32), np.zeros(256, np.int32)
        for letter, byte in _byte_letters().items():
            self.symbols[byte] = self.ids[letter]
            self.last[byte] = self.ids[letter + self.suffix]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([self.ids[a] for a, _ in merges], np.uint64)
        right = np.array([self.ids[b] for _, b in merges], np.uint64)
        self.made = np.array([self.ids[a + b] for a, b in merges], np.int32)
        self._ranks = HashSlots(max(12, len(merges).bit_length() + 2))
        self._ranks.add(self._pairs(left, right), np.arange(len(merges), dtype=np.int32))

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) * np.uint64(self.size) + right.astype(np.uint64) + np.uint64(1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; a very large number where there is none."""
        found = self._ranks.find(self._pairs(left, right))
        found[found < 0] = _NEVER
        return found

    def texts(self) -> list[str]:
        """Every token as it is written in the vocabulary, by id."""
        written = [""] * self.size
        for token, i in {**self.ids, **self.special}.items():
            written[i] = token
        return written


def merge(vocabulary: Vocabulary, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge all sequences to the end; returns which positions survive and changes ``symbols`` there.

    ``starts`` are the positions at which the sequences begin.  In each round
    every sequence applies its own lowest-ranked pair wherever it occurs, and
    sequences with no pair left drop out.
    """
    alive = np.ones(len(symbols), bool)
    if not len(symbols):
        return alive
    lengths = np.diff(np.append(starts, len(symbols)))
    for i in np.flatnonzero(lengths > LONG):
        _merge_long(vocabulary, symbols, alive, starts[i], starts[i] + lengths[i])
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    at = np.flatnonzero(np.repeat((lengths > 1) & (lengths <= LONG), lengths))
    first = first[at]
    ranks = np.full(len(at), _NEVER, np.int32)
    inner = np.flatnonzero(~first[1:])
    ranks[inner] = vocabulary.ranks(symbols[at[inner]], symbols[at[inner + 1]])
    while len(at):
        heads = np.flatnonzero(first)
        lowest = np.minimum.reduceat(ranks, heads)
        sizes = np.diff(np.append(heads, len(at)))
        if (lowest == _NEVER).any():
            going = np.repeat(lowest != _NEVER, sizes)
            at, first, ranks = at[going], first[going], ranks[going]
            sizes, lowest = sizes[lowest != _NEVER], lowest[lowest != _NEVER]
            if not len(at):
                break
        hit = ranks == np.repeat(lowest, sizes)
        # In a run such as "aaaa" the pairs overlap: take the first, third and so on.
        where = np.flatnonzero(hit)
        run = np.ones(len(where), bool)
        run[1:] = np.diff(where) > 1
        offset = where - where[run][np.cumsum(run) - 1]
        where = where[offset % 2 == 0]
        symbols[at[where]] = vocabulary.made[ranks[where]]
        keep = np.ones(len(at), bool)
        keep[where + 1] = False
        alive[at[where + 1]] = False
        changed = np.zeros(len(at), bool)
        changed[where] = True
        at, first, ranks, changed = at[keep], first[keep], ranks[keep], changed[keep]
        changed[:-1] |= changed[1:] & ~first[1:]
        redo = np.flatnonzero(changed)
        ends = (redo + 1 == len(at)) | first[np.minimum(redo + 1, len(at) - 1)]
        ranks[redo[ends]] = _NEVER
        redo = redo[~ends]
        ranks[redo] = vocabulary.ranks(symbols[at[redo]], symbols[at[redo + 1]])
    return alive


def _merge_long(vocabulary: Vocabulary, symbols: np.ndarray, alive: np.ndarray, start: int, end: int) -> None:
    """The same result for one very long sequence: pairs wait in rank order and are merged from left to right."""
    n = end - start
    token, after, before = symbols[start:end].tolist(), [*range(1, n), -1], [*range(-1, n - 1)]
    pairs = vocabulary.ranks(symbols[start:end - 1], symbols[start + 1:end]).tolist()
    waiting = [(rank, i, token[i], token[i + 1]) for i, rank in enumerate(pairs) if rank != _NEVER]
    heapq.heapify(waiting)
    known: dict[tuple[int, int], int] = {}

    def rank_of(a: int, b: int) -> int:
        if (a, b) not in known:
            known[a, b] = int(vocabulary.ranks(np.array([a]), np.array([b]))[0])
        return known[a, b]

    while waiting:
        rank, i, a, b = heapq.heappop(waiting)
        j = after[i]
        if token[i] != a or j < 0 or token[j] != b:
            continue
        token[i], token[j], after[i] = int(vocabulary.made[rank]), -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] >= 0 and (r := rank_of(token[left], token[after[left]])) != _NEVER:
                heapq.heappush(waiting, (r, left, token[left], token[after[left]]))
    symbols[start:end] = token
    alive[start:end] = symbols[start:end] >= 0


class Encoder:
    """Encodes texts piece by piece and remembers what it has encoded.

    ``cut_pairs`` (see ``forced.py``) may name symbol pairs that no token
    holds; new pieces are then cut there before merging.
    """

    def __init__(self, path: str, cut_pairs: np.ndarray | None = None) -> None:
        self.vocabulary = Vocabulary(path)
        self.cut_pairs = cut_pairs
        self._marks = {text: chr(0xD801 + i) for i, text in enumerate(sorted(self.vocabulary.special))}
        self._forget()

    def _forget(self) -> None:
        self._slots = HashSlots(20)
        self._starts, self._counts, self._begins, self._sizes = np.zeros((4, 1 << 16), np.int64)
        self._pool, self._letters, self._pieces = np.zeros(1 << 18, np.int32), np.zeros(1 << 18, np.uint32), 0
        self._filled = self._written = 0
        if self._marks:
            codes = np.array([ord(mark) for mark in self._marks.values()], np.uint32)
            each = np.arange(len(codes))
            ids = np.array([self.vocabulary.special[text] for text in self._marks], np.int32)
            one = np.ones(len(codes), np.int64)
            self._slots.add(span_hashes(codes, each, each + 1), self._store(codes, one, ids, one))

    def _store(self, letters: np.ndarray, sizes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Keep pieces of ``sizes`` letters with ``counts`` ids each; returns their numbers."""
        pieces, filled, written = self._pieces + len(counts), self._filled + len(ids), self._written + len(letters)
        while pieces > len(self._counts):
            self._starts, self._counts, self._begins, self._sizes = (
                np.concatenate([x, np.zeros_like(x)]) for x in (self._starts, self._counts, self._begins, self._sizes))
        while filled > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        while written > len(self._letters):
            self._letters = np.concatenate([self._letters, np.zeros_like(self._letters)])
        self._pool[self._filled:filled] = ids
        self._letters[self._written:written] = letters
        new = np.arange(self._pieces, pieces, dtype=np.int32)
        self._counts[new], self._sizes[new] = counts, sizes
        self._starts[new] = self._filled + np.cumsum(counts) - counts
        self._begins[new] = self._written + np.cumsum(sizes) - sizes
        self._pieces, self._filled, self._written = pieces, filled, written
        return new

    def _unlike(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Which pieces are not the remembered ones that they were taken for."""
        sizes = ends - starts
        unlike = self._sizes[known] != sizes
        if unlike.any():
            sizes = np.where(unlike, 0, sizes)
        before = np.cumsum(sizes) - sizes
        along = np.arange(sizes.sum())
        same = codes[along + np.repeat(starts - before, sizes)] == self._letters[along + np.repeat(self._begins[known] - before, sizes)]
        unlike[np.searchsorted(before, np.flatnonzero(~same), "right") - 1] = True
        return np.flatnonzero(unlike)

    def _prepared(self, text: str) -> str:
        """Special tokens become marks; a vocabulary of words also lower-cases the rest, as its normalizer does."""
        if "<|" in text:
            for special, mark in self._marks.items():
                text = text.replace(special, mark)
        if not self.vocabulary.words:
            return text
        if not _COMPOSABLE.search(text):
            return text.lower()
        normalized = self.vocabulary.library.normalizer.normalize_str
        parts = _MARKS.split(text)
        return "".join(part if part and part[0] in self._marks.values() else normalized(part) for part in parts)

    def _learn(self, joined: str, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Merge and keep pieces that are new; returns their numbers."""
        pieces = [joined[a:b].encode() for a, b in zip(starts.tolist(), ends.tolist())]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        stops = np.cumsum(sizes)
        symbols = self.vocabulary.symbols[data]
        symbols[stops - 1] = self.vocabulary.last[data[stops - 1]]
        begins = stops - sizes
        if self.cut_pairs is not None:
            cut = np.zeros(len(data), bool)
            cut[1:] = self.cut_pairs[symbols[:-1], symbols[1:]]
            cut[begins] = True
            alive = merge(self.vocabulary, symbols, np.flatnonzero(cut))
        else:
            alive = merge(self.vocabulary, symbols, begins)
        letters = np.concatenate([codes[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
        return self._store(letters, ends - starts, symbols[alive], np.add.reduceat(alive, begins, dtype=np.int64))

    def _known(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each piece of the texts, its number in memory; and how many pieces each text has."""
        joined, codes, at = laid([self._prepared(text) for text in texts])
        kinds = self.vocabulary.kinds[codes]
        starts, ends = (_word_pieces if self.vocabulary.words else _spaced_pieces)(codes, kinds)
        hashes = span_hashes(codes, starts, ends)
        if self._pieces > REMEMBERED:
            self._forget()
        known = self._slots.find(hashes)
        if len(new := np.flatnonzero(known < 0)):
            distinct, first, each = np.unique(hashes[new], return_index=True, return_inverse=True)
            numbers = self._learn(joined, codes, starts[new[first]], ends[new[first]])
            if len(distinct) > REMEMBERED // 4:  # only a very long text holds so many new words
                self._slots = self._slots.with_room(len(distinct))
            self._slots.add(distinct, numbers)
            known[new] = numbers[each]
        if len(unlike := self._unlike(codes, starts, ends, known)):  # other pieces with the same hash: no slot leads to these
            known[unlike] = self._learn(joined, codes, starts[unlike], ends[unlike])
        bounds = np.searchsorted(starts, np.append(at, len(codes)))
        return known, np.diff(bounds)

    def counts(self, texts: pa.Array | Sequence[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        out = np.zeros(len(texts), np.int64)
        for first, group in groups(texts):
            known, pieces = self._known(group)
            sums = np.append(0, np.cumsum(self._counts[known]))
            stops = np.cumsum(pieces)
            out[first:first + len(group)] = sums[stops] - sums[stops - pieces]
        return out

    def encode(self, texts: pa.Array | Sequence[str | None]):
        """Yield the token ids of each text in turn, as an array."""
        for _, group in groups(texts):
            known, pieces = self._known(group)
            counts = self._counts[known]
            stops = np.cumsum(counts)
            ids = self._pool[np.repeat(self._starts[known] - stops + counts, counts) + np.arange(counts.sum())]
            at = np.append(0, stops)[np.append(0, np.cumsum(pieces))]
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                yield ids[a:b]


def _apostrophes(codes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a piece that begins with an apostrophe is a contraction, and how long it is."""
    at = np.flatnonzero(begins & (codes == 0x27))
    padded = np.append(codes, [0, 0])
    length = np.zeros(len(at), np.int64)
    for letters in _CONTRACTIONS:
        fits = length == 0
        for k, letter in enumerate(letters, 1):
            fits &= padded[at + k] == ord(letter)
        length[fits] = 1 + len(letters)
    return at[length > 0], length[length > 0]


def _spaced_pieces(codes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one class, each with the single space before it; white space keeps the rest; marks stand alone."""
    n = len(codes)
    begins = np.ones(n, bool)
    begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == MARK)
    content = (kinds != SPACE) & (kinds != MARK)
    # The last white-space character before content leaves its run, and a plain space joins what follows.
    last = np.flatnonzero((kinds[:-1] == SPACE) & content[1:])
    begins[last] = True
    begins[last[codes[last] == 0x20] + 1] = False
    at, length = _apostrophes(codes, begins)
    begins[at + 1] = False
    rest = at + length
    begins[rest[rest < n]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], n)
    held = codes[starts] != 0xD800
    return starts[held], ends[held]


def _word_pieces(codes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters or of signs, and single digits; white space falls away; marks stand alone."""
    n = len(codes)
    begins = np.ones(n, bool)
    begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == MARK) | (kinds[1:] == NUMBER)
    at, length = _apostrophes(codes, begins)
    begins[at + 1] = False
    rest = at + length
    begins[rest[rest < n]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], n)
    held = (kinds[starts] != SPACE) & (codes[starts] != 0xD800)
    return starts[held], ends[held]


@lru_cache(4)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)
