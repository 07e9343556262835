"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Patterns find what has the regular form.  A bidirectional LSTM over characters
with a CRF on top, trained from those spans in their surroundings, adds what
only resembles it.  All four kinds hold a digit or an at sign, so the network
reads every stretch of text around one.  Long stretches are read in
overlapping windows, and each character takes its tag from the window that
shows most of its surroundings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.chars import LETTER, MARK, NUMBER, SPACE, classes, groups, laid
from bankmart.llm.tagger import WINDOW, Tagger, train

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
#: Documents looked through for training examples, and windows trained on.
SAMPLED = 40_000
EXAMPLES = 1500

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HAS_DIGIT = re.compile("[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of regular form, by kind and then by place."""
    spans = [("email", *s) for s in _emails(text)]
    if _HAS_DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


@lru_cache(1)
def _alphabet() -> np.ndarray:
    """The network's letter for every code point: a class of characters, or one of a few signs."""
    letters = np.full(len(classes()), 4, np.uint8)
    for letter, kind in enumerate((MARK, SPACE, NUMBER, LETTER)):
        letters[classes() == kind] = letter
    for letter, sign in enumerate("@.-+()_%:/,", 5):
        letters[ord(sign)] = letter
    letters[ord(" ")] = 16
    return letters


LETTERS = 17


def windows(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows begin in the texts' code points, and the part of each whose tags count (from, to)."""
    half = WINDOW // 2
    signs = np.flatnonzero((codes == 0x40) | ((codes >= 0x30) & (codes <= 0x39)))
    if not len(signs):
        return signs, signs, signs
    ends = np.append(starts[1:], len(codes)) - 1
    text = np.searchsorted(starts, signs, "right") - 1
    low, high = np.maximum(signs - half, starts[text]), np.minimum(signs + half, ends[text])
    new = np.ones(len(signs), bool)
    new[1:] = (low[1:] > high[:-1]) | (text[1:] != text[:-1])
    low, high = low[new], high[np.append(np.flatnonzero(new)[1:] - 1, len(signs) - 1)]
    many = np.maximum(1, -(-(high - low - half) // half))
    region = np.repeat(np.arange(len(low)), many)
    nth = np.arange(len(region)) - np.repeat(np.cumsum(many) - many, many)
    begin = low[region] + nth * half
    return (begin, np.where(nth == 0, begin, begin + half // 2),
            np.where(nth == many[region] - 1, high[region], begin + half + half // 2))


def _cut(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    at = begin[:, None] + np.arange(WINDOW)
    return np.where(at < len(codes), _alphabet()[codes[np.minimum(at, len(codes) - 1)]], 0)


@dataclass(frozen=True)
class Finder:
    """Finds spans with the patterns and, if there is one, the trained tagger."""

    tagger: Tagger | None

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Spans of each text, by kind and then by place; the last field is true for those of regular form."""
        found = [[(*s, True) for s in base_spans(text)] for text in texts]
        if self.tagger:
            _, codes, starts = laid(texts)
            begin, low, high = windows(codes, starts)
            tags = np.zeros(len(codes) + 1, np.int8)
            for some in np.array_split(np.arange(len(begin)), 1 + len(begin) // 2048):
                read = self.tagger.tags(_cut(codes, begin[some]))
                at = begin[some][:, None] + np.arange(WINDOW)
                counts = (at >= low[some][:, None]) & (at < high[some][:, None])
                tags[at[counts]] = read[counts]
            edges = np.flatnonzero(np.diff(tags, prepend=0))
            for start, end in zip(edges.tolist(), edges[1:].tolist()):
                if tags[start]:
                    text = int(np.searchsorted(starts, start, "right")) - 1
                    self._add(found[text], texts[text], KINDS[tags[start] - 1], start - int(starts[text]), end - int(starts[text]))
        for spans in found:
            spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        return found

    @staticmethod
    def _add(spans: list[tuple[str, int, int, bool]], text: str, kind: str, start: int, end: int) -> None:
        """Keep a tagged span if it is new and has what its kind can't do without."""
        part = text[start:end]
        start, end = start + len(part) - len(part.lstrip(" .,:;-\n")), end - len(part) + len(part.rstrip(" .,:;-\n"))
        part, digits = text[start:end], sum(map(str.isdigit, text[start:end]))
        enough = {"email": "@" in part[1:-1], "ip": part.count(".") == 3 and digits >= 4,
                  "card": 13 <= digits <= 19, "phone": 9 <= digits <= 15}[kind]
        if enough and not any(start < s[2] and s[1] < end for s in spans):
            spans.append((kind, start, end, False))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the texts with the tags that the patterns give."""
    for batch in batches:
        for _, group in groups(batch["text"].to_pylist()):
            _, codes, starts = laid(group)
            tags = np.zeros(len(codes) + WINDOW, np.int8)
            for text, at in zip(group, starts.tolist()):
                for kind, start, end in base_spans(text):
                    tags[at + start:at + end] = 1 + KINDS.index(kind)
            begin, _, _ = windows(codes, starts)
            letters, tagged = _cut(codes, begin), tags[begin[:, None] + np.arange(WINDOW)] if len(begin) else tags[:0]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in letters.astype(np.uint8)], pa.binary()),
                                              pa.array([x.tobytes() for x in tagged], pa.binary())], ["letters", "tags"])


def trained(documents: DataFrame, sampled: int = SAMPLED, examples: int = EXAMPLES) -> Finder:
    """Train on windows of about ``sampled`` documents, at most ``examples`` of them, both picked by hash.

    Phone numbers are also shown without their plus sign.  Without any span to
    learn from, the patterns work alone.
    """
    share = min(1.0, sampled / max(1, documents.count()))
    some = documents.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    rows = (some.select("text").mapInArrow(_examples, "letters binary, tags binary").distinct()
            .orderBy(F.xxhash64("letters"), "letters", "tags").limit(examples).toArrow())
    if not rows.num_rows:
        return Finder(None)
    letters = np.frombuffer(b"".join(rows["letters"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    tags = np.frombuffer(b"".join(rows["tags"].to_pylist()), np.int8).reshape(-1, WINDOW)
    if not tags.any():
        return Finder(None)
    plus = (letters == 8) & (tags == 1 + KINDS.index("phone"))
    bare = plus.any(axis=1)
    letters = np.concatenate([letters, np.where(plus, 16, letters)[bare]])
    tags = np.concatenate([tags, np.where(plus, 0, tags)[bare]])
    return Finder(train(letters, tags, LETTERS, 1 + len(KINDS)))


def personal_data(finder: Finder):
    """A column function from text to its spans; a missing text has none."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in row]
                for _, group in groups(texts.to_pylist()) for row in finder.spans(group)]
        return pa.array(rows, pa.list_(kind))

    return spans


def masked(finder: Finder):
    """A column function that puts ``<KIND>`` in place of each span; a missing text stays missing."""
    def hide(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
        parts, at = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
            if end > at:
                if start >= at:
                    parts += [text[at:start], f"<{kind.upper()}>"]
                at = end
        return "".join([*parts, text[at:]])

    @F.arrow_udf("string")
    def hidden(texts: pa.Array) -> pa.Array:
        given = texts.to_pylist()
        out = [hide(text, spans) for _, group in groups(given) for text, spans in zip(group, finder.spans(group))]
        return pa.array([None if was is None else text for was, text in zip(given, out)], pa.string())

    return hidden
