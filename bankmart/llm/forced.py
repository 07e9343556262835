"""Byte-pair encoding with forced boundaries, and decoding.

Two neighbouring bytes that stand side by side in no token of the vocabulary
can never end up in one token, so a word is cut there for certain.  The
fragments are encoded independently and their tokens strung together, which
gives exactly the tokens of the whole word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bankmart.llm.bpe import Encoder, Vocabulary, _byte_letters


def forced_cuts(vocabulary: Vocabulary) -> np.ndarray:
    """``cuts[a, b]``: no token holds byte symbol ``a`` directly before byte symbol ``b``."""
    symbols = 1 + max(vocabulary.symbols.max(), vocabulary.last.max())
    cuts = np.ones((symbols, symbols), bool)
    letters = _byte_letters()
    for token in vocabulary.ids:
        ends = bool(vocabulary.suffix) and token.endswith(vocabulary.suffix)
        data = [letters[x] for x in (token.removesuffix(vocabulary.suffix) if ends else token) if x in letters]
        ids = vocabulary.symbols[data]
        if ends and len(data):
            ids[-1] = vocabulary.last[data[-1]]
        cuts[ids[:-1], ids[1:]] = False
    return cuts


@lru_cache(4)
def forced_encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    made = Encoder(path)
    made.cut_pairs = forced_cuts(made.vocabulary)
    return made


class Decoder:
    """Turns ids back into text as the library does for a vocabulary without a decoder: tokens joined by spaces."""

    def __init__(self, path: str) -> None:
        self._library = forced_encoder(path).vocabulary.library
        self._tokens = None if self._library.decoder else np.array(
            [t.encode() for t in forced_encoder(path).vocabulary.texts()], object)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text in UTF-8."""
        if self._tokens is None:
            return self._library.decode(ids.tolist(), skip_special_tokens=False).encode()
        return b" ".join(self._tokens[ids])


@lru_cache(4)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def encode(path: str):
    """A column function from text to token ids (array of int); a missing text has none.

    ``path`` is a vocabulary file that every executor can read.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        each = [x for x in forced_encoder(path).encode(texts)]
        offsets = np.append(0, np.cumsum([len(x) for x in each])).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*each, np.zeros(0, np.int32)]))

    return ids


def decode(path: str):
    """A column function from token ids to text."""
    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array([decoder(path).decode(np.array(x or [], np.int64)).decode() for x in ids.to_pylist()], pa.string())

    return text


def round_trip_digests(path: str):
    """A column function that encodes a text, decodes it again, and keeps only counts and digests of both.

    The tokens of a large corpus then need not leave the worker that made them.
    """
    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        rows = list(_digests(forced_encoder(path).encode(texts), decoder(path)))
        counts, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests


def _digests(encoded: Iterable[np.ndarray], back: Decoder):
    for ids in encoded:
        yield (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
               hashlib.sha256(back.decode(ids)).hexdigest())
