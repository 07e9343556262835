"""Language identification for texts that may mix languages.

A text is cut into short stretches.  Character trigrams, counted per language
in labelled documents, give each stretch a likelihood in each language, and
expectation-maximisation estimates which share of the text each language has.
Languages are given up one after another, the smallest share first, and the
set with the best penalised likelihood is kept: another language must explain
the text better by more than chance would.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.chars import LETTER, classes, groups, laid

UNKNOWN = "und"
#: Trigrams are counted in so many cells, which bounds what the driver reads for each language.
CELLS = 1 << 16
#: The most frequent labels are learned, up to so many, so that a label column full of other things can't fill a machine.
LANGUAGES = 200
#: Characters of a stretch, which is taken to be in one language.
STRETCH = 40
ROUNDS = 12
#: Weight of the penalty for each further language: half the logarithm of the stretches, times this.
PENALTY = 4.0


def trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigram cell at each character of the texts, lower-cased; where each text starts; whether it has a letter.

    Everything but letters counts as one sign.
    """
    _, codes, starts = laid([text.lower() for text in texts])
    letters = classes()[codes] == LETTER
    c = np.where(letters, codes, 0).astype(np.uint32)
    padded = np.concatenate([np.zeros(2, np.uint32), c])
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), starts, np.logical_or.reduceat(letters, starts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of a task's texts per language, one row per cell in use."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        texts = batch["text"].to_pylist()
        for lang in sorted(set(langs)):
            total = totals.setdefault(lang, np.zeros(CELLS, np.int64))
            for _, group in groups([texts[i] for i in np.flatnonzero(langs == lang)]):
                total += np.bincount(trigrams(group)[0], minlength=CELLS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                         ["lang", "cell", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of trigram cells, one column per language."""

    languages: tuple[str, ...]
    likelihood: np.ndarray

    def shares(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The share of each language in each text (zero outside the chosen set), and whether a text has a letter."""
        cells, starts, lettered = trigrams(texts)
        ends = np.append(starts[1:], len(cells))
        per_text = -(-(ends - starts) // STRETCH)
        text = np.repeat(np.arange(len(texts)), per_text)
        first = np.cumsum(per_text) - per_text
        cuts = starts[text] + STRETCH * (np.arange(len(text)) - first[text])
        fit = np.add.reduceat(self.likelihood[cells], cuts, axis=0).astype(np.float64)
        top = fit.max(axis=1, keepdims=True)
        odds = np.exp(fit - top)
        allowed = np.ones((len(texts), self.likelihood.shape[1]), bool)
        best, chosen = np.full(len(texts), -np.inf), np.zeros(allowed.shape)
        share = allowed / allowed.shape[1]
        while True:
            share = np.where(allowed, share + 1e-6, 0)
            share /= share.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                belongs = odds * share[text]
                belongs /= belongs.sum(axis=1, keepdims=True) + 1e-300
                share = np.add.reduceat(belongs, first, axis=0) / per_text[:, None]
            explained = np.log((odds * share[text]).sum(axis=1) + 1e-300) + top[:, 0]
            score = np.add.reduceat(explained, first) - PENALTY * allowed.sum(axis=1) * (1 + np.log(per_text) / 2)
            better = score > best
            best[better], chosen[better] = score[better], share[better]
            if allowed[0].sum() == 1:
                return chosen, lettered
            allowed[np.arange(len(texts)), np.where(allowed, share, np.inf).argmin(axis=1)] = False


def trained(labelled: DataFrame, languages: int = LANGUAGES) -> LanguageModel:
    """Learn from all rows with a ``text`` and one of the ``languages`` most frequent values of ``lang``.

    The driver reads at most ``CELLS`` counts per language.  Repeated rows count
    each, and other columns are ignored.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    rows = rows.join(F.broadcast(common), "lang", "left_semi")
    found = (rows.mapInArrow(_counted, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
             .toArrow())
    names = found["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    counts = np.full((CELLS, max(1, len(languages))), 0.5)
    columns = {lang: i for i, lang in enumerate(languages)}
    counts[found["cell"].to_numpy(), np.fromiter((columns[x] for x in names), np.int64, len(names))] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def language(model: LanguageModel):
    """A column function from text to its main language, that language's share, and all languages found.

    A text that is missing or has no letter is ``und`` with score 0, as is any
    text if the model knows no language.
    """
    @F.arrow_udf("lang_pred string, score double, languages array<string>")
    def of(texts: pa.Array) -> pa.Array:
        names, scores, mixtures = [], [], []
        for _, group in groups(texts.to_pylist()):
            shares, lettered = model.shares(group)
            lettered &= bool(model.languages)
            for row, main, known in zip(shares.tolist(), shares.argmax(axis=1).tolist(), lettered.tolist()):
                names.append(model.languages[main] if known else UNKNOWN)
                scores.append(min(1.0, row[main]) if known else 0.0)
                mixtures.append([x for x, share in zip(model.languages, row) if share > 0] if known else [])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(mixtures, pa.list_(pa.string()))],
            ["lang_pred", "score", "languages"])

    return of
