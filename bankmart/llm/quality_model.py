"""A quality classifier learned from trusted good texts and unlabelled ones.

The non-negative unbiased risk needs no bad examples: unlabelled text is a
mixture of good and bad, so the loss of calling text bad is its loss over the
mixture less the good share's part of it, never below zero.  The good share
(the class prior) is estimated from the same two samples: a range of scores
that good texts fill but bad ones avoid holds as much of the mixture as the
good share explains.

Texts are described by shares and counts that hold in any language: letters,
capitals, signs, white space, distinct words, repeated words and lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.chars import LETTER, MARK, NUMBER, OTHER, SPACE, capitals, classes, groups, laid, span_hashes

#: Rows that the classifier is fitted on: trusted good texts, and any texts.
POSITIVES = 4000
UNLABELLED = 8000
HIDDEN = 16
#: The good share where too few texts are known to estimate it.
UNKNOWN_SHARE = 0.5
STEPS = 400
SIGNS = "#*$%&|<>"


def features(texts: Sequence[str]) -> np.ndarray:
    """One row of measures per text."""
    _, codes, starts = laid(texts)
    kinds, n = classes()[codes], len(texts)
    sizes = np.diff(np.append(starts, len(codes))) - 1
    text = np.repeat(np.arange(n), sizes + 1)
    share = lambda mask: np.add.reduceat(mask, starts, dtype=np.float64) / np.maximum(sizes, 1)

    def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs inside a text, by start, end and hash."""
        edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        return begin, end, span_hashes(codes, begin, end)

    def distinct(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The share of an owner's spans that it has for the first time."""
        _, first = np.unique(hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
        return np.bincount(owner[first], minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)

    begin, end, word = spans((kinds != SPACE) & (kinds != MARK))
    owner = text[begin]
    words = np.bincount(owner, minlength=n)
    _, _, line = (lines := spans((codes != 0x0A) & (kinds != MARK)))
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    three = word[:-2] * np.uint64(3) + word[1:-1] * np.uint64(5) + word[2:] * np.uint64(7) if len(word) > 2 else word[:0]
    per_word = np.maximum(words, 1)
    return np.column_stack([
        np.log1p(sizes), np.log1p(words), np.bincount(owner, end - begin, minlength=n) / per_word,
        *[share(kinds == k) for k in (SPACE, LETTER, NUMBER, OTHER)], share(capitals()[codes]),
        share(np.isin(codes, [ord(x) for x in SIGNS])), share(codes == ord("!")), share(codes == 0x0A),
        np.bincount(owner, same, minlength=n) / per_word, distinct(owner, word), distinct(owner[:len(three)], three),
        distinct(text[lines[0]], line),
    ])


@dataclass(frozen=True)
class QualityModel:
    """A small network over standardised features; ``prior`` alone if nothing could be learned."""

    prior: float
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: tuple[np.ndarray, ...] = ()

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        if not self.weights:
            return np.full(len(rows), self.prior)
        return 1 / (1 + np.exp(-np.clip(_forward(self.weights, _scaled(rows, self.centre, self.scale))[1], -30, 30)))


def _scaled(rows: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((rows - centre) / scale, -8, 8)


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def good_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts in unlabelled ones, from good and unlabelled texts alone.

    A network learns to tell the two samples apart on half of each.  On the
    other halves, the share of unlabelled texts above a score, over that of
    good texts above it, is the good share plus what bad texts add.  The score
    with the smallest ratio counts, with a margin for small samples in the choice.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return UNKNOWN_SHARE
    model = fit(positive[::2], unlabelled[::2], 1.0, credit=0.0)
    p, u = np.sort(model.scores(positive[1::2])), np.sort(model.scores(unlabelled[1::2]))
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    margin = np.sqrt(np.log(40) / (2 * len(p))) + np.sqrt(np.log(40) / (2 * len(u)))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, credit: float | None = None, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss.

    ``credit`` is the share of good texts whose loss is taken off that of the
    unlabelled ones, by default ``prior``; with none, the two samples are told
    apart.  While the estimated loss on bad text is below zero, which only
    happens by fitting single texts, its gradient is followed upwards instead.
    """
    credit = prior if credit is None else credit
    if not len(positive) or not len(unlabelled):
        return QualityModel(prior)
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    p, u = _scaled(positive, centre, scale), _scaled(unlabelled, centre, scale)
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.3, (p.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def gradient(x: np.ndarray, slope: np.ndarray, hidden: np.ndarray) -> list[np.ndarray]:
        back = slope[:, None] * weights[2] * (1 - hidden ** 2)
        return [x.T @ back, back.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]

    for step in range(1, STEPS + 1):
        (hp, zp), (hu, zu) = _forward(weights, p), _forward(weights, u)
        bad = np.logaddexp(0, zu).mean() - credit * np.logaddexp(0, zp).mean()
        up = gradient(u, sigmoid(zu) / len(u), hu)
        down = gradient(p, -credit * sigmoid(zp) / len(p), hp)
        good = gradient(p, -prior * sigmoid(-zp) / len(p), hp)
        for i, w in enumerate(weights):
            g = good[i] + up[i] + down[i] if bad >= 0 else -(up[i] + down[i])
            g = g + 1e-4 * w
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            w -= 0.02 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(prior, centre, scale, tuple(weights))


def _measured(rows: DataFrame) -> np.ndarray:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, group in groups(batch["text"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(list(features(group)), pa.list_(pa.float64()))], ["x"])

    found = rows.select("text").mapInArrow(measured, "x array<double>").toArrow()["x"].to_pylist()
    return np.array(found) if found else np.zeros((0, 1))


def trained(documents: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> QualityModel:
    """Fit on up to ``positives`` documents of quality 1 and about ``unlabelled`` of any, both picked by a hash of the id.

    Only features travel to the driver.  Labels of bad documents are not used.
    Repeated rows count each, missing texts are left out, and other columns of
    both tables are ignored.
    """
    # At most ``positives`` ids, so the side that is broadcast is bounded.
    trusted = labels.where("doc_id IS NOT NULL AND quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(positives)
    present = documents.where("text IS NOT NULL").select("doc_id", "text")
    share = min(1.0, unlabelled / max(1, documents.count()))
    some = present.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30)))
    good, any_quality = _measured(present.join(F.broadcast(trusted), "doc_id", "left_semi")), _measured(some)
    return fit(good, any_quality, good_share(good, any_quality))


def quality(model: QualityModel):
    """A column function from text to the probability that it is good; a missing text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[model.scores(features(g)) for _, g in groups(texts.to_pylist())]]))

    return score
