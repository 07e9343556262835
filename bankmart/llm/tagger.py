"""A character tagger: a bidirectional LSTM whose scores feed a linear-chain CRF, in numpy.

All windows have one length, so each time step is one matrix product over all
windows of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 48
HIDDEN = 12
STEPS = 160
BATCH = 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _lstm(letters: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states, one row per step.  ``keep`` receives what the gradient needs."""
    n, steps = letters.shape
    size = recurrent.shape[0]
    h, c = np.zeros((n, size), np.float32), np.zeros((n, size), np.float32)
    states = np.zeros((steps, n, size), np.float32)
    for t in range(steps):
        gates = inputs[letters[:, t]] + h @ recurrent
        ifo, new = _sigmoid(gates[:, :3 * size]), np.tanh(gates[:, 3 * size:])
        before, previous = c, h
        c = ifo[:, size:2 * size] * c + ifo[:, :size] * new
        out = np.tanh(c)
        h = ifo[:, 2 * size:] * out
        states[t] = h
        if keep is not None:
            keep.append((ifo, new, before, previous, out))
    return states


def _lstm_gradient(letters: np.ndarray, recurrent: np.ndarray, kept: list, slope: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    size = recurrent.shape[0]
    d_inputs, d_recurrent = np.zeros((cells, 4 * size), np.float32), np.zeros_like(recurrent)
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(len(kept) - 1, -1, -1):
        ifo, new, before, previous, out = kept[t]
        i, f, o = ifo[:, :size], ifo[:, size:2 * size], ifo[:, 2 * size:]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - out ** 2)
        gates = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * out * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
        np.add.at(d_inputs, letters[:, t], gates)
        d_recurrent += previous.T @ gates
        dh, dc = gates @ recurrent.T, dc * f
    return d_inputs, d_recurrent


@dataclass(frozen=True)
class Tagger:
    """Trained weights: two LSTMs (inputs, recurrent), the score layer and its offset, and the transitions."""

    weights: tuple[np.ndarray, ...]

    def scores(self, letters: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Both hidden states and the tags' scores at each step."""
        forth = _lstm(letters, self.weights[0], self.weights[1], keep and keep[0])
        back = _lstm(letters[:, ::-1], self.weights[2], self.weights[3], keep and keep[1])[::-1]
        both = np.concatenate([forth, back], axis=2)
        return both, both @ self.weights[4] + self.weights[5]

    def tags(self, letters: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        _, scores = self.scores(letters)
        best, came = scores[0], []
        for step in scores[1:]:
            through = best[:, :, None] + self.weights[6]
            came.append(through.argmax(axis=1))
            best = through.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for previous in reversed(came):
            tags.append(previous[np.arange(len(letters)), tags[-1]])
        return np.stack(tags[::-1], axis=1).astype(np.int8)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradients of the negative log-likelihood for scores (step, window, tag) and transitions, and its mean."""
    steps, n, kinds = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = _logsum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = _logsum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _logsum(ahead[-1], 1)
    one = np.eye(kinds, dtype=scores.dtype)
    true = one[tags.T]
    d_scores = np.exp(ahead + behind - total[:, None]) - true
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, None, None])
    d_moves = pairs.sum(axis=(0, 1)) - np.einsum("tni,tnj->ij", true[:-1], true[1:])
    gold = (scores * true).sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
    return d_scores / n, d_moves / n, float(total.sum() - gold) / n


def train(letters: np.ndarray, tags: np.ndarray, cells: int, kinds: int, steps: int = STEPS, seed: int = 0) -> Tagger:
    """Learn from windows of letters and their tags, both (window, step)."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    weights = [draw(cells, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(cells, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN),
               draw(2 * HIDDEN, kinds), np.zeros(kinds, np.float32), np.zeros((kinds, kinds), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        some = random.integers(0, len(letters), min(BATCH, len(letters)))
        x, kept = letters[some], ([], [])
        both, scores = Tagger(tuple(weights)).scores(x, kept)
        d_scores, d_moves, _ = crf_gradient(scores, weights[6], tags[some])
        d_both = d_scores @ weights[4].T
        gradients = [
            *_lstm_gradient(x, weights[1], kept[0], d_both[:, :, :HIDDEN], cells),
            *_lstm_gradient(x[:, ::-1], weights[3], kept[1], d_both[::-1, :, HIDDEN:], cells),
            np.einsum("tnh,tnk->hk", both, d_scores), d_scores.sum(axis=(0, 1)), d_moves]
        norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradients))
        for i, g in enumerate(gradients):
            g = g * min(1.0, 5 / (norm + 1e-9))
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            weights[i] -= (0.03 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Tagger(tuple(weights))
