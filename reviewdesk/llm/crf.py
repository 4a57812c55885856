"""A linear-chain conditional random field over words, in numpy."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class ChainModel:
    """Weights of the features by label, and of a label after another; label 0 stands before and after a sequence.

    ``describe`` gives a word's features, equally many for each word.
    """

    describe: Callable[[str], tuple[str, ...]]
    labels: list[str]
    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def _scores(self, sequences: list[list[str]]) -> np.ndarray:
        scores = np.zeros((len(sequences), max(map(len, sequences)), len(self.labels)))
        for i, words in enumerate(sequences):
            for t, word in enumerate(words):
                known = [self.features[f] for f in self.describe(word) if f in self.features]
                scores[i, t] = self.emit[known].sum(axis=0)
        return scores

    def decode(self, sequences: list[list[str]], batch: int = 2048) -> list[list[str]]:
        """The most likely labels of each sequence, by Viterbi over batches of about equal length."""
        found: list[list[str]] = [[] for _ in sequences]
        order = sorted((i for i, words in enumerate(sequences) if words), key=lambda i: len(sequences[i]))
        while order:
            # A batch has few sequences when they are long, so that its arrays stay small.
            some = order[: max(1, min(batch, 200_000 // len(sequences[order[0]])))]
            some = [i for i in some if len(sequences[i]) <= 2 * len(sequences[some[0]])]
            order = order[len(some) :]
            scores = self._scores([sequences[i] for i in some])
            sizes = np.array([len(sequences[i]) for i in some])
            best, back = self.move[0] + scores[:, 0], np.zeros(scores.shape, np.int16)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.move
                back[:, t] = ways.argmax(axis=1)
                best = np.where((t < sizes)[:, None], ways.max(axis=1) + scores[:, t], best)
            last = (best + self.move[:, 0]).argmax(axis=1)
            for row, (i, label) in enumerate(zip(some, last.tolist())):
                path = [label]
                for t in range(len(sequences[i]) - 1, 0, -1):
                    path.append(int(back[row, t, path[-1]]))
                found[i] = [self.labels[x] for x in reversed(path)]
        return found


def train(
    examples: list[tuple[list[str], list[str]]], labels: list[str], describe: Callable[[str], tuple[str, ...]], steps: int = 150, rate: float = 0.1, decay: float = 1e-4
) -> ChainModel:
    """Fit a model to (words, labels) pairs by gradient ascent on their likelihood (Adam)."""
    features: dict[str, int] = defaultdict(lambda: len(features))
    encoded = [([[features[f] for f in describe(w)] for w in words], [labels.index(x) for x in tags]) for words, tags in examples if words]
    n, m = len(labels), max(1, len(features))
    model = ChainModel(describe, labels, dict(features), np.zeros((m, n)), np.zeros((n, n)))
    if not encoded:
        return model
    longest = max(len(words) for words, _ in encoded)
    width = len(describe("x"))
    seen = np.zeros((len(encoded), longest, width), int)
    wanted, there = np.zeros((len(encoded), longest), int), np.zeros((len(encoded), longest), bool)
    for i, (words, tags) in enumerate(encoded):
        seen[i, : len(words)], wanted[i, : len(words)], there[i, : len(words)] = words, tags, True
    sizes, rows = there.sum(axis=1), np.arange(len(encoded))
    one_hot = np.eye(n)[wanted] * there[:, :, None]
    moves_wanted = np.zeros((n, n))
    padded = np.concatenate([np.zeros((len(rows), 1), int), wanted, np.zeros((len(rows), 1), int)], axis=1)
    steps_there = np.arange(longest + 1) <= sizes[:, None]
    np.add.at(moves_wanted, (padded[:, :-1][steps_there], padded[:, 1:][steps_there]), 1)

    weights = [model.emit, model.move]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        scores = model.emit[seen].sum(axis=2)
        forward, backward = np.zeros(scores.shape), np.zeros(scores.shape)
        forward[:, 0] = model.move[0] + scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + model.move, 1) + scores[:, t]
        backward[rows, sizes - 1] = model.move[:, 0]
        for t in range(longest - 2, -1, -1):
            through = _log_sum(model.move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where((t < sizes - 1)[:, None], through, backward[:, t])
        total = _log_sum(forward[rows, sizes - 1] + model.move[:, 0], 1)[:, None]
        chance = np.exp(forward + backward - total[:, :, None]) * there[:, :, None]
        emit = np.zeros_like(model.emit)
        np.add.at(emit, seen[there], (one_hot - chance)[there][:, None, :])
        move = moves_wanted.copy()
        move[0] -= chance[:, 0].sum(axis=0)
        move[:, 0] -= chance[rows, sizes - 1].sum(axis=0)
        for t in range(1, longest):
            both = forward[:, t - 1, :, None] + model.move + (scores[:, t] + backward[:, t])[:, None, :] - total[:, :, None]
            move -= np.exp(both[t < sizes]).sum(axis=0)
        for k, slope in enumerate((emit / len(rows), move / len(rows))):
            slope = slope - decay * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            weights[k] += rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model
