"""Gradient-boosted decision trees for a yes/no label, with monotonic constraints, in numpy.

All trees are complete and of one depth, so a model is three arrays over tree and node: the
feature and threshold of every inner node and the value of every leaf. Rows are scored for all
trees by array indexing alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray  # trees x inner nodes; children of node i are 2i+1 (at most the threshold) and 2i+2
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves, log-odds
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Fit to rows ``x`` and labels ``y`` (0 or 1).

    ``monotone`` holds for each feature +1 if a larger value may only raise the probability, -1 if it
    may only lower it, or 0. A split that would break this is never made, and values below a split
    stay on their side of its middle.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            held = node == i
            low[2 * i + 1 : 2 * i + 3], high[2 * i + 1 : 2 * i + 3] = low[i], high[i]
            best = _split(binned[held], gradient[held], weight[held], edges, monotone, ridge, low[i], high[i])
            if best:
                _, f, cut, left, right = best
                model.feature[t, i], model.threshold[t, i] = f, edges[f][cut]
                if monotone[f]:
                    rising = monotone[f] > 0
                    (high if rising else low)[2 * i + 1] = (left + right) / 2
                    (low if rising else high)[2 * i + 2] = (left + right) / 2
            node[held] = 2 * i + 1 + (x[held, model.feature[t, i]] > model.threshold[t, i])
        for i in range(inner + 1):
            held = node == inner + i
            value = gradient[held].sum() / (weight[held].sum() + ridge)
            model.leaf[t, i] = rate * np.clip(value, low[inner + i], high[inner + i])
        total += model.leaf[t, node - inner]
    return model


def _split(binned, gradient, weight, edges, monotone, ridge, low, high):
    """The best allowed split as (gain, feature, edge, left value, right value), or None."""
    best = None
    g, h = gradient.sum(), weight.sum()
    for f, edge in enumerate(edges):
        if not len(edge):
            continue
        left_g = np.cumsum(np.bincount(binned[:, f], gradient, len(edge) + 1))[:-1]
        left_h = np.cumsum(np.bincount(binned[:, f], weight, len(edge) + 1))[:-1]
        gain = left_g**2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g**2 / (h + ridge)
        left = np.clip(left_g / (left_h + ridge), low, high)
        right = np.clip((g - left_g) / (h - left_h + ridge), low, high)
        gain[monotone[f] * (right - left) < 0] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > (best[0] if best else 1e-6):
            best = (gain[cut], f, cut, left[cut], right[cut])
    return best
