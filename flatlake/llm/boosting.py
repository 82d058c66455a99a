"""Gradient-boosted trees for binary labels, over binned features.

Trees are complete binary trees of one depth, kept as flat arrays: node ``i`` has
the children ``2i + 1`` and ``2i + 2``, so that all rows walk all trees by array
indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray  # (trees, inner nodes): larger values go right
    value: np.ndarray  # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows, inner = np.full(len(x), self.start), np.arange(len(x)), self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 100, depth: int = 4, rate: float = 0.1,
              bins: int = 64, least: float = 5.0, shrink: float = 1.0) -> Trees:
    """Fit boosted trees; without rows, every score is one half.

    ``least`` is the smallest sum of second derivatives on a side of a split.
    """
    inner, n_features = 2**depth - 1, x.shape[1]
    odds = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(odds))
    if not len(y):
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # (features, bins - 1)
    binned = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)], 1)
    slot = binned + np.arange(n_features) * bins
    raw = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            where = ((node - first)[:, None] * (n_features * bins) + slot).ravel()
            shape = (width, n_features, bins)
            g = np.bincount(where, np.repeat(slope, n_features), width * n_features * bins).reshape(shape).cumsum(2)
            h = np.bincount(where, np.repeat(bend, n_features), width * n_features * bins).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + shrink) + (g_all - g) ** 2 / (h_all - h + shrink) - g_all**2 / (h_all + shrink)
            gain[(h < least) | (h_all - h < least)] = 0
            gain[:, :, -1] = 0
            best = gain.reshape(width, -1).argmax(1)
            feature, cut = best // bins, best % bins
            splits = gain.reshape(width, -1).max(1) > 1e-9
            model.feature[t, first : first + width] = feature
            model.limit[t, first : first + width] = np.where(splits, edges[feature, np.minimum(cut, bins - 2)], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[own]] > model.limit[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + shrink)
        raw += model.value[t][leaf]
    return model
