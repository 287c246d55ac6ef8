"""Gradient-boosted decision trees for two classes, with monotonic constraints.

All trees have the same depth and lie in arrays: node ``i`` has the children
``2 i + 1`` and ``2 i + 2``. Rows are scored together, one step down all trees
at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    start: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # rows above it go right
    value: np.ndarray  # (trees, leaves)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for every row of features."""
        n_trees, n_inner = self.feature.shape
        tree = np.arange(n_trees)
        at = np.zeros((len(rows), n_trees), dtype=np.int64)
        row = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(n_inner + 1))):
            at = 2 * at + 1 + (rows[row, self.feature[tree, at]] > self.threshold[tree, at])
        return 1 / (1 + np.exp(-self.start - self.value[tree, at - n_inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, n_trees: int = 120, depth: int = 3,
        rate: float = 0.1, penalty: float = 5.0, n_bins: int = 64) -> Trees:
    """Trees for ``labels`` (0 or 1) of ``rows``.

    ``directions`` has one entry per feature: where it is 1 or -1, predictions
    never fall or never rise as the feature grows. Splits lie between
    ``n_bins`` quantiles, and ``penalty`` draws the values of small leaves to 0.
    """
    n_rows, n_features = rows.shape
    n_inner = 2 ** depth - 1
    feature = np.zeros((n_trees, n_inner), dtype=np.int64)
    threshold = np.full((n_trees, n_inner), np.inf)
    value = np.zeros((n_trees, n_inner + 1))
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if n_rows else 0.5
    start = float(np.log(share / (1 - share)))
    if not n_rows:
        return Trees(start, feature[:0], threshold[:0], value[:0])
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, n_bins + 1)[1:-1])) for f in range(n_features)]
    bins = np.stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)], axis=1)
    score = np.full(n_rows, start)
    for t in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        at = np.zeros(n_rows, dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}  # what the leaves below a node may hold
        for node in range(n_inner):
            inside = np.flatnonzero(at == node)
            low, high = bounds[node]
            best = (1e-9, None)
            for f in range(n_features):
                g = np.bincount(bins[inside, f], gradient[inside], n_bins).cumsum()
                h = np.bincount(bins[inside, f], weight[inside], n_bins).cumsum()
                left = np.clip(g / (h + penalty), low, high)
                right = np.clip((g[-1] - g) / (h[-1] - h + penalty), low, high)
                whole = np.clip(g[-1] / (h[-1] + penalty), low, high)
                # What the squared error falls by when the two sides get values of their own.
                gain = (2 * g * left - (h + penalty) * left ** 2 + 2 * (g[-1] - g) * right - (h[-1] - h + penalty) * right ** 2
                        - 2 * g[-1] * whole + (h[-1] + penalty) * whole ** 2)
                gain[(right - left) * directions[f] < 0] = 0
                cut = int(gain[:len(cuts[f])].argmax()) if len(cuts[f]) else 0
                if len(cuts[f]) and gain[cut] > best[0]:
                    best = (gain[cut], (f, cut, left[cut], right[cut]))
            bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
            right_side = np.zeros(len(inside), dtype=bool)
            if best[1]:
                f, cut, left_value, right_value = best[1]
                feature[t, node], threshold[t, node] = f, cuts[f][cut]
                right_side = bins[inside, f] > cut
                if directions[f]:
                    middle = (left_value + right_value) / 2
                    below, above = (low, middle), (middle, high)
                    bounds[2 * node + 1], bounds[2 * node + 2] = (below, above) if directions[f] > 0 else (above, below)
            at[inside] = 2 * node + 1 + right_side
        leaf = at - n_inner
        g, h = (np.bincount(leaf, x, n_inner + 1) for x in (gradient, weight))
        limits = np.array([bounds[n_inner + i] for i in range(n_inner + 1)])
        value[t] = rate * np.clip(g / (h + penalty), limits[:, 0], limits[:, 1])
        score += value[t, leaf]
    return Trees(start, feature, threshold, value)
