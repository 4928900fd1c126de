"""Gradient-boosted trees with monotonic constraints, kept as flat numpy arrays.

Every tree is a perfect binary tree of one depth: node ``i`` sends a row to ``2i + 1`` when its
feature is at most the threshold, else to ``2i + 2``. A node without a useful split has the
threshold infinity. So a whole batch walks all trees in ``depth`` vectorised steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold``: (trees, 2**depth - 1); ``leaf``: (trees, 2**depth); log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        index = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    weights: np.ndarray | None = None,
    monotonic: dict[int, int] | None = None,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 32,
    least_weight: float = 5.0,
    ridge: float = 1.0,
) -> Trees:
    """Fits log-odds of ``labels`` (0 or 1) by Newton steps on binned features.

    ``monotonic`` maps a feature to +1 (the score never falls as it rises) or -1 (never rises).
    A split that breaks the order is refused, and the middle of its two values bounds all nodes
    below it, which keeps the order over the whole tree. One class alone gives a constant model.
    """
    weights = np.ones(len(rows)) if weights is None else weights
    monotonic = monotonic or {}
    count = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(0)
            for f in range(count)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    positive = ((weights * labels).sum() + 0.5) / (weights.sum() + 1)
    base = float(np.log(positive / (1 - positive)))
    score = np.full(len(rows), base)
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, curvature = weights * (labels - chance), weights * chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for n in range(inner):
            mine = np.flatnonzero(node == n)
            low, high = bounds[n]
            bounds[2 * n + 1] = bounds[2 * n + 2] = (low, high)
            split = _best_split(binned[mine], gradient[mine], curvature[mine], weights[mine], cuts,
                                monotonic, (low, high), least_weight, ridge)
            right = np.zeros(len(mine), bool)
            if split:
                f, cut, left_value, right_value = split
                feature[t, n], threshold[t, n] = f, cuts[f][cut]
                right = binned[mine, f] > cut
                if f in monotonic:
                    middle = (left_value + right_value) / 2
                    sides = ((low, middle), (middle, high))
                    bounds[2 * n + 1], bounds[2 * n + 2] = sides if monotonic[f] > 0 else sides[::-1]
            node[mine] = 2 * n + 1 + right
        for n in range(inner, 2 * inner + 1):
            mine = node == n
            value = gradient[mine].sum() / (curvature[mine].sum() + ridge)
            leaf[t, n - inner] = rate * np.clip(value, *bounds[n])
        score += leaf[t, node - inner] if len(rows) else 0
    return Trees(feature, threshold, leaf, base)


def _best_split(binned, gradient, curvature, weights, cuts, monotonic, bounds, least_weight, ridge):
    """(feature, cut, left value, right value) of the split with the largest gain, or None."""
    best, found = 1e-6, None
    for f, own in enumerate(cuts):
        if not len(own) or not len(binned):
            continue
        size = len(own) + 1
        g, h, w = (np.cumsum(np.bincount(binned[:, f], x, size)) for x in (gradient, curvature, weights))
        left = np.clip(g[:-1] / (h[:-1] + ridge), *bounds)
        right = np.clip((g[-1] - g[:-1]) / (h[-1] - h[:-1] + ridge), *bounds)
        gain = np.square(g[:-1]) / (h[:-1] + ridge) + np.square(g[-1] - g[:-1]) / (h[-1] - h[:-1] + ridge)
        gain -= g[-1] ** 2 / (h[-1] + ridge)
        allowed = (w[:-1] >= least_weight) & (w[-1] - w[:-1] >= least_weight)
        allowed &= (right - left) * monotonic.get(f, 0) >= 0
        gain = np.where(allowed, gain, 0)
        cut = int(np.argmax(gain))
        if gain[cut] > best:
            best, found = gain[cut], (f, cut, left[cut], right[cut])
    return found
