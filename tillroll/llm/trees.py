"""Gradient-boosted trees with monotonic constraints, stored as numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth, one row of the arrays per tree.

    Node ``i`` sends a row with ``x[feature[i]] > threshold[i]`` to node
    ``2 i + 2``, any other to ``2 i + 1``. ``leaf`` holds the last level.
    """

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class for every row, all trees at once."""
        trees = np.arange(len(self.leaf))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        inner = self.feature.shape[1]
        at = np.arange(len(rows))[:, None]
        while inner and node.size and node[0, 0] < inner:
            right = rows[at, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return self.start + self.leaf[trees, node - inner].sum(axis=1)


def fit(rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, trees: int = 60,
        depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Fit on log loss. ``direction`` is +1 or -1 for features on which the
    score may only rise or only fall, 0 for free ones.

    Every node carries bounds on its leaves. A split on a constrained feature
    puts the middle of its two values between the children as a new bound, so
    no leaf on one side can pass a leaf on the other.
    """
    n, width = rows.shape
    positive = float(np.clip(labels.mean() if n else 0.5, 1e-3, 1 - 1e-3))
    start = float(np.log(positive / (1 - positive)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not n:
        return BoostedTrees(start, feature, threshold, leaf)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    cell = binned + np.arange(width) * BINS
    margin = np.full(n, start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        low, high = {0: -np.inf}, {0: np.inf}
        for i in range(inner):
            here = np.flatnonzero(node == i)
            low[2 * i + 1] = low[2 * i + 2] = low[i]
            high[2 * i + 1] = high[2 * i + 2] = high[i]
            best = _best_split(cell[here], slope[here], curve[here], width, direction, low[i], high[i], ridge)
            if best is None or best[1] >= len(edges[best[0]]):
                node[here] = 2 * i + 1
                continue
            f, b, left, right = best
            feature[t, i], threshold[t, i] = f, edges[f][b]
            node[here] = 2 * i + 1 + (binned[here, f] > b)
            if direction[f]:
                rising = direction[f] > 0
                middle = (left + right) / 2
                (high if rising else low)[2 * i + 1] = middle
                (low if rising else high)[2 * i + 2] = middle
        for i in range(inner, 2 * inner + 1):
            here = node == i
            value = slope[here].sum() / (curve[here].sum() + ridge)
            leaf[t, i - inner] = rate * np.clip(value, low[i], high[i])
        margin += leaf[t, node - inner]
    return BoostedTrees(start, feature, threshold, leaf)


def _best_split(cell, slope, curve, width, direction, low, high, ridge):
    """(feature, last bin of the left side, left value, right value), or None."""
    if len(cell) < 2:
        return None
    size = width * BINS
    slopes = np.bincount(cell.ravel(), np.repeat(slope, width), size).reshape(width, BINS).cumsum(axis=1)
    curves = np.bincount(cell.ravel(), np.repeat(curve, width), size).reshape(width, BINS).cumsum(axis=1)
    counts = np.bincount(cell.ravel(), minlength=size).reshape(width, BINS).cumsum(axis=1)
    total, weight = slope.sum(), curve.sum()
    left = np.clip(slopes / (curves + ridge), low, high)
    right = np.clip((total - slopes) / (weight - curves + ridge), low, high)

    def gain(g, h, value):
        return g * value - 0.5 * (h + ridge) * value ** 2

    whole = np.clip(total / (weight + ridge), low, high)
    better = gain(slopes, curves, left) + gain(total - slopes, weight - curves, right) - gain(total, weight, whole)
    allowed = (counts > 0) & (counts < len(cell)) & (direction[:, None] * (right - left) >= 0)
    better = np.where(allowed, better, -np.inf)
    f, b = np.unravel_index(np.argmax(better), better.shape)
    return (int(f), int(b), left[f, b], right[f, b]) if better[f, b] > 1e-9 else None
