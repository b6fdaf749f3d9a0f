"""Small gradient-boosted trees with monotonic constraints, scored with numpy.

Every tree is complete to a fixed depth and lies in one row of each node array:
the children of node ``i`` are ``2i + 1`` and ``2i + 2``. Scoring moves all rows
down all trees one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Flattened trees: one row per tree, one column per node (inner nodes, then leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        for start in range(0, len(rows), 4096):
            part = rows[start : start + 4096]
            at = np.zeros((len(part), len(trees)), np.int64)
            index = np.arange(len(part))[:, None]
            for _ in range(self.depth):
                at = 2 * at + 1 + (part[index, self.feature[trees, at]] > self.threshold[trees, at])
            total[start : start + 4096] += self.leaf[trees, at - inner].sum(1)
        return 1.0 / (1.0 + np.exp(-total))


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, *,
    trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, least: int = 10, penalty: float = 2.0,
) -> BoostedTrees:
    """Fit on logistic loss.

    ``monotonic`` has a number per feature: -1 where a higher value may only
    lower the score, 1 where it may only raise it, 0 where it is free. A split
    against that is not taken, and the values below each side of a split stay
    on their side of the middle between them.
    """
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    n_features, inner = len(monotonic), 2**depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1.0)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(labels) == 0 or labels.min() == labels.max():
        return BoostedTrees(feature[:1], threshold[:1], leaf[:1], depth, base)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.column_stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)])
    offsets = np.arange(n_features) * bins
    allowed = np.zeros((n_features, bins), bool)
    for f, c in enumerate(cuts):
        allowed[f, : len(c)] = True
    total = np.full(len(rows), base)
    for tree in range(trees):
        p = 1.0 / (1.0 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        at = np.zeros(len(rows), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for node in range(inner):
            mine = np.flatnonzero(at == node)
            best = None
            if len(mine):
                cells = (binned[mine] + offsets).ravel()
                count = n_features * bins
                g = np.bincount(cells, np.repeat(slope[mine], n_features), count).reshape(n_features, bins).cumsum(1)
                h = np.bincount(cells, np.repeat(weight[mine], n_features), count).reshape(n_features, bins).cumsum(1)
                n = np.bincount(cells, minlength=count).reshape(n_features, bins).cumsum(1)
                g_all, h_all = slope[mine].sum(), weight[mine].sum()
                left = np.clip(g / (h + penalty), low[node], high[node])
                right = np.clip((g_all - g) / (h_all - h + penalty), low[node], high[node])
                gain = (
                    2 * left * g - left**2 * (h + penalty)
                    + 2 * right * (g_all - g) - right**2 * (h_all - h + penalty)
                    - g_all**2 / (h_all + penalty)
                )
                fits = allowed & (n >= least) & (len(mine) - n >= least)
                fits &= monotonic[:, None] * (right - left) >= 0
                gain = np.where(fits, gain, -np.inf)
                f, b = np.unravel_index(int(gain.argmax()), gain.shape)
                best = (f, b) if gain[f, b] > 1e-6 else None
            for side in (2 * node + 1, 2 * node + 2):
                low[side], high[side] = low[node], high[node]
            if best is None:
                at[mine] = 2 * node + 1
                continue
            f, b = best
            feature[tree, node], threshold[tree, node] = f, cuts[f][b]
            at[mine] = 2 * node + 1 + (binned[mine, f] > b)
            if monotonic[f]:
                middle = (left[f, b] + right[f, b]) / 2
                lower, upper = (1, 2) if monotonic[f] > 0 else (2, 1)
                high[2 * node + lower] = min(high[2 * node + lower], middle)
                low[2 * node + upper] = max(low[2 * node + upper], middle)
        spot = at - inner
        g, h = np.bincount(spot, slope, inner + 1), np.bincount(spot, weight, inner + 1)
        leaf[tree] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        total += leaf[tree, spot]
    return BoostedTrees(feature, threshold, leaf, depth, base)
