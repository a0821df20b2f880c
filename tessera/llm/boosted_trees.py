"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of equal depth; node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32,
              shrink: float = 1.0) -> BoostedTrees:
    """Fit to labels 0 and 1 with Newton steps; splits are searched among quantiles of each feature."""
    n, f = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T)], 1)
    cells, total = binned + np.arange(f) * bins, np.zeros(n)
    fitted = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = p - y, p * (1 - p)
        node, features, thresholds = np.zeros(n, np.int64), [], []
        for level in range(depth):
            width = 1 << level
            place = (node[:, None] * (f * bins) + cells).ravel()
            left = [np.bincount(place, np.repeat(v, f), width * f * bins).reshape(width, f, bins).cumsum(2) for v in (gradient, curvature)]
            right = [side[:, :, -1:] - side for side in left]
            gain = sum(g * g / (h + shrink) for g, h in (left, right))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            features.append(feature)
            thresholds.append(cuts[feature, cut])
            node = 2 * node + (binned[np.arange(n), feature[node]] > cut[node])
        g, h = (np.bincount(node, v, 1 << depth) for v in (gradient, curvature))
        leaf = -rate * g / (h + shrink)
        total += leaf[node]
        fitted.append((np.concatenate(features), np.concatenate(thresholds), leaf))
    return BoostedTrees(*map(np.array, zip(*fitted)))
