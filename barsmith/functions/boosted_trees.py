"""Boosted regression trees for one small group of rows, fitted inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: ``feature`` and ``threshold`` per inner node, level by level, and ``leaf`` values (one row per tree)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row of ``x``; a value up to a node's threshold goes left."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, *, trees: int = 20, depth: int = 5, step: float = 0.1, bins: int = 32) -> BoostedTrees:
    """Least squares: each tree fits what the ones before it left over, and counts ``step`` of it (the first one in full)."""
    n, width = x.shape
    cuts = np.quantile(x, np.arange(1, bins) / bins, axis=0, method="lower")
    place = np.stack([np.searchsorted(cuts[:, j], x[:, j]) for j in range(width)], axis=1)
    columns = np.arange(width) * bins
    inner = (1 << depth) - 1
    feature, threshold = np.zeros((trees, inner), np.int32), np.full((trees, inner), np.inf)
    leaf, left_over = np.zeros((trees, inner + 1)), y.astype(float)
    for t in range(trees):
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            cell = ((node - first)[:, None] * width * bins + columns + place).ravel()
            shape = nodes, width, bins
            count = np.bincount(cell, minlength=nodes * width * bins).reshape(shape).cumsum(axis=2)
            total = np.bincount(cell, np.repeat(left_over, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            right, rest = count[:, :, -1:] - count, total[:, :, -1:] - total
            gain = np.where((count > 0) & (right > 0), total ** 2 / np.maximum(count, 1) + rest ** 2 / np.maximum(right, 1), -np.inf)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            column, cut = np.divmod(best, bins - 1)
            splits = np.isfinite(gain[np.arange(nodes), column, cut])
            here = slice(first, first + nodes)
            feature[t, here], threshold[t, here] = column, np.where(splits, cuts[cut, column], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        node -= inner
        mean = np.bincount(node, left_over, inner + 1) / np.maximum(np.bincount(node, minlength=inner + 1), 1)
        leaf[t] = mean * (step if t else 1.0)
        left_over = left_over - leaf[t, node]
    return BoostedTrees(feature, threshold, leaf)
