"""Gradient-boosted trees for small feature tables, fitted and applied with numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: trees of fixed depth on binned features, each fitted to the logistic loss
    that the ones before it leave."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32, smooth: float = 1.0):
        self.rounds, self.depth, self.rate, self.bins, self.smooth = rounds, depth, rate, bins, smooth
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, steps)) for column in x.T]
        binned = self._bin(x)
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        raw = np.full(len(y), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-raw))
            tree = self._grow(binned, y - chance, chance * (1 - chance))
            self.trees.append(tree)
            raw += tree[2][self._leaf(tree, binned)]
        return self

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], axis=1)

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray):
        inner = (1 << self.depth) - 1
        feature, limit = np.zeros(inner, np.int64), np.full(inner, self.bins, np.int64)
        node = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-9)
            for f in range(binned.shape[1]):
                cell = (node - first) * self.bins + binned[:, f]
                g, h = (np.cumsum(np.bincount(cell, w, width * self.bins).reshape(width, -1), axis=1) for w in (slope, curve))
                gain = (g**2 / (h + self.smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smooth)
                        - g[:, -1:] ** 2 / (h[:, -1:] + self.smooth))
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = np.flatnonzero(top > best)
                best[better], feature[first + better], limit[first + better] = top[better], f, at[better]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > limit[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        return feature, limit, self.rate * g / (h + self.smooth)

    def _leaf(self, tree, binned: np.ndarray) -> np.ndarray:
        feature, limit, _ = tree
        node = np.zeros(len(binned), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > limit[node])
        return node - len(feature)

    def chance(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        raw = np.full(len(x), self.start)
        binned = self._bin(x)
        for tree in self.trees:
            raw += tree[2][self._leaf(tree, binned)]
        return 1 / (1 + np.exp(-raw))
