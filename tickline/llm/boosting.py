"""Small gradient-boosted trees for yes-or-no questions, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of shallow regression trees over a few numeric features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.trees, self.depth, self.rate, self.cuts, self.nodes = trees, depth, rate, cuts, []

    def fit(self, features: np.ndarray, answers: np.ndarray) -> BoostedTrees:
        score = np.zeros(len(answers))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(features, answers - chance, chance * (1 - chance), self.depth)
            self.nodes.append(tree)
            score += self._value(tree, features)
        return self

    def chance(self, features: np.ndarray) -> np.ndarray:
        """The probability of yes for each row."""
        return 1 / (1 + np.exp(-sum((self._value(t, features) for t in self.nodes), np.zeros(len(features)))))

    def _grow(self, features: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int):
        """A leaf's value, or (feature, cut, tree up to the cut, tree beyond it)."""
        total = slope.sum() ** 2 / (weight.sum() + 1)
        best = (1e-6, None, None)
        for k in range(features.shape[1]) if depth else ():
            column = features[:, k]
            for cut in np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1), method="lower"))[:-1]:
                low = column <= cut
                a, b = slope[low].sum(), weight[low].sum()
                gain = a**2 / (b + 1) + (slope.sum() - a) ** 2 / (weight.sum() - b + 1) - total
                if gain > best[0]:
                    best = gain, k, cut
        if best[1] is None:
            return self.rate * slope.sum() / (weight.sum() + 1)
        low = features[:, best[1]] <= best[2]
        return best[1], best[2], *(self._grow(features[s], slope[s], weight[s], depth - 1) for s in (low, ~low))

    def _value(self, tree, features: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(features), tree)
        return np.where(features[:, tree[0]] <= tree[1], self._value(tree[2], features), self._value(tree[3], features))
