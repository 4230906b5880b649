"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from dataclasses import dataclass

import numpy as np


def _average_path_length(num_rows: int) -> float:
    """Return the mean depth at which random splits isolate one of `num_rows` rows."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (np.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


@dataclass(frozen=True)
class _Tree:
    """An isolation tree in heap order: the root is node 1, and node n has children 2n and 2n + 1.

    `low` and `high` are the bounds of the split feature over the node's training rows.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray

    @staticmethod
    def grow(
        rows: np.ndarray, feature_weights: np.ndarray, rng: np.random.Generator
    ) -> "_Tree":
        heap_size = 2 ** ((len(rows) - 1).bit_length() + 1)
        tree = _Tree(
            np.zeros(heap_size, int),
            np.full(heap_size, np.inf),
            *np.zeros((2, heap_size)),
            np.zeros(heap_size)
        )
        stack = [(1, rows)]
        while stack:
            node, node_rows = stack.pop()
            minima = node_rows.min(axis=0, initial=np.inf)
            maxima = node_rows.max(axis=0, initial=-np.inf)
            cum_weights = np.cumsum(feature_weights * (minima < maxima))
            if 2 * node >= heap_size or not cum_weights[-1]:
                tree.steps[node] = _average_path_length(len(node_rows))
                continue
            feature = tree.feature[node] = cum_weights.searchsorted(
                rng.uniform(0, cum_weights[-1]), "right"
            )
            tree.low[node], tree.high[node], tree.steps[node] = (
                minima[feature],
                maxima[feature],
                1,
            )
            tree.split[node] = rng.uniform(minima[feature], maxima[feature])
            right_mask = node_rows[:, feature] > tree.split[node]
            stack += [
                (2 * node, node_rows[~right_mask]),
                (2 * node + 1, node_rows[right_mask]),
            ]
        return tree

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each row.

        If a row outside a node's range had been in its training data, the split would have fallen
        in the gap and isolated it with probability proportional to the gap's width. Without this
        correction, a distant outlier would score no higher than the most extreme training row.
        """
        node = np.ones(len(rows), int)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        lengths = np.zeros(len(rows))
        survival_prob = np.ones(len(rows))
        for _ in range(len(self.steps).bit_length() - 1):
            lengths += survival_prob * self.steps[node]
            value = rows.take(row_offsets + self.feature[node])
            low, high = self.low[node], self.high[node]
            span = np.maximum(high, value) - np.minimum(low, value)
            survival_prob *= (high - low) / np.maximum(span, np.finfo(float).tiny)
            node = 2 * node + (value > self.split[node])
        return lengths


@dataclass(frozen=True)
class IsolationForest:
    trees: list[_Tree]
    tree_rows: int

    @staticmethod
    def grow(
        rows: np.ndarray, feature_weights: np.ndarray, num_trees: int, max_samples: int
    ):
        """Fit each tree on its own sample of up to `max_samples` rows. Fitting is deterministic.

        Each split samples its feature in proportion to `feature_weights`, and its value uniformly.
        """
        rng = np.random.default_rng(0)
        sample_size = min(max_samples, len(rows))
        samples = (
            rng.choice(rows, sample_size, replace=False)
            for _ in range(num_trees if sample_size > 1 else 0)
        )
        return IsolationForest(
            [_Tree.grow(sample, feature_weights, rng) for sample in samples],
            sample_size,
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return scores near 1 for anomalies and at most about 0.5 otherwise; 0.5 with no trees."""
        if not self.trees:
            return np.full(len(rows), 0.5)
        mean_path_length = sum(tree.path_lengths(rows) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / _average_path_length(self.tree_rows))
