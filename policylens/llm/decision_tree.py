"""A binary decision tree classifier for small datasets, trained using Gini impurity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def fit_tree(
    samples: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_size: int
) -> Tree:
    """Fit a tree up to `max_depth` splits deep, with at least `min_leaf_size` samples per leaf."""
    can_split = max_depth > 0 and labels.any() and not labels.all()
    columns = samples.T if can_split else ()
    candidates = [
        (*_find_best_split(values, labels, min_leaf_size), i)
        for i, values in enumerate(columns)
    ]
    impurity, threshold, feature = min(candidates, default=(np.inf, 0, 0))
    if impurity == np.inf:
        return bool(2 * labels.sum() > len(labels))
    is_left = samples[:, feature] <= threshold
    left, right = (
        fit_tree(samples[mask], labels[mask], max_depth - 1, min_leaf_size)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(feature, threshold, left, right)


def predict(tree: Tree, sample: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.at_most if sample[tree.feature] <= tree.threshold else tree.above
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[float, float]:
    """Return `(impurity, threshold)` for the lowest-impurity split on a single feature."""
    order = np.argsort(values, kind="stable")
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    n_true_left = np.cumsum(labels[order])[:-1]
    n_true_right = labels.sum() - n_true_left
    impurity = n_true_left * (1 - n_true_left / n_left) + n_true_right * (
        1 - n_true_right / n_right
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_left, n_right) < min_leaf_size)
    ] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2
