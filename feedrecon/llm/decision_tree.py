"""A binary classification tree, grown greedily by Gini impurity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``. Leaves are boolean labels."""

    feature: int
    threshold: float
    low: Tree
    high: Tree


Tree = Split | bool


def classify(tree: Tree, features: list[float]) -> bool:
    """Predict the label for one row."""
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the lowest-impurity split on one feature."""
    order = np.argsort(values)
    values = values[order]
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    n_pos_low = labels[order].cumsum()[:-1]
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_samples_leaf)
    ] = np.inf
    split_index = impurity.argmin()
    return float(impurity[split_index]), float(
        values[split_index : split_index + 2].mean()
    )


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree to feature rows with boolean labels. A leaf with a tied vote predicts True."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    splits = [
        _find_best_split(values, labels, min_samples_leaf) for values in features.T
    ]
    feature = int(np.argmin([impurity for impurity, _ in splits]))
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)
