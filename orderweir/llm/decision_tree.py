"""A binary decision tree classifier, fitted on a small dataset and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node that routes rows to `low` if `feature` is at most `limit`, else to `high`.

    Leaves are represented by their boolean class label.
    """

    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree by minimising Gini impurity, subject to `max_depth` and `min_samples_leaf`."""
    n_samples, best_split = len(labels), None
    if max_depth and 0 < labels.sum() < n_samples:
        for feature_index, column in enumerate(features.T):
            order = np.argsort(column)
            values = column[order]
            n_left = np.arange(1, n_samples)
            left_positives = np.cumsum(labels[order])[:-1]
            impurity = _gini(left_positives, n_left) + _gini(
                labels.sum() - left_positives, n_samples - n_left
            )
            is_valid = (values[1:] > values[:-1]) & (
                np.minimum(n_left, n_samples - n_left) >= min_samples_leaf
            )
            split_index = np.argmin(np.where(is_valid, impurity, np.inf))
            if is_valid[split_index] and (
                best_split is None or impurity[split_index] < best_split[0]
            ):
                best_split = (
                    impurity[split_index],
                    feature_index,
                    float(values[split_index : split_index + 2].mean()),
                )
    if best_split is None:
        return bool(2 * labels.sum() > n_samples)

    _, feature_index, threshold = best_split
    is_left = features[:, feature_index] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(feature_index, threshold, left, right)


def tree_to_sql(tree: Tree, feature_exprs: Sequence[str]) -> str:
    """Compile the tree to a SQL expression, given a SQL expression for each feature."""
    if isinstance(tree, bool):
        return str(tree)
    left = tree_to_sql(tree.low, feature_exprs)
    right = tree_to_sql(tree.high, feature_exprs)
    return f"if({feature_exprs[tree.feature]} <= {tree.limit}D, {left}, {right})"


def _gini(n_positive: np.ndarray, n_samples: np.ndarray) -> np.ndarray:
    return n_positive * (n_samples - n_positive) / n_samples
