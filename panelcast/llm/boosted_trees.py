"""Small gradient-boosted classifiers (Friedman, 2001) that are evaluated as SQL expressions."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from panelcast.llm.calibration import sigmoid

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Rows with a feature value <= ``limit`` go to ``low``.

    Leaves are represented by their float values.
    """

    feature: int
    limit: int
    low: "Tree"
    high: "Tree"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    n_positive: np.ndarray,
    n_negative: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit boosted trees with logistic loss to non-negative integer features and label counts."""
    counts = n_positive + n_negative
    margins = np.zeros(len(features))
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals = n_positive - counts * probs
        weights = counts * probs * (1 - probs)
        trees.append(_grow_tree(features, residuals, weights, depth, learning_rate))
        margins += predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the predicted log odds for each row."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def trees_to_sql(trees: Sequence[Tree], features_col: str) -> str:
    """Build a SQL expression that computes the log odds from the array column ``features_col``."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree:.17e}D"
        return f"if({features_col}[{tree.feature}] <= {tree.limit}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return " + ".join(map(to_sql, trees))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    total_residual = residuals.sum()
    total_weight = weights.sum()
    best_gain = total_residual**2 / (total_weight + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature, values in enumerate(features.T if depth and len(features) else []):
        left_residual, left_weight = (
            np.bincount(values, stat).cumsum() for stat in (residuals, weights)
        )
        gains = left_residual**2 / (left_weight + _L2_PENALTY)
        gains += (total_residual - left_residual) ** 2 / (
            total_weight - left_weight + _L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * total_residual / (total_weight + _L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    children = [
        _grow_tree(
            features[mask], residuals[mask], weights[mask], depth - 1, learning_rate
        )
        for mask in (is_left, ~is_left)
    ]
    return Split(*best_split, *children)
