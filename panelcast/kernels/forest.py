"""Tree ensemble inference from node tables: batch prediction and recursive forecasting."""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import numpy as np

from panelcast.spec import FeatureSpec

# Sentinel feature index that marks a leaf node.
LEAF = -1

Predictor = Callable[[np.ndarray], np.ndarray]


class Forest(NamedTuple):
    """A tree ensemble stored as flat arrays, to vectorize traversal over all rows and trees.

    ``onward`` holds each node's right and left child indices. A leaf points to itself.
    """

    input_no: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    onward: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def from_nodes(
        cls,
        tree_no: np.ndarray,
        node_no: np.ndarray,
        input_no: np.ndarray,
        threshold: np.ndarray,
        leaf_value: np.ndarray,
    ) -> Self:
        """Build a forest from a node table in which every root is node 1.

        Node n routes a row to node 2n if its feature value is at most the threshold. Otherwise, or
        if either is missing, the row goes to node 2n + 1. A missing node or leaf value
        contributes 0.
        """
        node_keys = (tree_no.astype(np.int64) << 32) + node_no
        order = np.argsort(node_keys)
        # A sentinel leaf appended at the end represents all missing nodes.
        sentinel = len(node_keys)
        child_keys = (node_keys + node_no)[:, None] + [1, 0]
        candidates = order[
            np.searchsorted(node_keys[order], child_keys).clip(max=sentinel - 1)
        ]
        children = np.where(node_keys[candidates] == child_keys, candidates, sentinel)
        is_leaf = input_no == LEAF
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        return cls(
            input_no=np.append(np.where(is_leaf, 0, input_no), 0),
            threshold=np.append(threshold, np.nan),
            value=np.append(
                np.where(is_leaf & ~np.isnan(leaf_value), leaf_value, 0), 0.0
            ),
            onward=np.append(children, [sentinel, sentinel]),
            roots=order[node_no[order] == 1],
            depth=int(node_no.max(initial=1)).bit_length() - 1,
        )

    @classmethod
    def empty(cls) -> Self:
        """Return a forest with no trees, the model for empty input."""
        return cls.from_nodes(*np.empty((5, 0), int))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of a matrix with one column per feature."""
        row_indices = np.arange(len(features)).repeat(len(self.roots))
        return self.walk(features, row_indices, np.tile(self.roots, len(features)))

    def walk(
        self, features: np.ndarray, row_indices: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Traverse from ``nodes[i]`` for row ``row_indices[i]`` and sum the leaf values per row."""
        flat_features = features.ravel()
        row_offsets = row_indices * features.shape[1]
        for _ in range(self.depth):
            goes_left = (
                flat_features[row_offsets + self.input_no[nodes]]
                <= self.threshold[nodes]
            )
            nodes = self.onward[2 * nodes + goes_left]
        return np.bincount(row_indices, self.value[nodes], len(features)).astype(float)


def make_rowwise_predictor(forests: Sequence[Forest]) -> Predictor:
    """Build a predictor that scores row ``i`` with ``forests[i]``."""
    input_no, threshold, value, children, roots, depth = zip(*forests, strict=True)
    offsets = np.cumsum([0, *map(len, value[:-1])])
    shifted_indices = [list(map(np.add, nodes, offsets)) for nodes in (children, roots)]
    merged = Forest(
        *map(np.concatenate, [input_no, threshold, value, *shifted_indices]), max(depth)
    )
    row_indices = np.arange(len(forests)).repeat(list(map(len, roots)))
    return lambda features: merged.walk(features, row_indices, merged.roots)


def forecast_recursively(
    predict: Predictor, spec: FeatureSpec, history: Sequence, exog: Sequence
) -> list[np.ndarray]:
    """Forecast a batch of series step by step, from recent target ``history`` and prior forecasts.

    ``exog`` holds the features that do not depend on the target, per series and period.
    """
    lookback = spec.memory
    horizon = max(map(len, exog))
    padded_exog = np.zeros(
        (horizon, len(exog), len(spec.inputs) - len(spec.target_inputs))
    )
    for i, series_exog in enumerate(exog):
        padded_exog[: len(series_exog), i] = series_exog
    paths = np.hstack([history, np.zeros((len(exog), horizon))])
    lags = np.array(spec.lags, int)
    window_sizes = np.array(spec.windows, int)
    for step in range(horizon):
        lagged = paths[:, step : step + lookback][:, ::-1]
        deltas = lagged - lagged[:, :1]
        sums, sum_squares = (
            terms.cumsum(axis=1)[:, window_sizes - 1] for terms in (deltas, deltas**2)
        )
        rolling_means = lagged[:, :1] + sums / window_sizes
        rolling_stds = np.sqrt(
            (sum_squares - sums**2 / window_sizes) / (window_sizes - 1)
        )
        features = np.hstack(
            [lagged[:, lags - 1], rolling_means, rolling_stds, padded_exog[step]]
        )
        paths[:, step + lookback] = predict(features)
    return [
        path[: len(series_exog)]
        for path, series_exog in zip(paths[:, lookback:], exog, strict=True)
    ]
