"""Histogram gradient-boosted trees for binary classification, with logistic loss and Newton steps."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    bins: int = 255
    min_leaf_rows: int = 5
    l2: float = 1.0


@dataclass(frozen=True)
class FlatForest:
    """A tree ensemble stored in three flat arrays.

    Each tree is complete and stored in level order, so node ``i`` has children ``2i + 1`` and ``2i + 2``. A
    node that does not split has an infinite threshold and sends all rows to its left child.
    """

    base: float
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorised over rows and trees, one level per step."""
        n_internal = (1 << self.depth) - 1
        trees = np.arange(len(self.leaves) >> self.depth)
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(self.depth):
            indices = trees * n_internal + nodes
            nodes = (
                2 * nodes
                + 1
                + (
                    np.take_along_axis(rows, self.features[indices], axis=1)
                    > self.thresholds[indices]
                )
            )
        return _sigmoid(
            self.base
            + self.leaves[(trees << self.depth) + nodes - n_internal].sum(axis=1)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, padded with infinity. If too many, select by quantile."""
    distinct = np.unique(values)
    edges = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(edges) > bins:
        quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
        edges = np.unique(edges[np.searchsorted(distinct, quantiles)])
    return np.pad(edges, (0, bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a tree level."""
    left = np.empty((3, n_nodes, len(binned), params.bins))
    for feature, column in enumerate(binned):
        indices = nodes * params.bins + column
        for sums, weights in zip(left, (residuals, hessians, None), strict=True):
            sums[:, feature] = (
                np.bincount(indices, weights, n_nodes * params.bins)
                .reshape(n_nodes, -1)
                .cumsum(axis=1)
            )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, bins, params.bins - 1)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> FlatForest:
    """Fit boosted trees to a feature matrix and 0/1 labels. With no training rows, the model always predicts 0.5."""
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(labels) == 0:
        return FlatForest(
            base_margin, 0, np.empty(0, np.int64), np.empty(0), np.empty(0)
        )
    edges = np.stack([_bin_edges(column, params.bins) for column in rows.T])
    binned = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, rows.T, strict=True)
        ]
    )
    margins = np.full(len(labels), base_margin)
    features = []
    thresholds = []
    leaves = []
    for _ in range(params.trees):
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.int64)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, 1 << level, residuals, hessians, params
            )
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(labels))] > split_bin[nodes]
            )
            features.append(feature)
            thresholds.append(edges[feature, split_bin])
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 1 << params.depth)
            for values in (residuals, hessians)
        )
        leaves.append(params.learning_rate * residual_sum / (hessian_sum + params.l2))
        margins += leaves[-1][nodes]
    return FlatForest(
        base_margin, params.depth, *map(np.concatenate, (features, thresholds, leaves))
    )
