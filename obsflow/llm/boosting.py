"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

import math
from typing import NamedTuple

import numpy as np

_BINS = 64
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Forest(NamedTuple):
    """Complete binary trees of equal depth, one per row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its feature exceeds the threshold, which is infinite for unsplit nodes.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees together level by level."""
        n_trees, n_internal_nodes = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(
            self.prior + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    quantiles = np.quantile(values, np.arange(1, _BINS + 1) / _BINS, method="lower")
    return midpoints[np.searchsorted(distinct, quantiles)]


def _best_splits(
    bins, node, n_nodes: int, gradients, hessians
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left for each node in a level."""
    n_features = bins.shape[1]
    flat_bins = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins, np.repeat(weights, n_features), n_nodes * n_features * _BINS
        )
        return histogram.reshape(n_nodes, n_features, _BINS).cumsum(axis=2)

    def score_node(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    left_grad = cumulative_histogram(gradients)
    left_hess = cumulative_histogram(hessians)
    totals = left_grad[..., -1:], left_hess[..., -1:]
    gains = score_node(left_grad, left_hess) + score_node(
        totals[0] - left_grad, totals[1] - left_hess
    )
    gains = (gains - score_node(*totals)).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, _BINS - 1)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    feature_share: float = 1.0,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss. With no samples, the model predicts 0.5.

    Each tree uses a ``feature_share`` fraction of the features, sampled with a fixed seed. This
    keeps the model from relying solely on one feature that happens to separate the training data.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (trees, 2**depth - 1)
    leaf_shape = (trees, 2**depth)
    forest = Forest(
        prior,
        np.zeros(split_shape, int),
        np.full(split_shape, np.inf),
        np.zeros(leaf_shape),
    )
    if not len(labels):
        return forest
    edges = np.array([_bin_edges(values) for values in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(labels), prior)
    rng = np.random.default_rng(0)
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        predicted = _sigmoid(margins)
        gradients = predicted - labels
        hessians = predicted * (1 - predicted)
        feature_subset = np.sort(
            rng.permutation(len(edges))[: math.ceil(feature_share * len(edges))]
        )
        node = np.zeros(len(labels), np.int64)
        for n_nodes in (2**level for level in range(depth)):
            best, split_bin = _best_splits(
                bins[:, feature_subset], node, n_nodes, gradients, hessians
            )
            feature, level = feature_subset[best], slice(n_nodes - 1, 2 * n_nodes - 1)
            features[level], thresholds[level] = feature, edges[feature, split_bin]
            node = 2 * node + (
                bins[np.arange(len(node)), feature[node]] > split_bin[node]
            )
        leaf_hessians = np.bincount(node, hessians, len(leaves)) + _L2_PENALTY
        leaves[:] = (
            -_LEARNING_RATE * np.bincount(node, gradients, len(leaves)) / leaf_hessians
        )
        margins += leaves[node]
    return forest
