"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tastegrid.functions.batches import register_pickle_by_value


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. Each tree samples a `feature_share` of the features, seeded by `seed`."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    n_bins: int = 128
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row. The children of node `i` are `2i + 1` and `2i + 2`.

    An example goes right if its `feature` exceeds the `threshold`, which is infinite for nodes that
    do not split. Its log odds are `base` plus the sum of the `leaves` it reaches.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorized over rows and trees."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        row = np.arange(len(examples))[:, None]
        node = np.zeros((len(examples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            go_right = (
                examples[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
            node = 2 * node + 1 + go_right
        return _sigmoid(
            self.base + self.leaves[tree, node - n_internal_nodes].sum(axis=1)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between distinct values, padded with infinity."""
    distinct = np.unique(values)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= n_bins:
        # Also split at the widest gaps, since quantiles alone would miss gaps between clusters.
        quantile_idx = np.linspace(0, len(edges) - 1, n_bins * 3 // 4, dtype=int)
        widest_gap_idx = np.argsort(-np.diff(distinct), kind="stable")[
            : n_bins - 1 - len(quantile_idx)
        ]
        edges = edges[np.union1d(quantile_idx, widest_gap_idx)]
    return np.concatenate([edges, np.full(n_bins - len(edges), np.inf)])


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grad_hess: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split: the feature (a row of `bins`) and the last bin that goes left.

    `grad_hess` holds the loss gradients and hessians, which are summed into one histogram per node.
    """
    n_bins = config.n_bins
    flat_indices = node * n_bins + bins
    histograms = np.array(
        [
            [np.bincount(idx, w, n_nodes * n_bins) for idx in flat_indices]
            for w in grad_hess
        ]
    )
    left = histograms.reshape(2, len(bins), n_nodes, n_bins).cumsum(axis=3)
    total = left[..., -1:]

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    gain = (
        (score_leaf(left) + score_leaf(total - left) - score_leaf(total))
        .swapaxes(0, 1)
        .reshape(n_nodes, -1)
    )
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return split_feature, np.where(gain.max(axis=1) > 1e-9, split_bin, n_bins - 1)


def fit_trees(
    examples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit trees by Newton boosting on the logistic loss. With no examples, predictions are 0.5."""
    edges = np.array(
        [_compute_bin_edges(column, config.n_bins) for column in examples.T]
    )
    bins = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, examples.T)
        ]
    )
    base_score = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    log_odds = np.full(len(labels), base_score)
    rows = np.arange(len(labels))
    rng = np.random.default_rng(config.seed)
    trees = []
    for _ in range(config.n_trees):
        probs = _sigmoid(log_odds)
        grad_hess = np.array([probs - labels, probs * (1 - probs)])
        sampled_features = rng.permutation(len(bins))[
            : math.ceil(config.feature_share * len(bins))
        ]
        node, features, thresholds = np.zeros(len(labels), np.intp), [], []
        for level in range(config.depth):
            split_feature, split_bin = _find_best_splits(
                bins[sampled_features], node, 2**level, grad_hess, config
            )
            features.append(sampled_features[split_feature])
            thresholds.append(edges[sampled_features[split_feature], split_bin])
            node = 2 * node + (
                bins[sampled_features[split_feature][node], rows] > split_bin[node]
            )
        gradient, hessian = (np.bincount(node, w, 2**config.depth) for w in grad_hess)
        leaves = -config.learning_rate * gradient / (hessian + config.l2)
        log_odds += leaves[node]
        trees.append((np.concatenate(features), np.concatenate(thresholds), leaves))
    return TreeEnsemble(base_score, *map(np.array, zip(*trees)))


register_pickle_by_value(__name__)
