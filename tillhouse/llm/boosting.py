"""Gradient-boosted trees for binary classification, small enough to ship to every task.

The trees are oblivious: all nodes at a given depth share one split. Finding a sample's leaf takes
only a few vectorised comparisons, which makes it cheap to score every node of every page in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble storing each tree's per-level features and thresholds, and per-leaf log-odds."""

    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict each sample's log-odds. `columns` has shape (n_features, n_samples)."""
        scores = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.bounds, self.leaves
        ):
            scores += leaf_values.take(_get_leaf_indices(columns, features, thresholds))
        return scores


def fit_boosted_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
    l2_reg: float = 2.0,
    rows_per_tree: int = 3000,
    seed: int = 0,
) -> BoostedTrees:
    """Minimise the logistic loss by Newton boosting, with L2 regularisation of the leaf values.

    Each tree chooses its splits from half of the features and about `rows_per_tree` rows, sampled
    in proportion to gradient magnitude. Its leaf values are then fitted on all rows.
    """
    rng = np.random.default_rng(seed)
    bin_edges = np.array(list(map(_compute_bin_edges, columns)))
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, columns)], np.uint8
    )
    scores, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-scores))
        residuals, hessians = labels - probs, probs * (1 - probs)
        sample_probs = np.minimum(
            abs(residuals) * rows_per_tree / abs(residuals).sum(), 1
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        feature_subset = rng.permutation(len(columns))[: len(columns) // 2 + 1]
        weighted_stats = (
            residuals[rows] / sample_probs[rows],
            hessians[rows] / sample_probs[rows],
        )
        subset_idx, bin_idx = _find_best_splits(
            bins[np.ix_(feature_subset, rows)], *weighted_stats, depth, l2_reg
        )

        features = feature_subset[subset_idx]
        thresholds = bin_edges[feature_subset[subset_idx], bin_idx]
        leaf_idx = _get_leaf_indices(columns, features, thresholds)
        resid_sum, hess_sum = (
            np.bincount(leaf_idx, stat, 2**depth) for stat in (residuals, hessians)
        )
        leaf_values = learning_rate * resid_sum / (hess_sum + l2_reg)
        scores += leaf_values.take(leaf_idx)
        fitted_trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _get_leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_idx = np.zeros(columns.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_idx += leaf_idx + (columns[feature] > threshold)
    return leaf_idx


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return edges midway between values, at quantiles of both all values and distinct values."""
    sorted_values = np.sort(values)
    distinct = np.unique(sorted_values)
    quantiles = [
        arr[np.linspace(0, len(arr) - 1, BINS // 2).astype(int)]
        for arr in (sorted_values, distinct)
    ]
    lower = np.sort(np.concatenate(quantiles))[:-1]
    return (
        lower + distinct.take(np.searchsorted(distinct, lower) + 1, mode="clip")
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2_reg: float,
) -> np.ndarray:
    """Greedily select each level's feature and bin to maximise the split gain over all nodes."""
    n_features = len(bins)
    feature_bins = bins + BINS * np.arange(n_features)[:, None]
    leaf_idx = np.zeros(len(residuals), np.int64)
    splits = []
    for level in range(depth):
        hist_idx, shape = (feature_bins + leaf_idx * n_features * BINS).ravel(), (
            2**level,
            n_features,
            BINS,
        )
        resid_sum, hess_sum = (
            np.bincount(hist_idx, np.tile(stat, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for stat in (residuals, hessians)
        )
        gain = resid_sum**2 / (hess_sum + l2_reg)
        gain += (resid_sum[..., -1:] - resid_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + l2_reg
        )
        feature, bin_idx = divmod(gain.sum(axis=0)[:, :-1].argmax(), BINS - 1)
        splits.append((feature, bin_idx))
        leaf_idx += leaf_idx + (bins[feature] > bin_idx)
    return np.transpose(splits)
