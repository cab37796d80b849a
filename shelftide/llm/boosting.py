"""Gradient-boosted decision trees for binary classification, small enough for inference inside any task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelftide.llm.training import sigmoid

SPLIT_QUANTILES = np.linspace(0, 1, 32)
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree, stored as split features and thresholds per level, plus leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(samples), np.int64)
        for level in self.levels:
            nodes = _route_to_children(samples, nodes, *level)
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Tree]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(
            sum((tree.predict(samples) for tree in self.trees), np.zeros(len(samples)))
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 40,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using each feature's quantiles as split candidates."""
    if not len(samples):
        return BoostedTrees([])
    bin_edges = np.quantile(samples, SPLIT_QUANTILES, axis=0, method="lower").T
    bins = np.transpose(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    flat_bins = bins + np.arange(len(bin_edges)) * bin_edges.shape[1]
    margins, trees = np.zeros(len(samples)), []
    for _ in range(num_rounds):
        predicted = sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        nodes, levels = np.zeros(len(samples), np.int64), []
        for level in range(depth):
            hist_indices, shape = (
                nodes[:, None] * bin_edges.size + flat_bins
            ).ravel(), (2**level, *bin_edges.shape)
            residual_sum, hessian_sum = (
                np.bincount(
                    hist_indices, np.repeat(values, len(bin_edges)), np.prod(shape)
                )
                .reshape(shape)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gain = _gain(residual_sum, hessian_sum) + _gain(
                residual_sum[..., -1:] - residual_sum,
                hessian_sum[..., -1:] - hessian_sum,
            )
            split_features, split_bins = np.divmod(
                gain.reshape(2**level, -1).argmax(axis=1), bin_edges.shape[1]
            )
            levels.append((split_features, bin_edges[split_features, split_bins]))
            nodes = _route_to_children(samples, nodes, *levels[-1])
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        trees.append(
            Tree(
                levels, learning_rate * residual_sum / (hessian_sum + L2_REGULARIZATION)
            )
        )
        margins += trees[-1].leaves[nodes]
    return BoostedTrees(trees)


def _gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + L2_REGULARIZATION)


def _route_to_children(
    samples: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        samples[np.arange(len(samples)), split_features[nodes]] > thresholds[nodes]
    )
