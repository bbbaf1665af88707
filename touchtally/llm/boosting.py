"""Gradient-boosted trees trained on a bounded sample, small enough to run inference during a text scan.

A Spark ML model would need one row per candidate, and a shuffle to join the predictions back to their text.
"""

from dataclasses import dataclass

import numpy as np

# Feature values are integer bin indices below this bound.
NUM_BINS = 64
_L2_REGULARIZATION = 2.0


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, with nodes numbered from 1. Values above a node's threshold go right."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of the feature matrix."""
        trees = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(trees)), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                np.take_along_axis(samples, self.features[trees, nodes], 1)
                > self.limits[trees, nodes]
            )
        return self.leaves[trees, nodes - num_leaves].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees by minimising the logistic loss with Newton steps and level-wise histogram splits."""
    num_samples, num_features = samples.shape
    shape = num_trees, 1 << depth
    model = BoostedTrees(
        np.zeros(shape, np.intp), np.zeros(shape, np.intp), np.zeros(shape)
    )
    margins = np.zeros(num_samples)
    feature_bins = samples + np.arange(num_features) * NUM_BINS
    for tree in range(num_trees):
        probs = logistic(margins)
        residual, hessian, nodes = (
            labels - probs,
            probs * (1 - probs),
            np.zeros(num_samples, np.intp),
        )
        for num_nodes in (1 << level for level in range(depth)):
            bins = (feature_bins + nodes[:, None] * (num_features * NUM_BINS)).ravel()
            left_residual, left_hessian = (
                np.bincount(
                    bins,
                    np.repeat(values, num_features),
                    num_nodes * num_features * NUM_BINS,
                )
                .reshape(num_nodes, num_features, NUM_BINS)
                .cumsum(axis=2)
                for values in (residual, hessian)
            )
            right_residual = left_residual[..., -1:] - left_residual
            right_hessian = left_hessian[..., -1:] - left_hessian
            gain = left_residual**2 / (
                left_hessian + _L2_REGULARIZATION
            ) + right_residual**2 / (right_hessian + _L2_REGULARIZATION)
            feature, threshold = np.divmod(
                gain.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS
            )
            (
                model.features[tree, num_nodes : 2 * num_nodes],
                model.limits[tree, num_nodes : 2 * num_nodes],
            ) = (feature, threshold)
            nodes = 2 * nodes + (
                samples[np.arange(num_samples), feature[nodes]] > threshold[nodes]
            )
        newton_steps = np.bincount(nodes, residual, 1 << depth) / (
            np.bincount(nodes, hessian, 1 << depth) + _L2_REGULARIZATION
        )
        model.leaves[tree] = learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds, lightly regularised towards 1 and 0."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = logistic(design @ coefficients)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (labels - probs) - (coefficients - prior)
        )
    return float(coefficients[0]), float(coefficients[1])
