"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 128
    min_leaf_rows: int = 5
    l2: float = 1.0


class BoostedTrees(NamedTuple):
    """A tree ensemble with all nodes stored in parallel arrays.

    At each node, a row moves to the child ``left``, or to ``left + 1`` if its ``feature`` exceeds
    the ``threshold``. Leaves point to themselves, so traversal is vectorized over all rows and
    trees in exactly ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        rows = np.arange(len(features))[:, None]
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> BoostedTrees:
    """Fit histogram-based trees to the logistic loss using Newton boosting.

    The probability is non-decreasing in features with constraint 1 and non-increasing in those
    with -1; 0 is unconstrained. With no training rows, every probability is 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(constraints), config)
    scores, roots = np.full(len(labels), prior), []
    for _ in range(config.trees):
        roots.append(len(builder.nodes))
        predictions = _sigmoid(scores)
        scores += builder.grow(labels - predictions, predictions * (1 - predictions))
    columns = (np.array(column) for column in zip(*builder.nodes))
    return BoostedTrees(*columns, np.array(roots), config.depth, prior)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


class _TreeBuilder:
    """Appends trees to ``nodes``, a list of (feature, threshold, left, value) tuples."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, config: BoostingConfig
    ):
        self.nodes: list[tuple | None] = []
        self._features = features
        self._directions = constraints[:, None]
        self._boosting = config
        self._bins = np.empty(features.shape, np.int64)
        for index, column in enumerate(features.T):
            values, ranks = np.unique(column, return_inverse=True)
            self._bins[:, index] = ranks * config.bins // max(len(values), 1)
        self._cells = self._bins + config.bins * np.arange(features.shape[1])

    def grow(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add one tree and return its contribution to each row's score.

        A split on a constrained feature bounds both subtrees at the midpoint of the child values,
        so that later splits cannot violate monotonicity.
        """
        config = self._boosting
        updates = np.zeros(len(residuals))
        stack = [(len(self.nodes), np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        self.nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < config.depth and self._best_split(
                rows, residuals, hessians, bounds
            )
            if not split:
                value = self._values(
                    residuals[rows].sum(), hessians[rows].sum(), bounds
                )
                updates[rows] = leaf_value = config.learning_rate * value
                self.nodes[node] = 0, np.inf, node, leaf_value
                continue
            feature, split_bin, midpoint = split
            left_mask = self._bins[rows, feature] <= split_bin
            values = self._features[rows, feature]
            left = len(self.nodes)
            threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
            self.nodes[node] = feature, threshold, left, 0.0
            self.nodes += [None, None]
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            constraint = self._directions[feature, 0]
            child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
                constraint
            ]
            stack.append((left, rows[left_mask], depth + 1, child_bounds[0]))
            stack.append((left + 1, rows[~left_mask], depth + 1, child_bounds[1]))
        return updates

    def _values(self, residuals, hessians, bounds: tuple[float, float]):
        return np.clip(residuals / (hessians + self._boosting.l2), *bounds)

    def _gains(self, residuals, hessians, bounds: tuple[float, float]):
        values = self._values(residuals, hessians, bounds)
        return values * (2 * residuals - (hessians + self._boosting.l2) * values)

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        n_features = len(self._directions)
        n_bins = self._boosting.bins
        flat_bins = self._cells[rows].ravel()
        weights = (
            residuals[rows].repeat(n_features),
            hessians[rows].repeat(n_features),
            None,
        )
        histograms = [
            np.bincount(flat_bins, weight, n_features * n_bins) for weight in weights
        ]
        left = np.reshape(histograms, (3, n_features, n_bins)).cumsum(
            axis=2, dtype=float
        )
        total = left[:, :, -1:]
        right = total - left
        gains = sum(self._gains(*side[:2], bounds) for side in (left, right))
        gains -= self._gains(*total[:2], bounds)
        left_values, right_values = (
            self._values(*side[:2], bounds) for side in (left, right)
        )
        gains[self._directions * (right_values - left_values) < 0] = 0
        gains[np.minimum(left[2], right[2]) < self._boosting.min_leaf_rows] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_values[best] + right_values[best]) / 2)
            if gains[best] > 1e-6
            else None
        )
