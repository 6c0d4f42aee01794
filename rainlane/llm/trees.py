"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rainlane.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularization."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    ridge: float = 1.0
    min_gain: float = 1e-3
    n_bins: int = 64


class Forest(NamedTuple):
    """A tree ensemble stored as flat node arrays, with children at ``left`` and ``left + 1``.

    A leaf has an infinite threshold and is its own left child, so rows that reach it stay there.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of each row, traversing all trees together one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.bias + self.value[nodes].sum(axis=1)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    rules: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit an ensemble by Newton boosting on the logistic loss, with histogram-based splits.

    ``monotonic_constraints`` has one entry per feature: 1 if the score must be non-decreasing in
    that feature, -1 if it must be non-increasing, and 0 if it is unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(monotonic_constraints), rules)
    log_odds, roots = np.full(len(labels), bias), []
    for _ in range(rules.n_trees):
        probs = sigmoid(log_odds)
        roots.append(len(builder.nodes))
        log_odds += builder.grow_tree(probs - labels, probs * (1 - probs))
    return Forest(
        bias,
        rules.depth,
        np.array(roots),
        *map(np.array, zip(*builder.nodes, strict=True)),
    )


class _TreeBuilder:
    """Builds trees and appends them to ``nodes`` as ``(feature, threshold, left, value)``."""

    def __init__(
        self, features: np.ndarray, directions: np.ndarray, rules: BoostingConfig
    ):
        self.rules = rules
        self.directions = directions
        self.nodes = []
        self.cuts = [
            _compute_bin_thresholds(values, rules.n_bins) for values in features.T
        ]
        self.bins = np.array(list(map(np.searchsorted, self.cuts, features.T)))

    def grow_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add a tree and return its contribution to each row's log odds.

        A split on a constrained feature bounds its children at the midpoint of their values.
        Descendants inherit these bounds, so monotonicity holds for every pair of leaves.
        """
        rules = self.rules
        updates = np.zeros(len(gradients))
        self.nodes.append(None)
        stack = [(len(self.nodes) - 1, np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            gradient = gradients[rows]
            hessian = hessians[rows]
            value, loss = self._best_value(gradient.sum(), hessian.sum(), bounds)
            split = depth < rules.depth and self._best_split(
                rows, gradient, hessian, bounds
            )
            if not split or loss - split[0] < rules.min_gain:
                updates[rows] = rules.learning_rate * value
                self.nodes[node] = (0, np.inf, node, rules.learning_rate * value)
                continue

            _, feature, split_bin, midpoint = split
            intervals = [(bounds[0], midpoint), (midpoint, bounds[1])]
            direction = self.directions[feature]
            child_bounds = intervals[::direction] if direction else [bounds] * 2
            left = len(self.nodes)
            goes_left = self.bins[feature, rows] <= split_bin
            self.nodes[node] = (feature, self.cuts[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            stack.append((left, rows[goes_left], depth + 1, child_bounds[0]))
            stack.append((left + 1, rows[~goes_left], depth + 1, child_bounds[1]))
        return updates

    def _best_value(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> tuple:
        """Return the optimal leaf value within ``bounds`` and the resulting change in loss."""
        hessian = hessian + self.rules.ridge
        value = np.clip(-gradient / hessian, *bounds)
        return value, gradient * value + hessian * value**2 / 2

    def _best_split(
        self, rows: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> tuple[float, int, int, float]:
        """Return the best split as ``(change in loss, feature, bin, midpoint of child values)``."""
        bins = self.bins[:, rows]
        left_sums = np.cumsum(
            [
                [np.bincount(values, weights, self.rules.n_bins) for values in bins]
                for weights in (gradient, hessian, None)
            ],
            axis=2,
        )
        right_sums = left_sums[:, :, -1:] - left_sums
        left_value, left_loss = self._best_value(left_sums[0], left_sums[1], bounds)
        right_value, right_loss = self._best_value(right_sums[0], right_sums[1], bounds)
        is_valid = np.minimum(left_sums[2], right_sums[2]) >= max(
            self.rules.min_leaf_rows, 1
        )
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        losses = np.where(is_valid, left_loss + right_loss, np.inf)
        best = np.unravel_index(losses.argmin(), losses.shape)
        return losses[best], *best, (left_value[best] + right_value[best]) / 2


def _compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than ``n_bins`` thresholds, placed at quantiles and in the widest gaps.

    Each threshold is the midpoint of two adjacent distinct values.
    """
    distinct, counts = np.unique(values, return_counts=True)
    gaps = np.diff(distinct)
    n_widest = n_bins // 8
    ranks = np.linspace(0, len(values), n_bins - n_widest, endpoint=False)[1:]
    indices = np.union1d(
        np.searchsorted(np.cumsum(counts), ranks), np.argsort(-gaps)[:n_widest]
    )
    indices = indices[indices < len(gaps)]
    return distinct[indices] + gaps[indices] / 2
