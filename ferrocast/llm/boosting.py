"""Gradient-boosted trees and isotonic calibration, fitted on the dense features of a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A complete binary tree: the feature and threshold of each node, level by level, and the leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(features))
        node = np.zeros(len(features), np.intp)
        for feature, threshold in self.levels:
            node = 2 * node + (features[row_indices, feature[node]] > threshold[node])
        return self.leaves[node]


def log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return each row's log-odds by summing the predictions of all trees."""
    return sum((tree.predict(features) for tree in trees), np.zeros(len(features)))


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss and histogram-based split finding."""

    trees: int = 40
    depth: int = 3
    learning_rate: float = 0.25
    bins: int = 32
    ridge: float = 1.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> list[Tree]:
        thresholds = np.array([self._thresholds(column) for column in features.T])
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(thresholds, features.T)
            ]
        )
        trees, margins = [], np.zeros(len(labels))
        for _ in range(self.trees):
            probabilities = 1 / (1 + np.exp(-margins))
            trees.append(
                self._grow(
                    binned,
                    thresholds,
                    labels - probabilities,
                    probabilities * (1 - probabilities),
                )
            )
            margins += trees[-1].predict(features)
        return trees

    def _thresholds(self, column: np.ndarray) -> np.ndarray:
        """Return evenly sampled midpoints between distinct feature values. The last is infinity, meaning no split."""
        values = np.unique(column)
        midpoints = np.r_[(values[:-1] + values[1:]) / 2, np.inf]
        return midpoints[np.linspace(0, len(midpoints) - 1, self.bins).astype(int)]

    def _grow(
        self,
        binned: np.ndarray,
        thresholds: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
    ) -> Tree:
        num_rows, num_features = binned.shape
        levels, node = [], np.zeros(num_rows, np.intp)
        for level in range(self.depth):
            shape = (2**level, num_features, self.bins)
            flat_index = np.ravel_multi_index(
                (node[:, None], np.arange(num_features), binned), shape
            ).ravel()
            residual_sums, hessian_sums = (
                np.bincount(flat_index, np.repeat(values, num_features), np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gain = residual_sums**2 / (hessian_sums + self.ridge)
            gain += (residual_sums[..., -1:] - residual_sums) ** 2 / (
                hessian_sums[..., -1:] - hessian_sums + self.ridge
            )
            feature, split_bin = np.divmod(
                gain.reshape(2**level, -1).argmax(axis=1), self.bins
            )
            levels.append((feature, thresholds[feature, split_bin]))
            node = 2 * node + (
                binned[np.arange(num_rows), feature[node]] > split_bin[node]
            )
        residual_sums, hessian_sums = (
            np.bincount(node, values, 2**self.depth) for values in (residuals, hessians)
        )
        return Tree(
            levels, self.learning_rate * residual_sums / (hessian_sums + self.ridge)
        )


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def apply(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities).clip(0, 1)


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit a weighted isotonic regression by pooling adjacent violators. Empty input maps every score to 0."""
    if not len(scores):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools = []
    for positive, weight in zip(
        np.bincount(inverse, labels * weights), np.bincount(inverse, weights)
    ):
        size = 1
        while pools and pools[-1][0] * weight >= positive * pools[-1][1]:
            positive, weight, size = (
                curr + prev for curr, prev in zip((positive, weight, size), pools.pop())
            )
        pools.append((positive, weight, size))
    positives, totals, sizes = zip(*pools)
    return Calibration(unique_scores, np.repeat(np.divide(positives, totals), sizes))
