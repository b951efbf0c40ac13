"""Isolation forest for points in the unit cube. Points isolated by fewer random splits are more anomalous.

Split thresholds are drawn from a node's full bounds, not just the range of its training points. Otherwise a feature
that is constant in training, such as the symbol ratio in clean prose, would never be split and could not isolate
outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as arrays, one row per tree. The root is 1; node n has children 2n and 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    """Per leaf, the depth at which splitting stopped plus the expected depth to isolate any remaining points."""
    usual_length: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        num_trees: int = 200,
        points_per_tree: int = 256,
        max_depth: int = 8,
        seed: int = 0,
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        num_leaves = 1 << max_depth
        num_features = points.shape[1]
        features = rng.integers(num_features, size=(num_trees, num_leaves))
        thresholds = np.zeros((num_trees, num_leaves))
        path_lengths = np.zeros((num_trees, num_leaves))

        def split(
            tree: int,
            node: int,
            depth: int,
            samples: np.ndarray,
            low: np.ndarray,
            high: np.ndarray,
        ) -> None:
            if depth == max_depth or len(samples) <= 1:
                start = (node << max_depth - depth) - num_leaves
                end = (node + 1 << max_depth - depth) - num_leaves
                path_lengths[tree, start:end] = depth + _average_path_length(
                    len(samples)
                )
                return
            feature = features[tree, node]
            threshold = thresholds[tree, node] = rng.uniform(
                low[feature], high[feature]
            )
            is_above = samples[:, feature] > threshold
            feature_mask = np.arange(num_features) == feature
            split(
                tree,
                2 * node,
                depth + 1,
                samples[~is_above],
                low,
                np.where(feature_mask, threshold, high),
            )
            split(
                tree,
                2 * node + 1,
                depth + 1,
                samples[is_above],
                np.where(feature_mask, threshold, low),
                high,
            )

        for tree in range(num_trees):
            samples = points[rng.permutation(len(points))[:points_per_tree]]
            split(tree, 1, 0, samples, np.zeros(num_features), np.ones(num_features))
        lengths = cls(features, thresholds, path_lengths, 1).mean_path_lengths(points)
        return cls(features, thresholds, path_lengths, float(np.median(lengths)))

    def mean_path_lengths(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        total = np.zeros(len(points))
        num_leaves = self.cuts.shape[1]
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths, strict=True
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total += path_lengths[nodes - num_leaves]
        return total / len(self.cuts)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: 0.5 at the median training path length, and 1 at a path length of zero."""
        return 2 ** (-self.mean_path_lengths(points) / self.usual_length)


def _average_path_length(count: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``count`` points."""
    return 2 * sum(1 / i for i in range(2, count + 1))
