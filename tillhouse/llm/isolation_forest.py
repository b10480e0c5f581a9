"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math

import numpy as np


class IsolationForest:
    """An ensemble of isolation trees, each fitted on a sample of up to ``tree_rows`` points.

    The trees are complete binary trees stored as arrays, where node ``i`` has children ``2i`` and
    ``2i + 1``. A node that cannot be split routes every point to its left child.
    """

    def __init__(self, points: np.ndarray, trees: int, tree_rows: int, seed: int = 0):
        self._rows = min(tree_rows, len(points))
        self._height = math.ceil(math.log2(max(self._rows, 2)))
        num_leaves = 1 << self._height
        self._feature = np.zeros((trees, num_leaves), np.int64)
        self._limit = np.full((trees, num_leaves), np.inf)
        self._path_length = np.zeros((trees, 2 * num_leaves))
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            sample_indices = rng.choice(len(points), self._rows, replace=False)
            self._grow(tree, 1, points[sample_indices], rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: near 1 for outliers, 0.5 or less for inliers."""
        values = np.ascontiguousarray(points).ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for feature, threshold, path_length in zip(
            self._feature, self._limit, self._path_length
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(self._height):
                nodes = 2 * nodes + (
                    values[row_offsets + feature[nodes]] > threshold[nodes]
                )
            total_path_length += path_length[nodes]
        return 2 ** (
            -total_path_length
            / len(self._limit)
            / _average_path_length(max(self._rows, 2))
        )

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        varying_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._height or not len(varying_features):
            leaf = node << (self._height - depth)
            self._path_length[tree, leaf] = depth + _average_path_length(len(points))
            return
        feature = self._feature[tree, node] = varying_features[
            rng.integers(len(varying_features))
        ]
        values = points[:, feature]
        threshold = self._limit[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, points[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, points[values > threshold], rng)


def _average_path_length(num_points: int) -> float:
    """Return the expected number of additional splits to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return float(num_points == 2)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )
