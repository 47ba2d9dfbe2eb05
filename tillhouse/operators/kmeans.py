"""Deterministic k-means for scores from 0 to 100, independent of input partitioning.

MLlib samples initial centroids per partition, so its clusters depend on the file layout. Here they
are initialized from a coarse grid of the points, and Lloyd's iterations use exact decimal sums.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With three features, this width gives at most 41 ** 3 grid cells.
_CELL_WIDTH = 2.5
_NUM_INITS = 8
_GRID_ITERATIONS = 50
_MAX_ITERATIONS = 200


def fit_centroids(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.05
) -> np.ndarray:
    """Fit centroids for ``k`` non-empty clusters, or one per distinct point if there are fewer.

    Each centroid is within ``tolerance`` of the mean of its assigned points.
    """
    cell = F.struct(*(F.floor(F.col(feature) / _CELL_WIDTH) for feature in features))
    weights, cell_means = _compute_group_means(points, features, cell)
    if len(cell_means) == 0:
        return cell_means
    centroids = (
        cell_means
        if len(cell_means) <= k
        else _initialize_centroids(cell_means, weights, k)
    )
    for _ in range(_MAX_ITERATIONS):
        means = _compute_group_means(
            points, features, nearest_centroid(features, centroids)
        )[1]
        if (
            len(means) < k
            and (outlier := _find_farthest_point(points, features, means)) is not None
        ):
            means = np.vstack([means, outlier])
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= tolerance
        ):
            return centroids
        centroids = means
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")


def nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(double({name}) - {coord!r}D, 2)"
            for name, coord in zip(features, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(f"CAST(array({', '.join(distance_exprs)}) AS array<double>)")


def _compute_group_means(
    points: DataFrame, features: Sequence[str], key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect group sizes and means, sorted by ``key``. The number of groups must be bounded."""
    sums = (
        points.groupBy(key.alias("group"))
        .agg(F.count("*"), *map(F.sum, features))
        .collect()
    )
    stats = np.array([row[1:] for row in sorted(sums)], dtype=float).reshape(
        -1, len(features) + 1
    )
    return stats[:, 0], stats[:, 1:] / stats[:, :1]


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> np.ndarray | None:
    """Return the point farthest from its nearest centroid, or None if every point is a centroid."""
    min_sq_distance = F.array_min(_squared_distances(features, centroids))
    sq_distance, *point = points.agg(
        F.max(F.struct(min_sq_distance, *features))
    ).first()[0]
    return np.array(point, dtype=float) if sq_distance > 1e-20 else None


def _initialize_centroids(
    cell_means: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the best centroids from several seeded k-means++ runs on the weighted grid cells."""
    rng = np.random.default_rng(0)

    def pairwise_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = cell_means[:0]
        sampling_weights = weights
        while len(centroids) < k:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * pairwise_sq_distances(centroids).min(axis=1)
        for _ in range(_GRID_ITERATIONS):
            membership = (
                np.eye(k)[pairwise_sq_distances(centroids).argmin(axis=1)].T * weights
            )
            sizes = membership.sum(axis=1, keepdims=True)
            centroids = np.divide(
                membership @ cell_means, sizes, out=centroids, where=sizes > 0
            )
        return centroids

    candidates = [run_kmeans() for _ in range(_NUM_INITS)]
    return min(
        candidates,
        key=lambda centroids: weights @ pairwise_sq_distances(centroids).min(axis=1),
    )
