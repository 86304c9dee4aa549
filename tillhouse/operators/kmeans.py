"""Deterministic k-means, independent of row order and partitioning.

MLlib initialises centroids from per-partition samples, so repartitioning can change a customer's
segment. This implementation initialises them from a coarse grid over all points instead, which is
also close enough to the optimum that only a few full passes over the data are needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.draws import SEED

# Cell width and extent (either side of 0) of the grid, giving at most 41 cells per feature.
CELL_WIDTH = 0.25
GRID_EXTENT = 5
MAX_FEATURES = 3

RESTARTS = 10
MAX_ITERATIONS = 100
# Iteration stops when at most this fraction of the points would change cluster.
CONVERGENCE_TOLERANCE = 0.005
# Round aggregates to this many digits to remove floating-point noise from summation order.
ROUNDING_DIGITS = 9


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale features to mean 0 and population standard deviation 1. Constant features become 0."""
    moments = [
        F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features
    ]
    scaled = dict.fromkeys(features, F.lit(0.0))
    for name, (mean, sd, varies) in zip(features, df.agg(*moments).first()):
        if varies:
            scaled[name] = (F.col(name) - round(mean, ROUNDING_DIGITS)) / float(
                f"{sd:.{ROUNDING_DIGITS}e}"
            )
    return df.withColumns(scaled)


def k_means(
    points: DataFrame, features: Sequence[str], k: int, seed: int = SEED
) -> Column:
    """Fit k-means on standardised points and return a column of zero-based cluster ids.

    `points` is scanned several times. All k clusters are non-empty unless there are fewer than k
    distinct points.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"the seeding grid stays small for at most {MAX_FEATURES} features"
        )
    centroids = _init_centroids(points, features, k, seed)
    if not centroids:
        return F.lit(0)

    point = F.array(*features)
    prev_cluster = F.lit(-1)
    for _ in range(MAX_ITERATIONS):
        cluster = _nearest_centroid(features, centroids)
        summary = points.groupBy(cluster.alias("cluster")).agg(
            F.array(
                *(F.round(F.avg(name), ROUNDING_DIGITS) for name in features)
            ).alias("mean"),
            F.count("*").alias("size"),
            F.count_if(cluster != prev_cluster).alias("moved"),
        )
        clusters = sorted(summary.collect())
        if sum(c.moved for c in clusters) <= CONVERGENCE_TOLERANCE * sum(
            c.size for c in clusters
        ):
            return prev_cluster
        centroids = [c.mean for c in clusters]
        prev_cluster = cluster
        if len(centroids) < k:
            # Split clusters that have distinct points, using their min and max as new centroids.
            bounds = points.groupBy(cluster).agg(F.min(point), F.max(point))
            for index, (_, low, high) in enumerate(sorted(bounds.collect())):
                if low != high and len(centroids) < k:
                    centroids[index], prev_cluster = low, F.lit(-1)
                    centroids.append(high)
    return cluster


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = [
        " + ".join(
            f"({name} - {coord!r}D) * ({name} - {coord!r}D)"
            for name, coord in zip(features, centroid)
        )
        for centroid in centroids
    ]
    min_distance = f"array_min(array({', '.join(distances)}))"
    return F.expr(
        f"int(array_position(array({', '.join(distances)}), {min_distance})) - 1"
    )


def _init_centroids(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> list[list[float]]:
    """Return the best centroids of several k-means runs on grid cells weighted by point count."""
    extent = F.lit(GRID_EXTENT)
    cell_key = [
        F.floor(F.least(F.greatest(name, -extent), extent) / CELL_WIDTH)
        for name in features
    ]
    cell_mean = F.array(
        *(F.round(F.avg(name), ROUNDING_DIGITS) for name in features)
    ).alias("middle")
    cells = sorted(
        points.groupBy(*cell_key).agg(cell_mean, F.count("*").alias("size")).collect()
    )
    if len(cells) <= k:
        return [cell.middle for cell in cells]

    cell_means = np.array([cell.middle for cell in cells])
    weights = np.array([cell.size for cell in cells], dtype=float)
    rng = np.random.default_rng(seed)
    runs = [_cluster_cells(cell_means, weights, k, rng) for _ in range(RESTARTS)]
    return sorted(min(runs, key=lambda run: run[0])[1].tolist())


def _cluster_cells(
    cell_means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return its cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            rng.choice(len(cell_means), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = (
            weights * squared_distances(cell_means[seed_indices]).min(axis=1)
            + np.finfo(float).tiny
        )
    centroids, labels = cell_means[seed_indices], None
    for _ in range(MAX_ITERATIONS):
        new_labels = squared_distances(centroids).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        for cluster in np.unique(labels):
            mask = labels == cluster
            centroids[cluster] = np.average(
                cell_means[mask], axis=0, weights=weights[mask]
            )
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids
