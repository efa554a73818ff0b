"""Deterministic k-means for points whose features are proportions.

MLlib initializes its k-means by sampling partitions, so its clusters depend on the input partitioning, and it may
leave a cluster empty. Here the initial centroids come from a coarse histogram of the points, and Lloyd's algorithm
then runs on all points, one aggregation per iteration, until convergence.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Proportions lie between 0 and 1, so the histogram has at most 11 bins per feature, regardless of the point count.
_HISTOGRAM_STEPS = 10
_RESTARTS = 10
_MAX_ITERATIONS = 300
_CONVERGENCE_RATIO = 0.998
# Points whose squared distance is below this differ only by rounding noise.
_DISTANCE_EPSILON = 1e-24


def kmeans(points: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    There are ``k`` clusters unless there are fewer distinct points. ``points`` is scanned once per iteration.
    """
    centroids = _init_centroids(points, features, k)
    if len(centroids) == 0:
        return points.withColumns(
            {"cluster": F.lit(0).cast("long"), "distance": F.lit(0.0)}
        )

    # Centroids from the previous iteration, or None if clusters have been added or dropped since.
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        cluster = _nearest_centroid(features, centroids)
        is_unchanged = (
            F.lit(False)
            if prev_centroids is None
            else cluster == _nearest_centroid(features, prev_centroids)
        )
        cluster_stats = points.groupBy(cluster).agg(
            F.count("*"), F.count_if(is_unchanged), *map(F.avg, features)
        )
        summary = np.array(sorted(cluster_stats.collect()))
        sizes = summary[:, 1]
        unchanged_counts = summary[:, 2]
        means = summary[:, 3:]

        if unchanged_counts.sum() >= _CONVERGENCE_RATIO * sizes.sum():
            # The centroids are the means of the previous assignment, so that is the assignment that converged.
            assigned = points.withColumn(
                "cluster", _nearest_centroid(features, prev_centroids)
            )
            return assigned.withColumn(
                "distance",
                F.sqrt(_squared_distances(features, centroids)[F.col("cluster")]),
            )
        if (
            len(means) < k
            and (outlier := _find_farthest_point(points, features, means)) is not None
        ):
            prev_centroids = None
            centroids = np.vstack([means, outlier])
        elif len(means) < len(centroids):
            prev_centroids, centroids = None, means
        else:
            prev_centroids, centroids = centroids, means
    raise RuntimeError(f"The clusters have not settled after {_MAX_ITERATIONS} steps.")


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(features, centroid, strict=True)
        )

    return F.expr(f"array({', '.join(map(distance_sql, centroids.tolist()))})")


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)) - 1


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> tuple[float, ...] | None:
    """Return the point farthest from its nearest centroid, or ``None`` if every point coincides with a centroid."""
    distance = F.array_min(_squared_distances(features, centroids))
    farthest = points.agg(F.max(F.struct(distance, *features))).first()[0]
    return farthest[1:] if farthest[0] > _DISTANCE_EPSILON else None


def _init_centroids(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Run weighted k-means on the histogram's bin means several times and return the lowest-inertia centroids."""
    bin_cols = [F.floor(F.round(name, 9) * _HISTOGRAM_STEPS) for name in features]
    histogram = np.array(
        sorted(
            points.groupBy(bin_cols).agg(F.count("*"), *map(F.avg, features)).collect()
        )
    )
    if len(histogram) == 0:
        return histogram
    sizes = histogram[:, len(features)]
    bin_means = histogram[:, len(features) + 1 :].round(9)
    rng = np.random.default_rng(0)

    def fit_once() -> tuple[float, list[list[float]]]:
        centroids = rng.choice(
            bin_means, min(k, len(bin_means)), replace=False, p=sizes / sizes.sum()
        )
        for _ in range(_MAX_ITERATIONS):
            distances = ((bin_means[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            means = np.array(
                [
                    np.average(bin_means, axis=0, weights=sizes * (nearest == c))
                    for c in np.unique(nearest)
                ]
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        return sizes @ distances.min(axis=1), sorted(centroids.tolist())

    return np.array(min(fit_once() for _ in range(_RESTARTS))[1])
