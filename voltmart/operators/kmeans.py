"""Weighted k-means for points whose coordinates are shares between 0 and 1."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, expr, floor, lit

from voltmart.operators.materialize import materialize

_GRID_CELLS = 4096
_RESTARTS = 4
_MAX_PASSES = 300


def cluster_shares(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k: int,
    output_col: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add `output_col` with each point's cluster ID, from 1 to `k` (or the number of distinct points, if smaller).

    No point is more than `tolerance` farther from its own cluster's centroid than from any other centroid.
    Centroids are initialized from a coarse grid of the points to reduce the passes over the full dataset.
    """
    points = materialize(points)
    bins_per_axis = int(_GRID_CELLS ** (1 / len(feature_cols)))
    grid_cell = array(*(floor(F.col(col) * bins_per_axis) for col in feature_cols))
    cell_weights, cell_means = _weighted_means(
        points, grid_cell, feature_cols, weight_col
    )
    if not len(cell_weights):
        return points.withColumn(output_col, lit(1))
    centroids = _initial_centres(cell_means, cell_weights, k)
    for _ in range(_MAX_PASSES):
        distances = _squared_distances(feature_cols, centroids)
        if len(centroids) < k and (
            outlier := _farthest_point(points, feature_cols, array_min(distances))
        ):
            centroids = np.vstack([centroids, outlier])
            continue
        cluster_id = array_position(distances, array_min(distances)).cast("int")
        _, means = _weighted_means(points, cluster_id, feature_cols, weight_col)
        if (
            len(means) == len(centroids)
            and np.linalg.norm(means - centroids, axis=1).max() <= tolerance / 2
        ):
            return points.withColumn(output_col, cluster_id)
        centroids = means
    raise RuntimeError(f"k-means did not settle in {_MAX_PASSES} passes")


def _weighted_means(
    points: DataFrame, group_key: Column, feature_cols: Sequence[str], weight_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and weighted mean of each group, sorted by group key.

    Groups are grid cells or clusters, so there are few enough to collect to the driver.
    """
    # The mean of identical values must be exactly that value, which floating-point division doesn't guarantee.
    mean_exprs = (
        expr(
            f"if(min({col}) = max({col}), min({col}), sum({col} * {weight_col}) / sum({weight_col}))"
        )
        for col in feature_cols
    )
    groups = sorted(
        points.groupBy(group_key.alias("group"))
        .agg(F.sum(weight_col), *mean_exprs)
        .collect()
    )
    group_stats = np.array([row[1:] for row in groups], dtype=float).reshape(
        -1, 1 + len(feature_cols)
    )
    return group_stats[:, 0], group_stats[:, 1:]


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    terms = (
        (
            f"pow({col} - {value!r}D, 2)"
            for col, value in zip(feature_cols, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return array(*(expr(" + ".join(centroid_terms)) for centroid_terms in terms))


def _farthest_point(
    points: DataFrame, feature_cols: Sequence[str], distance: Column
) -> tuple[float, ...] | None:
    return (
        points.where(distance > 0)
        .orderBy(distance.desc(), *feature_cols)
        .select(*feature_cols)
        .first()
    )


def _initial_centres(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids from the best of several k-means++ runs on the grid, in descending order."""
    rng = np.random.default_rng(0)

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centroids) < min(k, len(cells)):
            seed_weights = weights * compute_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    cells[rng.choice(len(cells), p=seed_weights / seed_weights.sum())],
                ]
            )
        labels = None
        for _ in range(_MAX_PASSES):
            previous_labels, labels = labels, compute_distances(centroids).argmin(
                axis=1
            )
            if np.array_equal(previous_labels, labels):
                break
            cluster_masks = [labels == label for label in np.unique(labels)]
            centroids = np.array(
                [
                    weights[mask] / weights[mask].sum() @ cells[mask]
                    for mask in cluster_masks
                ]
            )
        return centroids

    best_centroids = min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda c: weights @ compute_distances(c).min(axis=1),
    )
    return np.array(sorted(best_centroids.tolist(), reverse=True))
