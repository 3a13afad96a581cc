"""Segment the audience with k-means on each contract's shares of the five categories.

MLlib uses a single random initialization, which often converges to a poor local optimum and depends
on how the data is partitioned. Instead, contracts are first aggregated into a coarse grid, on which
multiple restarts are compared. The best result is then refined on the individual contracts until
convergence, using exact, order-independent sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from viewtally.models.files import save_json
from viewtally.reports.segments import SHARE_COLUMNS, compute_category_shares
from viewtally.sources.tables import read_archive
from viewtally.workspace import materialize, create_output_folder, self_contained

_NUM_RESTARTS = 24
# Five shares that sum to 1 occupy fewer than 6,000 grid cells, regardless of the number of contracts.
_CELLS_PER_AXIS = 12
# Shares are summed as integer multiples of 1 / _QUANTIZATION_SCALE; 500 billion contracts fit without overflow.
_QUANTIZATION_SCALE = 2**24


def _collect_group_means(grouped: GroupedData) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean share vector and contract count, sorted by group key."""
    sums = (
        F.expr(f"sum(bigint({column} * {_QUANTIZATION_SCALE} + 0.5))")
        for column in SHARE_COLUMNS
    )
    rows = sorted(grouped.agg(F.count("*"), *sums).collect())
    totals = np.array([row[-len(SHARE_COLUMNS) - 1 :] for row in rows], float).reshape(
        -1, len(SHARE_COLUMNS) + 1
    )
    return totals[:, 1:] / totals[:, :1] / _QUANTIZATION_SCALE, totals[:, 0]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ and return the inertia and centroids. No returned cluster is empty."""
    rng = np.random.default_rng(seed)
    centroids = np.empty((0, points.shape[1]))
    sampling_weights = weights
    for _ in range(k):
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    best = (np.inf, centroids)
    while True:
        distances = _squared_distances(points, centroids)
        membership = np.eye(k)[distances.argmin(axis=1)] * weights[:, None]
        inertia = weights @ distances.min(axis=1)
        if not membership.any(axis=0).all() or inertia >= best[0]:
            return best
        best = (inertia, centroids)
        centroids = membership.T @ points / membership.sum(axis=0)[:, None]


def assign_clusters(shares: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster_no``, the index of the nearest centroid, and the Euclidean ``distance`` to it."""
    squared_distance_exprs = (
        " + ".join(
            f"pow({column} - {float(value)!r}D, 2)"
            for column, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    with_distances = shares.withColumn(
        "squares", F.expr(f"array({', '.join(squared_distance_exprs)})")
    )
    return with_distances.selectExpr(
        *shares.columns,
        "int(array_position(squares, array_min(squares))) - 1 AS cluster_no",
        "sqrt(array_min(squares)) AS distance",
    )


def _find_farthest_point(shares: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the point farthest from its nearest centroid as one row, or no rows if every point is a centroid."""
    [farthest] = (
        assign_clusters(shares, centroids)
        .agg(F.max(F.struct("distance", *SHARE_COLUMNS)))
        .first()
    )
    return np.array(
        [farthest[1:]] if farthest.distance > 1 / _QUANTIZATION_SCALE else []
    ).reshape(-1, len(SHARE_COLUMNS))


def fit_centres(
    shares: DataFrame, k: int = 6, cells_per_axis: int = _CELLS_PER_AXIS
) -> np.ndarray:
    """Fit k centroids. With fewer than k distinct points, return those points, repeated to fill k rows."""
    cell_keys = (F.floor(F.col(column) * cells_per_axis) for column in SHARE_COLUMNS)
    centroids, weights = _collect_group_means(shares.groupBy(*cell_keys))
    if len(centroids) > k:
        _, centroids = min(
            (_run_kmeans(centroids, weights, k, seed) for seed in range(_NUM_RESTARTS)),
            key=lambda result: result[0],
        )

    # The sums are exact, so the centroids repeat as soon as the cluster assignments stop changing.
    seen = set()
    while len(centroids) and centroids.tobytes() not in seen:
        seen.add(centroids.tobytes())
        centroids, _ = _collect_group_means(
            assign_clusters(shares, centroids).groupBy("cluster_no")
        )
        if len(centroids) < k:
            centroids = np.vstack([centroids, _find_farthest_point(shares, centroids)])
    return np.resize(centroids, (k, len(SHARE_COLUMNS)))


def cluster_contracts(records: DataFrame, model_dir: str, k: int = 6) -> DataFrame:
    """Assign every contract with viewing time to one of k clusters, and save the centroids in ``model_dir``."""
    shares = materialize(compute_category_shares(records))
    centroids = fit_centres(shares, k)
    save_json(
        records.sparkSession,
        model_dir,
        "centres",
        {"columns": SHARE_COLUMNS, "centres": centroids.tolist()},
    )
    return assign_clusters(shares, centroids).select(
        "contract", "cluster_no", "distance"
    )


@self_contained
def taste_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster contracts into six audience segments, as a richer alternative to the single taste label."""
    return cluster_contracts(
        read_archive(spark, data_dir),
        model_dir or create_output_folder(spark, "taste-clusters"),
    )
