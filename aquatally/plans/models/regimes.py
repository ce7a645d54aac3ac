"""Identify irrigation regimes by k-means clustering of watershed seasonal profiles.

No step is randomized, so reruns produce the same clusters regardless of input partitioning. Only means and
counts are collected to the driver: first per cell of a fixed grid, to initialize the centroids, and then
per cluster in each iteration.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    atan2,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sqrt,
    struct,
    transform,
    zip_with,
)

from aquatally.execution import cached, nested_literal, collect_bounded, materialize
from aquatally.functions.periods import MONTHS
from aquatally.plans.analysis.patterns import compute_monthly_normals
from aquatally.plans.readings import IRRIGATION_WITHDRAWAL, filter_by_datasets
from aquatally.sources.tables import load_table

NUM_CLUSTERS = 4
MAX_PASSES = 500
# K-means has converged when at most this fraction of profiles would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.001
# The initialization grid bins profiles into sectors by their circular mean month, and into log2 bands by
# their distance from a uniform profile.
_NUM_GRID_SECTORS = 24
_GRID_BAND_BOUNDS = (-6, 6)


def cluster_profiles(
    readings: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return (dataset, huc12, peak_month, cluster, distance) for every series that has a profile.

    A profile is the twelve monthly normals scaled to sum to 1. ``distance`` is the Euclidean distance to
    the cluster's mean profile. Raises RuntimeError if k-means does not converge.
    """
    profiles = materialize(
        compute_monthly_normals(readings).selectExpr(
            "dataset",
            "huc12",
            "peak_month",
            "transform(normals, normal -> normal / normals_sum) AS profile",
        )
    )
    with cached(profiles):
        _, cell_means, cell_sizes = _compute_mean_profiles(profiles, _grid_cell())
        centroids, means = _fit_kmeans(
            profiles, _starting_centres(cell_means, cell_sizes, num_clusters)
        )
    cluster_mean = get(_centroids_to_column(means), col("cluster"))
    return (
        profiles.withColumn("cluster", _nearest_centroid(centroids))
        .withColumn("distance", sqrt(_squared_distance(cluster_mean)))
        .drop("profile")
    )


def _fit_kmeans(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids of the final assignment and the resulting cluster means."""
    for _ in range(MAX_PASSES):
        cluster_ids, cluster_means, sizes = _compute_mean_profiles(
            profiles, _nearest_centroid(centroids)
        )
        means = centroids.copy()
        means[cluster_ids] = cluster_means
        if (
            profiles.filter(
                _nearest_centroid(means) != _nearest_centroid(centroids)
            ).count()
            <= CONVERGENCE_TOLERANCE * sizes.sum()
        ):
            return centroids, means
        centroids = means
    raise RuntimeError(f"The clusters did not settle in {MAX_PASSES} passes")


def _compute_mean_profiles(
    profiles: DataFrame, group_key: Column
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the sorted group keys, with each group's mean profile and row count."""
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{index}])' for index in range(len(MONTHS)))})"
    )
    rows = sorted(
        collect_bounded(
            profiles.groupBy(group_key.alias("group")).agg(mean_profile, count("*"))
        )
    )
    groups, means, sizes = ([row[column] for row in rows] for column in range(3))
    return (
        groups,
        np.array(means).reshape(-1, len(MONTHS)),
        np.array(sizes, dtype=float),
    )


def _grid_cell() -> Column:
    angles = [2 * math.pi * index / len(MONTHS) for index in range(len(MONTHS))]
    x = expr(
        " + ".join(
            f"profile[{index}] * {math.cos(angle)}D"
            for index, angle in enumerate(angles)
        )
    )
    y = expr(
        " + ".join(
            f"profile[{index}] * {math.sin(angle)}D"
            for index, angle in enumerate(angles)
        )
    )
    uniform_profile = array_repeat(lit(1 / len(MONTHS)), len(MONTHS))
    band = floor(log2(sqrt(_squared_distance(uniform_profile))))
    # The 0.5 offset keeps profiles centered exactly on a month away from sector boundaries.
    sector = pmod(
        floor(atan2(y, x) / (2 * math.pi) * _NUM_GRID_SECTORS + 0.5), _NUM_GRID_SECTORS
    )
    return struct(
        sector,
        least(greatest(band, lit(_GRID_BAND_BOUNDS[0])), lit(_GRID_BAND_BOUNDS[1])),
    )


def _starting_centres(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Initialize centroids by repeatedly merging the two cells that add the least squared error (Ward's method)."""
    points, weights = points.copy(), weights.copy()
    while len(points) > num_clusters:
        squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
        merge_costs = (
            squared_distances
            * np.outer(weights, weights)
            / np.add.outer(weights, weights)
        )
        np.fill_diagonal(merge_costs, np.inf)
        pair = list(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
        points[pair[0]] = np.average(points[pair], axis=0, weights=weights[pair])
        weights[pair[0]] = weights[pair].sum()
        points = np.delete(points, pair[1], axis=0)
        weights = np.delete(weights, pair[1])
    return points


def _nearest_centroid(centroids: np.ndarray) -> Column:
    def build_sort_key(centroid: Column, index: Column) -> Column:
        return struct(_squared_distance(centroid), index.alias("index"))

    return array_min(transform(_centroids_to_column(centroids), build_sort_key))[
        "index"
    ]


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _centroids_to_column(centroids: np.ndarray) -> Column:
    return nested_literal(centroids.tolist(), "array<array<double>>")


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster watersheds into four irrigation regimes by seasonal profile."""
    readings = filter_by_datasets(
        load_table(spark, data_dir, "huc_monthly"), IRRIGATION_WITHDRAWAL
    )
    return cluster_profiles(readings).drop("dataset")
