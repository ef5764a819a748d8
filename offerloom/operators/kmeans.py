"""Euclidean k-means over all customers, with multiple restarts for each of several cluster counts.

MLlib fits the runs concurrently. A single extra pass evaluates them all, and the best run per cluster count is kept.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from offerloom.operators.kernels import (
    Block,
    VectorLayout,
    sum_by_centroid,
    assign_centroids,
)
from offerloom.operators.vector_jobs import FeatureTable, sum_over_vectors
from offerloom.operators.vectors import FeatureSpace
from offerloom.runtime import run_concurrently, create_small_table

# Outliers make k-means sensitive to initialisation; once they are capped, restarts converge to similar solutions.
STARTS, STARTS_WITH_OUTLIERS = 2, 10
MAX_ITERATIONS = 100
# A clustering has converged once every centroid is within this distance of its cluster mean.
TOLERANCE = 0.01
# Two initialisation steps find enough centroids given this many distinct vectors per cluster.
SEEDING_PASSES, ENOUGH_PER_CLUSTER = 2, 4
# Below this many rows, the overhead of launching a task in every iteration outweighs its work.
MIN_ROWS_PER_TASK = 5_000


@dataclass(frozen=True)
class Clustering:
    """Centroids, with the size and mean vector of each cluster."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    squared_lengths: float

    @property
    def cost(self) -> float:
        """Within-cluster sum of squared distances to the cluster means."""
        return max(
            0.0, float(self.squared_lengths - self.sizes @ (self.means**2).sum(axis=1))
        )

    @property
    def total_variation(self) -> float:
        """Total sum of squared distances to the global mean."""
        return float(
            self.squared_lengths
            - ((self.sizes @ self.means) ** 2).sum() / self.sizes.sum()
        )

    @property
    def has_converged(self) -> bool:
        return (
            np.linalg.norm(self.means - self.centres, axis=1).max(initial=0)
            <= TOLERANCE
        )

    def assign(self, vectors: DataFrame, layout: VectorLayout) -> DataFrame:
        """Add each customer's ``cluster_id`` and ``squared_distance`` to the mean of that cluster."""
        return with_nearest_centroid(vectors, layout, self.centres, self.means)

    def centre_table(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return the centroids as one row per cluster and feature, including zeros."""
        columns = {
            "cluster_id": np.repeat(np.arange(len(self.sizes)), len(feature_names)),
            "feature": list(feature_names) * len(self.sizes),
            "centre_value": self.centres.ravel(),
            "customer_count": np.repeat(self.sizes, len(feature_names)),
        }
        return create_small_table(
            spark,
            columns,
            "cluster_id int, feature string, centre_value double, customer_count bigint",
        )


def with_nearest_centroid(
    vectors: DataFrame, layout: VectorLayout, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the ``cluster_id`` of each vector's nearest centroid, and its ``squared_distance`` to that cluster's mean."""

    @arrow_udf("cluster_id int, squared_distance double")
    def assign_cluster(numbers: pa.Array, levels: pa.Array) -> pa.Array:
        dense = Block(numbers, levels, layout).dense()
        labels = assign_centroids(dense, centroids)
        distances = ((dense - means[labels]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster_id", "squared_distance"]
        )

    assignment = assign_cluster("numbers", "levels")
    return vectors.withColumns(
        {name: assignment[name] for name in ("cluster_id", "squared_distance")}
    )


def fit_kmeans(
    table: FeatureTable,
    space: FeatureSpace,
    cluster_counts: Sequence[int],
    seed: int,
    num_starts: int = STARTS,
) -> dict[int, Clustering]:
    """Return the best clustering per cluster count. A result has fewer clusters only if distinct vectors run out."""
    layout, vectors = space.layout, table.vectors
    if space.customer_count == 0:
        empty = np.empty((0, layout.width))
        return dict.fromkeys(
            cluster_counts, Clustering(empty, empty, np.empty(0, np.int64), 0.0)
        )
    has_enough_distinct = _has_distinct_vectors(
        vectors, space, ENOUGH_PER_CLUSTER * max(cluster_counts)
    )
    features = table.features.coalesce(
        math.ceil(space.customer_count / MIN_ROWS_PER_TASK)
    )

    def fit_centroids(count: int, run_index: int) -> np.ndarray:
        if count == 1:
            return _compute_mean_vector(vectors, layout)
        # Each initialisation step finds at least one new distinct vector, even when duplicates dominate the data.
        # The row solver handles fewer distinct vectors than clusters, and is no slower on sparse vectors.
        init_steps = SEEDING_PASSES if has_enough_distinct else count - 1
        estimator = KMeans(
            k=count,
            seed=seed + run_index,
            initSteps=init_steps,
            solver="row",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE / 2,
        )
        return np.array(estimator.fit(features).clusterCenters())

    runs = [
        (count, partial(fit_centroids, count, run_index))
        for count in cluster_counts
        for run_index in range(num_starts)
    ]
    centroid_sets = run_concurrently(
        vectors.sparkSession, [fit for _, fit in runs], STARTS_WITH_OUTLIERS
    )
    results = zip(
        (count for count, _ in runs), evaluate_centroids(vectors, layout, centroid_sets)
    )
    return dict(
        sorted(
            results,
            key=lambda run: (
                run[0],
                len(run[1].sizes),
                run[1].has_converged,
                -run[1].cost,
            ),
        )
    )


def _has_distinct_vectors(vectors: DataFrame, space: FeatureSpace, count: int) -> bool:
    """Check for at least ``count`` distinct vectors, skipping the scan if a categorical column has that many levels."""
    if max(map(len, space.features.levels.values()), default=0) >= count:
        return True
    return (
        len(vectors.selectExpr("xxhash64(numbers, levels)").distinct().take(count))
        == count
    )


def _compute_mean_vector(vectors: DataFrame, layout: VectorLayout) -> np.ndarray:
    return evaluate_centroids(vectors, layout, [np.zeros((1, layout.width))])[0].means


def evaluate_centroids(
    vectors: DataFrame, layout: VectorLayout, centroid_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Evaluate several sets of centroids against all customers in a single pass, dropping empty clusters."""
    end_offsets = np.cumsum([len(centroids) for centroids in centroid_sets])

    def compute_cluster_stats(dense: np.ndarray) -> np.ndarray:
        stats = [sum_by_centroid(dense, centroids) for centroids in centroid_sets]
        return np.append(np.vstack(stats), np.einsum("ij,ij->", dense, dense))

    totals = sum_over_vectors(
        vectors, layout, compute_cluster_stats, end_offsets[-1] * (layout.width + 1) + 1
    )
    clusterings = []
    for centroids, stats in zip(
        centroid_sets,
        np.split(totals[:-1].reshape(end_offsets[-1], -1), end_offsets[:-1]),
    ):
        non_empty = stats[:, -1] > 0
        sums = stats[non_empty, :-1]
        sizes = stats[non_empty, -1]
        clusterings.append(
            Clustering(
                centroids[non_empty],
                sums / sizes[:, None],
                sizes.astype(np.int64),
                totals[-1],
            )
        )
    return clusterings


def build_sweep_table(
    spark: SparkSession, clusterings: dict[int, Clustering]
) -> DataFrame:
    """Summarise cost and cluster sizes per cluster count, skipping results with fewer clusters than requested."""
    complete = [
        clustering
        for count, clustering in clusterings.items()
        if len(clustering.sizes) == count
    ]
    columns = {
        "cluster_count": [len(clustering.sizes) for clustering in complete],
        "customers": [clustering.sizes.sum() for clustering in complete],
        "total_variation": [clustering.total_variation for clustering in complete],
        "within_cost": [clustering.cost for clustering in complete],
        "explained_share": [
            1 - clustering.cost / clustering.total_variation for clustering in complete
        ],
        "smallest_cluster": [clustering.sizes.min() for clustering in complete],
        "largest_cluster": [clustering.sizes.max() for clustering in complete],
    }
    schema = (
        "cluster_count int, customers bigint, total_variation double, within_cost double, explained_share double, "
        "smallest_cluster bigint, largest_cluster bigint"
    )
    return create_small_table(spark, columns, schema)
