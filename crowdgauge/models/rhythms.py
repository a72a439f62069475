"""Build hourly occupancy profiles per place and cluster them with k-means."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.sources.folders import materialize

HOURS_PER_DAY = 24
# K-means converges to a local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
# Maximum fraction of places that may end up closer to another cluster's centroid than to their own.
REASSIGNMENT_TOLERANCE = 0.001

Centroids = Sequence[Sequence[float]]


def build_hourly_profiles(series: DataFrame) -> DataFrame:
    """Return each place's `profile`: its 24 hourly means, normalized to sum to 1.

    Places whose means sum to 0 are dropped.
    """
    hourly_means = f"transform(sequence(0, {HOURS_PER_DAY - 1}), h -> coalesce(try_element_at(by_hour, h), 0))"
    return (
        series.groupBy("place_id", F.hour("ts").alias("hour"))
        .agg(F.avg("occupancy").alias("mean"))
        .groupBy("place_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias(
                "by_hour"
            )
        )
        .withColumn("means", F.expr(hourly_means))
        .withColumn(
            "total", F.expr("aggregate(means, 0D, (total, mean) -> total + mean)")
        )
        .filter("total > 0")
        .selectExpr("place_id", "transform(means, mean -> mean / total) AS profile")
    )


def with_nearest_centroid(df: DataFrame) -> DataFrame:
    """Replace the centroid array `centres` with the Euclidean `distances` from `profile` to each.

    Also adds `nearest`, the zero-based index of the closest centroid.
    """
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distances = f"transform(centres, centre -> sqrt(aggregate({squared_diffs}, 0D, (s, x) -> s + x)))"
    return (
        df.withColumn("distances", F.expr(distances))
        .withColumn(
            "nearest",
            F.expr("int(array_position(distances, array_min(distances))) - 1"),
        )
        .drop("centres")
    )


def _with_centroid_distances(df: DataFrame, centroids: Centroids) -> DataFrame:
    centroid_array = F.array(*[F.lit(np.asarray(centroid)) for centroid in centroids])
    return with_nearest_centroid(
        df.withColumn("centres", centroid_array.cast("array<array<double>>"))
    )


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    return _with_centroid_distances(profiles, centroids).selectExpr(
        "place_id", "profile", "nearest AS cluster_no"
    )


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's `size`, `first_place_id` and `mean_profile`."""
    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    return assignments.groupBy("cluster_no").agg(
        F.count("*").alias("size"),
        F.min("place_id").alias("first_place_id"),
        F.expr(f"array({hourly_means})").alias("mean_profile"),
    )


def _fit_kmeans(profiles: DataFrame, k: int) -> Centroids:
    """Return up to `k` centroids, or the distinct profiles themselves if there are at most `k`."""
    distinct_profiles = profiles.select("profile").distinct().take(k + 1)
    if len(distinct_profiles) <= k or k == 1:
        return [row.profile for row in distinct_profiles[:k]]
    features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    models = [
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-5).fit(features) for seed in SEEDS
    ]
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    return [*centroids, *[centroids[0]] * (k - len(centroids))]


def refine_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Iterate k-means from `centroids` until no cluster is empty and assignments have converged.

    MLlib may stop early or leave a cluster empty. An empty cluster is reinitialized at the place
    farthest from its centroid. If the fit has already converged, the loop runs once.
    """
    while True:
        summary = summarize_clusters(_assign_clusters(profiles, centroids))
        clusters = sorted(summary.collect(), key=lambda cluster: cluster.first_place_id)
        nonempty_centroids = [centroids[cluster.cluster_no] for cluster in clusters]
        if len(nonempty_centroids) < len(centroids):
            farthest_first = _with_centroid_distances(
                profiles, nonempty_centroids
            ).orderBy(F.desc(F.array_min("distances")))
            centroids = nonempty_centroids + [farthest_first.first().profile] * (
                len(centroids) - len(nonempty_centroids)
            )
            continue
        centroids = [cluster.mean_profile for cluster in clusters]
        assignments = _with_centroid_distances(
            _assign_clusters(profiles, nonempty_centroids), centroids
        )
        n_misassigned = assignments.filter(
            "distances[cluster_no] > distances[nearest] + 1e-9"
        ).count()
        if n_misassigned <= REASSIGNMENT_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            distance = "distances[cluster_no] AS distance"
            return assignments.selectExpr("place_id", "cluster_no", distance, "profile")


def cluster_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Group places into `k` clusters, or one per distinct profile if there are fewer.

    Adds `cluster_no`, numbered from 0 in order of each cluster's lowest place id, and the
    `distance` to the cluster's mean profile. Only the `k` centroids are collected to the driver.
    """
    profiles = materialize(profiles)
    return refine_clusters(profiles, _fit_kmeans(profiles, k))
