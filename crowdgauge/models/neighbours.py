"""Exact k-nearest-neighbour search over the daily profiles of places, without a full cross join.

Each profile is assigned to the Voronoi cell of its nearest pivot. Its neighbours in that cell give
an upper bound on the distance to its true neighbours, and only cells whose boundary lies within
that radius are searched. Large cells are hash-partitioned into blocks to bound the size of a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.session import register_pickle_by_value
from crowdgauge.sources.folders import materialize

register_pickle_by_value(__name__)

BLOCK_SIZE = 1024
# The pivot count is the square root of the profile count, capped to limit the data shipped to each
# task. It affects only how much is pruned, never the result.
MAX_PIVOTS = 8192
# Absorbs floating-point error in squared distances computed by matrix multiplication.
DISTANCE_TOLERANCE = 1e-12


def _to_matrix(profiles: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(profiles.to_numpy(zero_copy_only=False))


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(others).sum(
        axis=1
    )
    return np.maximum(sq_norm_sums - 2 * points @ others.T, 0)


def _find_candidate_cells(block: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """Return one row per point and cell that could contain one of its `k` nearest neighbours."""
    points = _to_matrix(block["profile"])
    own_cell = block["cell"][0].as_py()
    pivot_sq_dists = _squared_distances(points, pivots)
    # Pivots are data points too. In either set, the k + 1 nearest may include the point itself.
    upper_bounds = [
        np.partition(sq_dists, k, axis=1)[:, k]
        for sq_dists in (_squared_distances(points, points), pivot_sq_dists)
        if sq_dists.shape[1] > k
    ]
    radius = np.sqrt(
        np.min([np.full(len(points), np.inf), *upper_bounds], axis=0)
        + DISTANCE_TOLERANCE
    )
    inter_pivot_dists = np.linalg.norm(pivots - pivots[own_cell], axis=1)
    boundary_dists = (
        pivot_sq_dists - pivot_sq_dists[:, [own_cell]] - DISTANCE_TOLERANCE
    ) / (2 * inter_pivot_dists + DISTANCE_TOLERANCE)
    point_idx, cell_idx = np.nonzero(boundary_dists <= radius[:, None])
    return (
        block.select(["point_id", "profile"])
        .take(point_idx)
        .append_column("cell", pa.array(cell_idx))
    )


def _find_nearest_in_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest neighbours in `block` for each query point, including ties."""
    query_ids = queries["point_id"].to_numpy()
    block_ids = block["point_id"].to_numpy()
    query_idx = neighbour_idx = np.zeros(0, np.intp)
    distance = np.zeros(0)
    if len(queries) and len(block):
        query_points = _to_matrix(queries["profile"])
        block_points = _to_matrix(block["profile"])
        sq_dists = _squared_distances(query_points, block_points)
        kth = min(k, len(block_points) - 1)
        is_nearest = (
            sq_dists
            <= np.partition(sq_dists, kth, axis=1)[:, [kth]] + DISTANCE_TOLERANCE
        )
        query_idx, neighbour_idx = np.nonzero(
            is_nearest & (query_ids[:, None] != block_ids)
        )
        distance = np.linalg.norm(
            query_points[query_idx] - block_points[neighbour_idx], axis=1
        )
    return pa.table(
        {
            "point_id": query_ids[query_idx],
            "neighbour_id": block_ids[neighbour_idx],
            "distance": distance,
        }
    )


def _keep_top_k(pairs: DataFrame, partition_col: str, k: int) -> DataFrame:
    distance_window = Window.partitionBy(partition_col).orderBy(
        "distance", "neighbour_id"
    )
    ranked = pairs.withColumn("neighbour_rank", F.row_number().over(distance_window))
    return ranked.filter(F.col("neighbour_rank") <= k)


def _find_nearest_points(points: DataFrame, k: int, block_size: int) -> DataFrame:
    """Return `(point_id, neighbour_id, distance)` candidates covering each point's `k` nearest."""
    points = points.select("point_id", "profile")
    n_pivots = min(math.isqrt(points.count()) + 1, MAX_PIVOTS)
    pivot_sample = points.orderBy(F.xxhash64("point_id")).limit(n_pivots)
    pivots = np.array([row.profile for row in pivot_sample.collect()])

    @F.arrow_udf("long")
    def nearest_pivot(profiles: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _to_matrix(profiles), math.ceil(len(profiles) / block_size)
        )
        return pa.array(
            np.concatenate(
                [_squared_distances(chunk, pivots).argmin(1) for chunk in chunks]
            )
        )

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return materialize(
            df.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias(bucket_col))
        )

    def assign_buckets(
        df: DataFrame, bucket_counts: DataFrame, bucket_col: str
    ) -> DataFrame:
        return df.join(bucket_counts, "cell").withColumn(
            bucket_col, F.pmod(F.xxhash64("point_id"), bucket_col)
        )

    def replicate_to_buckets(
        df: DataFrame, bucket_counts: DataFrame, bucket_col: str
    ) -> DataFrame:
        bucket_ids = F.explode(F.sequence(F.lit(0), F.col(bucket_col) - 1))
        return df.join(bucket_counts, "cell").withColumn(bucket_col, bucket_ids)

    cell_points = materialize(points.withColumn("cell", nearest_pivot("profile")))
    block_counts = count_buckets(cell_points, "block")
    block_points = assign_buckets(cell_points, block_counts, "block")
    queries = materialize(
        block_points.groupBy("cell", "block").applyInArrow(
            lambda block: _find_candidate_cells(block, pivots, k), cell_points.schema
        )
    )
    query_bucket_counts = count_buckets(queries, "turn")
    cogroup_keys = ("cell", "block", "turn")
    grouped_queries = replicate_to_buckets(
        assign_buckets(queries, query_bucket_counts, "turn"), block_counts, "block"
    ).groupBy(*cogroup_keys)
    return grouped_queries.cogroup(
        replicate_to_buckets(block_points, query_bucket_counts, "turn").groupBy(
            *cogroup_keys
        )
    ).applyInArrow(
        lambda query_batch, block: _find_nearest_in_block(query_batch, block, k),
        "point_id long, neighbour_id long, distance double",
    )


def find_similar_places(
    profiles: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the `k` nearest neighbours as `(place_id, neighbour_rank, neighbour_id, distance)`.

    Identical profiles are deduplicated into a single point for the search. Ties are broken by the
    lower id, so only the `k + 1` lowest place ids of a point can be returned as neighbours.
    """
    profiles = materialize(profiles)
    profile_window = Window.partitionBy("profile").orderBy("place_id")
    points = materialize(
        profiles.withColumn("rank", F.row_number().over(profile_window))
        .filter(F.col("rank") <= k + 1)
        .groupBy("profile")
        .agg(
            F.min("place_id").alias("point_id"),
            F.collect_list("place_id").alias("members"),
        )
    )
    self_pairs = points.selectExpr(
        "point_id", "point_id AS neighbour_id", "0D AS distance"
    )
    candidates = (
        _keep_top_k(_find_nearest_points(points, k, block_size), "point_id", k)
        .drop("neighbour_rank")
        .union(self_pairs)
        .join(points.selectExpr("point_id AS neighbour_id", "members"), "neighbour_id")
        .selectExpr("point_id", "explode(members) AS neighbour_id", "distance")
    )
    pairs = (
        profiles.join(points.select("profile", "point_id"), "profile")
        .join(_keep_top_k(candidates, "point_id", k + 1), "point_id")
        .filter("place_id != neighbour_id")
    )
    ranked = _keep_top_k(pairs, "place_id", k)
    return ranked.select("place_id", "neighbour_rank", "neighbour_id", "distance")
