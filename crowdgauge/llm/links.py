"""Compute link counts and connected components from candidate buckets without a row per pair.

Rows with identical content form a *class*, and only its first `node` (see `row_key`) is compared.
Candidates are grouped into *buckets*. A large bucket is split into blocks, and each pair of blocks
is a *tile* that any task can process. A tile reports one row per linked node, with the number of
links found for it and an *anchor*, a representative node of the same component.

Members may be flagged `aloof` if no two flagged members can link. They get separate blocks that are
never compared with each other, so the cost of a large bucket of them is linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.batches import (
    Batches,
    count_common_bits,
    offsets_to_parent_indices,
    runs,
    build_overlap_bitsets,
)
from crowdgauge.llm.frames import broadcast_if_small
from crowdgauge.sources.folders import materialize

EDGES_PER_FILE = 1_000_000

Pairs = tuple[np.ndarray, np.ndarray]


class Tile(NamedTuple):
    """Bucket members to compare as pairs `(i, j)` with `i` in `left`, `j` in `right`, `i < j`."""

    bucket: int
    members: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray

    def own_pairs(
        self, pairs: Pairs, buckets: np.ndarray, offsets: np.ndarray
    ) -> Pairs:
        """Return the pairs that share no bucket with a lower id, given each member's buckets."""
        is_lower = buckets < self.bucket
        bitsets = build_overlap_bitsets(
            buckets[is_lower],
            offsets_to_parent_indices(offsets)[is_lower],
            len(self.members),
        )
        keep_mask = count_common_bits(bitsets, *pairs) == 0
        return pairs[0][keep_mask], pairs[1][keep_mask]


def find_links_in_tiles(
    members: DataFrame,
    weight: Column,
    block_weight: int,
    find_links: Callable[[Tile], Pairs],
) -> DataFrame:
    """Apply `find_links` to every tile and materialize the results as `(node, links, anchor)`.

    `members` must have `bucket`, `node`, `copies` (the row count of its class) and any columns that
    `find_links` reads. The total `weight` of a block is at most about `block_weight`.
    """
    return _report_tiles(
        _assign_blocks(members, _find_large_buckets(members, weight, block_weight)),
        find_links,
    )


def find_components_in_tiles(
    members: DataFrame,
    weight: Column,
    block_weight: int,
    find_links: Callable[[Tile], Pairs],
) -> DataFrame:
    """Return the `connected_components` of the `find_links_in_tiles` links, using far fewer tiles.

    The first pass compares each block of a large bucket with its first block only. The largest
    resulting component is the bucket's *core*, within which further links are redundant. The second
    pass compares only the non-core members with all blocks, so the cost of a group of
    near-duplicates is linear in its size.
    """
    large_buckets = _find_large_buckets(members, weight, block_weight)
    first_block_only = F.least("leading", F.lit(1))
    reports = _report_tiles(
        _assign_blocks(members, large_buckets).withColumn("leading", first_block_only),
        find_links,
    )
    roots = connected_components(reports.select("node", "anchor"))

    skip_mutual_pairs = _skip_mutual_pairs_flag(members).alias("aloof")
    weighted_members = members.select(
        "bucket", "node", weight.alias("weight"), skip_mutual_pairs
    )
    assignments = _reassign_blocks_by_core(
        weighted_members.join(large_buckets, "bucket", "semi"), roots, block_weight
    )
    if assignments.isEmpty():
        return roots
    reports = _report_tiles(
        members.join(broadcast_if_small(assignments), ["bucket", "node"]), find_links
    )
    return connected_components(roots.union(reports.select("node", "anchor")))


def summarize_class_links(classes: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the per-row `n_links` and the `root` node of each `(fingerprint, node, copies)` class."""
    link_counts = reports.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(reports.select("node", "anchor"))
    return (
        classes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "fingerprint",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node of a two-column edge table.

    `root` is the smallest node in the component. In each iteration, a node takes its smallest
    neighbour as its parent and is relinked to its grandparent, and its other edges are relinked to
    the parents of their endpoints (Liu and Tarjan, 2019). Parents are materialized because Spark
    only splits the skewed partition of a high-degree node in a join of two plain shuffles.
    """

    def orient_edge(first: Column, second: Column) -> list[Column]:
        return [
            F.greatest(first, second).alias("node"),
            F.least(first, second).alias("root"),
        ]

    pointers = edges.select(orient_edge(*map(F.col, edges.columns)))
    pointers = materialize(pointers.filter("node != root").distinct())
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, pointers.count() // EDGES_PER_FILE)
    while True:
        nodes = materialize(_resolve_parents(pointers).coalesce(n_partitions))
        if nodes.filter("unsettled").count() == 0:
            return pointers
        parents = nodes.select("node", "parent").hint("merge")
        new_source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        pointers = materialize(
            pointers.join(parents, "node")
            .join(parents.toDF("root", "onward"), "root")
            .select(orient_edge(new_source, F.col("onward")))
            .filter("node != root")
            .distinct()
            .coalesce(n_partitions)
        )


def _required_block_count(weight: Column, size: Column, block_weight: int) -> Column:
    return F.least(F.ceil(weight / block_weight), size)


def _skip_mutual_pairs_flag(members: DataFrame) -> Column:
    return F.col("aloof") if "aloof" in members.columns else F.lit(False)


def _block_id(is_following: Column) -> Column:
    """Hash a member to a `following` block if `is_following`, otherwise to a `leading` block."""
    n_leading = F.col("leading")
    n_following = F.col("following")
    node_hash = F.xxhash64("node")
    return F.when(is_following, n_leading + F.pmod(node_hash, n_following)).otherwise(
        F.pmod(node_hash, n_leading)
    )


def _find_large_buckets(
    members: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, weight).otherwise(0))
        return _required_block_count(total_weight, F.count_if(condition), block_weight)

    skip_mutual_pairs = _skip_mutual_pairs_flag(members)
    block_counts = members.groupBy("bucket").agg(
        count_blocks(~skip_mutual_pairs).alias("leading"),
        count_blocks(skip_mutual_pairs).alias("following"),
        count_blocks(F.lit(True)).alias("needed"),
    )
    return materialize(block_counts.filter("needed > 1").drop("needed"))


def _assign_blocks(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Add each member's `block` and its bucket's total (`blocks`) and `leading` block counts."""
    return (
        members.join(large_buckets, "bucket", "left")
        .fillna({"leading": 1, "following": 0})
        .filter("leading > 0")
        .withColumn("blocks", F.col("leading") + F.col("following"))
        .withColumn(
            "block",
            _block_id(_skip_mutual_pairs_flag(members) & (F.col("following") > 0)),
        )
        .drop("following")
    )


def _reassign_blocks_by_core(
    weighted_members: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Reassign blocks in buckets that have members outside their core.

    Non-core members go to `leading` blocks and core members to `following` blocks. Members flagged
    `aloof` need not be compared with each other either, so they are treated as one component.
    """
    root = F.when(~F.col("aloof"), F.coalesce("root", "node"))
    members_with_roots = materialize(
        weighted_members.join(roots, "node", "left").withColumn("root", root)
    )
    core = F.max(F.struct("weight", "size", "root"))
    non_core_totals = F.sum("weight") - core["weight"], F.sum("size") - core["size"]
    cores = materialize(
        members_with_roots.groupBy("bucket", "root")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            core["root"].alias("core"),
            _required_block_count(*non_core_totals, block_weight).alias("leading"),
            _required_block_count(core["weight"], core["size"], block_weight).alias(
                "following"
            ),
        )
        .filter("leading > 0")
    )
    n_blocks = (F.col("leading") + F.col("following")).alias("blocks")
    block = _block_id(F.col("root").eqNullSafe(F.col("core"))).alias("block")
    assignments = members_with_roots.join(cores, "bucket").select(
        "bucket", "node", "leading", n_blocks, block
    )
    return materialize(assignments)


def _report_tiles(dealt: DataFrame, find_links: Callable[[Tile], Pairs]) -> DataFrame:
    """Compare each bucket's `leading` blocks with all of its blocks and materialize the results."""
    tile_key = ["bucket", "low", "high"]

    def process_tiles(batches: Batches) -> Batches:
        for (bucket, low, high), rows in runs(batches, tile_key):
            block_ids = rows["block"].to_numpy()
            left = np.flatnonzero(block_ids == low)
            right = np.flatnonzero(block_ids == high)
            if len(rows) > 1 and len(left) and len(right):
                first, second = find_links(Tile(bucket, rows, left, right))
                if len(first):
                    yield _summarize_links(rows, first, second)

    n_tiles = F.when(F.col("block") < F.col("leading"), F.col("blocks")).otherwise(
        F.col("leading")
    )
    node_type = dealt.schema["node"].dataType.simpleString()
    return materialize(
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "leading", "other")
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key, "block", "node")
        .mapInArrow(process_tiles, f"node {node_type}, links long, anchor {node_type}")
    )


def _resolve_parents(pointers: DataFrame) -> DataFrame:
    """Return each node's `parent` and an `unsettled` flag for nodes that have not converged.

    A node has converged if it has one outgoing edge and no incoming edges, or only incoming edges.
    """
    endpoints = pointers.select(
        "root", F.posexplode(F.array("node", "root")).alias("is_target", "node")
    )
    n_roles = F.sum(1 - F.col("is_target")) + F.max("is_target")
    return endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), (n_roles > 1).alias("unsettled")
    )


def _summarize_links(
    rows: pa.RecordBatch, first: np.ndarray, second: np.ndarray
) -> pa.RecordBatch:
    size = len(rows)
    copies = rows["copies"].to_numpy()
    link_counts = np.bincount(first, copies[second], size) + np.bincount(
        second, copies[first], size
    )
    anchors = np.arange(size)
    while len(first):
        np.minimum.at(anchors, np.maximum(first, second), np.minimum(first, second))
        while (anchors != anchors[anchors]).any():
            anchors = anchors[anchors]
        is_unmerged = anchors[first] != anchors[second]
        first = anchors[first[is_unmerged]]
        second = anchors[second[is_unmerged]]
    linked_idx = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": rows["node"].take(linked_idx),
            "links": link_counts[linked_idx].astype(np.int64),
            "anchor": rows["node"].take(anchors[linked_idx]),
        }
    )
