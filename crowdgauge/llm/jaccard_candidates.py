"""Partition shingle sets into small candidate groups without separating any similar pair.

1. *Prefix filtering* prunes most sets without storing them. Shingles are ordered globally, with
   common ones last. At most `max_diff` of a set's shingles can be missing from a similar set, so
   the first `k` shared shingles lie within the first `max_diff + k` of both. A set with too few of
   those in other prefixes has no match.
2. *Partition filtering* separates the remaining sets, even in a corpus so large that most
   individual shingles recur. Shingles are hashed into more parts than two similar sets can differ
   in, so similar sets have identical parts, including a rare one. Sets connected by such parts
   form a group.
3. *Unique shingles*, which occur in no other set, bound a set's overlap. Pages built from one
   template form one large group, but if each has enough unique shingles, no pair is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.llm.batches import Batches, rebatch_by_bytes, hash_columns
from crowdgauge.llm.frames import (
    broadcast_if_small,
    compute_text_features,
    map_batches,
    approx_top_k,
)
from crowdgauge.llm.links import connected_components
from crowdgauge.llm.shingles import compute_shingle_sets
from crowdgauge.sources.folders import materialize

MAX_COMMON_SHINGLES = 1 << 18
COMMON_SHINGLE_TABLE_SIZE = 1 << 23


def summarize_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize each row's `n_shingles`, `fingerprint` and the rare shingles of its `prefix`.

    A set can only match if at least `needed` of those shingles occur in another set's prefix.
    """
    is_common = _build_common_shingle_table(texts, shingle_words)

    def prefix_overlap(size: int) -> int:
        return min(
            _max_set_difference(size, threshold) // 2 + 1,
            size - _max_set_difference(size, threshold),
        )

    def summarize_set(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        max_diff = _max_set_difference(len(shingles), threshold)
        prefix_length = max_diff + prefix_overlap(size)
        rare = shingles[~is_common[shingles % COMMON_SHINGLE_TABLE_SIZE]][
            :prefix_length
        ].view(np.int64)
        min_overlap = prefix_overlap(size - max_diff) - (prefix_length - len(rare))
        return (
            size,
            xxhash.xxh3_128_digest(shingles),
            rare,
            min_overlap,
            len(rare) < prefix_length,
        )

    def compute_features(batch: pa.Array) -> list:
        return list(
            zip(*map(summarize_set, compute_shingle_sets(batch, shingle_words)))
        )

    schema = "n_shingles long, fingerprint binary, prefix array<long>, needed int, has_all_rare boolean"
    return materialize(
        compute_text_features(texts, "node", "text", schema, compute_features)
    )


def build_candidate_groups(
    texts: DataFrame,
    sets: DataFrame,
    classes: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return `(bucket, node, copies, n_shingles, shingles, aloof)` for classes that may match.

    The symmetric difference of two similar sets is at most `(1 - threshold) / threshold` times
    their intersection. A set is flagged `aloof` if its unique shingles exceed half of that bound,
    so two flagged sets can never match.
    """

    def compute_features(batch: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        splits = [
            list(partition_shingles(shingles, threshold)) for shingles in shingle_sets
        ]
        return [
            map(len, shingle_sets),
            [shingles.view(np.int64) for shingles in shingle_sets],
            splits,
        ]

    candidates = broadcast_if_small(_filter_by_shared_prefix(sets, classes))
    candidate_texts = texts.join(candidates, "node").dropDuplicates(["node"])
    keyed_texts = candidate_texts.select(
        F.struct(*candidates.columns).alias("key"), "text"
    )
    schema = (
        "n_shingles long, shingles array<long>, "
        "splits array<struct<band: long, spare: long, parts: array<long>>>"
    )
    full_sets = compute_text_features(
        keyed_texts, "key", "text", schema, compute_features
    )
    full_sets = materialize(full_sets.select("key.*", *full_sets.columns[1:]))

    components = connected_components(_build_rare_part_edges(full_sets))
    groups = components.union(components.select("root", "root").distinct()).toDF(
        "set_key", "bucket"
    )
    members = full_sets.join(broadcast_if_small(materialize(groups)), "set_key")
    diff_bound = (F.col("n_shingles") - F.col("own")) * (
        threshold.denominator - threshold.numerator
    )
    skip_mutual_pairs = (2 * threshold.numerator * F.col("own") > diff_bound).alias(
        "aloof"
    )
    return members.select(
        "bucket", "node", "copies", "n_shingles", "shingles", skip_mutual_pairs
    )


def partition_shingles(shingles: np.ndarray, threshold: Fraction) -> Iterator[tuple]:
    """Yield `(band, spare, part hashes)` for each size band that may hold a smaller similar set.

    Two similar sets are both partitioned for the size band of the smaller one. If each skips its
    `spare` most frequent parts, under any consistent ordering, they still share at least one part.
    """

    def max_symmetric_diff(size: int) -> int:
        return math.floor(size * (1 - threshold) / threshold)

    size, band_min = len(shingles), 1
    while band_min <= size:
        band_max = band_min * 3 // 2
        if band_max >= size - _max_set_difference(size, threshold):
            n_parts = max_symmetric_diff(band_max) * 3 // 2 + 2
            parts = hash_columns(
                [np.arange(n_parts), np.full(n_parts, band_min)], n_parts
            )
            np.add.at(parts, (shingles % n_parts).astype(np.intp), shingles)
            yield band_min, n_parts - max_symmetric_diff(
                min(size, band_max)
            ) - 1, parts.view(np.int64)
        band_min = band_max + 1


def _max_set_difference(size: int, threshold: Fraction) -> int:
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def _set_key() -> Column:
    """Return a compact hash key for a set. A collision only produces extra candidates."""
    return F.xxhash64("fingerprint").alias("set_key")


def _build_common_shingle_table(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a fixed-size lookup table that flags the hashes of common shingles.

    It records the shingles that most often occur in three or more texts of a batch. The table only
    affects shingle order: any table yields the same links, but a good one yields fewer candidates.
    """

    def count_repeated_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            shingles = np.concatenate(
                compute_shingle_sets(batch["text"], shingle_words)
            )
            shingles, counts = np.unique(shingles, return_counts=True)
            slots = (shingles[counts > 2] % COMMON_SHINGLE_TABLE_SIZE).astype(np.int64)
            yield pa.record_batch({"slot": slots, "n": counts[counts > 2]})

    batch_counts = map_batches(
        texts.select("text"), count_repeated_shingles, "slot long, n long"
    )
    counts = materialize(batch_counts.groupBy("slot").agg(F.sum("n").alias("n")))
    common_slots = approx_top_k(counts, MAX_COMMON_SHINGLES, "slot").toArrow()
    is_common = np.zeros(COMMON_SHINGLE_TABLE_SIZE, bool)
    is_common[common_slots["slot"].to_numpy()] = True
    return is_common


def _filter_by_shared_prefix(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Return `(node, copies, set_key, own)` for classes with enough prefix overlap with others.

    If a prefix contains all of its set's rare shingles, `own` counts those that occur in no other
    prefix, and therefore in no other such set. Otherwise it is 0.
    """
    unique_counts = (
        sets.select(_set_key(), F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last_holder"))
        .filter("set_key = last_holder")
        .groupBy("set_key")
        .agg(F.count("*").alias("own"))
    )
    return materialize(
        classes.select("*", _set_key())
        .join(unique_counts, "set_key", "left")
        .fillna(0, "own")
        .filter("n_rare - own >= needed")
        .selectExpr("node", "copies", "set_key", "IF(has_all_rare, own, 0) AS own")
    )


def _build_rare_part_edges(sets: DataFrame) -> DataFrame:
    """Build edges from each set to the smallest `set_key` containing each of its shared parts.

    The `spare` most frequent parts of each set and band are skipped.
    """
    parts = sets.select("set_key", F.inline("splits")).select(
        "set_key", "band", "spare", F.explode("parts").alias("part")
    )
    shared_parts = materialize(
        parts.groupBy("part")
        .agg(F.count("*").alias("holders"), F.min("set_key").alias("first_holder"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("set_key", "band").orderBy(
        F.desc("holders"), "part"
    )
    return (
        parts.join(shared_parts.hint("merge"), "part")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank > spare")
        .select("set_key", "first_holder")
    )
