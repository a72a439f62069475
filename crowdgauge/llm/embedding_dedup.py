"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with cosine similarity `c` are `sqrt(2 - 2c)` apart. Each hash projects a unit vector
onto a Gaussian direction, adds a random offset and quantizes the result to a cell; several hashes
form one table's bucket key. Vectors that share a bucket in any table are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.batches import hash_columns
from crowdgauge.llm.frames import row_key
from crowdgauge.llm.links import Pairs, Tile, summarize_class_links, find_links_in_tiles
from crowdgauge.llm.vectors import (
    to_scaled_matrix,
    is_valid_vector,
    paired_cosine_similarity,
    normalize_rows,
)
from crowdgauge.sources.folders import materialize

CELL_WIDTH_IN_RADII = 4.0
MAX_FALSE_CANDIDATES_PER_BUCKET = 512
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LshTables:
    """`tables` LSH tables, each with `hashes` projections quantized to cells of width `cell`."""

    tables: int
    hashes: int
    cell: float
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> LshTables:
        """Choose enough hashes to limit false candidates and enough tables to reach `recall`."""
        radius = max(math.sqrt(2 - 2 * threshold), 0.01)
        cell = CELL_WIDTH_IN_RADII * radius
        p_near = collision_probability(radius, cell)
        p_far = collision_probability(math.sqrt(2), cell)
        n_hashes = max(
            2,
            math.ceil(
                math.log(MAX_FALSE_CANDIDATES_PER_BUCKET / max(n_vectors, 1), p_far)
            ),
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**n_hashes)), n_hashes, cell, seed
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each unit vector (rows) in each table (columns)."""
        n_rows, dimensions = unit_vectors.shape
        directions, shifts = self._projections(dimensions)
        # Fixed-point rounding makes the products exact, so buckets are the same on every machine.
        cells = np.floor(
            np.rint(unit_vectors * 2**24) @ directions / (2**36 * self.cell) + shifts
        )
        table_ids = np.tile(np.arange(self.tables) + (dimensions << 32), n_rows)
        columns = [table_ids, *cells.astype(np.int64).reshape(-1, self.hashes).T]
        return (
            hash_columns(columns, len(table_ids))
            .view(np.int64)
            .reshape(n_rows, self.tables)
        )

    def _projections(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng(self.seed)
            n_projections = self.tables * self.hashes
            directions = np.rint(
                rng.standard_normal((dimensions, n_projections)) * 2**12
            )
            self._drawn[dimensions] = directions, rng.random(n_projections)
        return self._drawn[dimensions]


def collision_probability(distance: float, cell_width: float) -> float:
    """Return the probability that one hash maps two points `distance` apart to the same cell."""
    ratio = cell_width / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_rows: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning each vector's id, `n_links`, `component_id` and `kept`.

    Vectors are linked if they share a bucket and their cosine similarity is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall` regardless of table size, and
    closer pairs with higher probability. `component_id` is the smallest id in the connected
    component, and that row is marked `kept`. Identical vectors are deduplicated before comparison,
    and each task holds about twice `block_rows` vectors in memory at a time.

    Vectors that are null, empty, zero or contain a null or non-finite element are never linked, nor
    are vectors of different lengths. Repeated rows are treated like any other duplicate. Rows with
    a null id are dropped, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    vector = F.col(vector_col)
    fingerprint = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")
    )
    rows = embeddings.filter(F.col(id_col).isNotNull()).select(
        row_key(id_col, vector).alias("node"),
        vector.alias("vector"),
        F.when(is_valid_vector(vector), fingerprint).alias("fingerprint"),
    )
    lsh = LshTables.sized_for(rows.count(), threshold, recall, seed)

    @F.arrow_udf("array<long>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        buckets = np.zeros((len(vectors), lsh.tables), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for chunk in np.array_split(indices, math.ceil(len(indices) / block_rows)):
                buckets[chunk] = lsh.buckets(
                    normalize_rows(to_scaled_matrix(vectors.take(chunk)))
                )
        return pa.array(list(buckets), pa.list_(pa.int64()))

    distinct_vectors = materialize(
        rows.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumn("buckets", assign_buckets("vector"))
    )
    members = distinct_vectors.select(
        "node", "copies", "vector", F.explode("buckets").alias("bucket")
    )
    tile_links = find_links_in_tiles(
        members,
        F.lit(1),
        block_rows,
        lambda tile: _find_similar_pairs(tile, lsh, threshold),
    )
    node_id = F.col("node.id")
    component_id = F.coalesce("root.id", "node.id")
    return rows.join(
        summarize_class_links(distinct_vectors, tile_links), "fingerprint", "left"
    ).select(
        node_id.alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (node_id == component_id).alias("kept"),
    )


def _find_similar_pairs(tile: Tile, lsh: LshTables, threshold: float) -> Pairs:
    matrix = to_scaled_matrix(tile.members["vector"])
    unit_vectors = normalize_rows(matrix)
    cosines = unit_vectors[tile.left] @ unit_vectors[tile.right].T
    is_candidate = (cosines >= threshold - ROUNDING_TOLERANCE) & (
        tile.left[:, None] < tile.right
    )
    row_indices, col_indices = np.nonzero(is_candidate)
    left = tile.left[row_indices]
    right = tile.right[col_indices]
    cosines = cosines[is_candidate]
    if not len(left):
        return left, right

    borderline = cosines < threshold + ROUNDING_TOLERANCE
    cosines[borderline] = paired_cosine_similarity(
        matrix, matrix, left[borderline], right[borderline]
    )
    is_match = cosines >= threshold
    offsets = np.arange(len(unit_vectors) + 1) * lsh.tables
    return tile.own_pairs(
        (left[is_match], right[is_match]), lsh.buckets(unit_vectors).ravel(), offsets
    )
