"""Approximate nearest neighbour search by cosine similarity, over learned partitions.

`build_index` assigns each vector to the partition that a learned router (see `routing`) ranks
highest. `search` routes each query to its top-ranked partitions and scores their vectors exactly.
`compute_recall_by_probes` measures recall against brute force for each number of probes. Cosine
similarity is undefined across dimensions, so each dimension has its own router and partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.llm.batches import Batches, lengths_to_offsets, runs
from crowdgauge.llm.frames import bounded_sample, hash_to_uniform
from crowdgauge.llm.routing import (
    NestedRouter,
    Router,
    fit_router,
    make_single_partition_router,
)
from crowdgauge.llm.vectors import (
    to_scaled_matrix,
    is_valid_vector,
    paired_cosine_similarity,
    normalize_rows,
)
from crowdgauge.sources.folders import materialize

SAMPLE_PER_PARTITION = 32
COSINES_PER_BATCH = 1 << 20
ROUNDING_TOLERANCE = 1e-12

_HITS_SCHEMA = "query_id long, id long, score double, partition int"
_STORED_ROW_MARKER = -1


class Routers:
    """One router per vector dimension, with partition ids numbered consecutively across routers."""

    def __init__(self, routers_by_dim: dict[int, Router | NestedRouter]) -> None:
        counts = [router.partitions for router in routers_by_dim.values()]
        self._by_length = routers_by_dim
        self._first = dict(zip(routers_by_dim, lengths_to_offsets(counts)))
        self.partitions = sum(counts)

    def rankings(
        self, vectors: pa.Array, only_home: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield each vector's partition ids in descending order of probability.

        With `only_home`, only the top partition is included. An unseen dimension has no partitions.
        """
        batch_size = max(
            1,
            len(vectors) if only_home else COSINES_PER_BATCH // max(self.partitions, 1),
        )
        for start in range(0, len(vectors), batch_size):
            yield from self._ranked(vectors.slice(start, batch_size), only_home)

    def _ranked(self, vectors: pa.Array, only_home: bool) -> list[np.ndarray]:
        rankings = [np.zeros(0, np.int32)] * len(vectors)
        for dim, rows in _by_length(vectors).items():
            if dim in self._by_length:
                router = self._by_length[dim]
                unit_vectors = normalize_rows(to_scaled_matrix(vectors.take(rows)))
                local_rankings = (
                    router.home(unit_vectors)[:, None]
                    if only_home
                    else router.ranking(unit_vectors)
                )
                for row, ranking in zip(
                    rows, (local_rankings + self._first[dim]).astype(np.int32)
                ):
                    rankings[row] = ranking
        return rankings


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """The indexed `rows` as `(id, vector, partition)`, their routers, and the partition sizes."""

    rows: DataFrame
    routers: Routers
    sizes: list[int]


def build_index(
    embeddings: DataFrame,
    *,
    sample_size: int = 16_384,
    partitions: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Train routers on at most `sample_size` vectors per dimension, then index all vectors.

    `partitions` defaults to `sqrt(n) / 4` for `n` vectors. If that leaves fewer than
    `SAMPLE_PER_PARTITION` sampled vectors per partition, the top-level router is trained with as
    many partitions as the sample supports. These are then subdivided by second-level routers, each
    trained on an executor from at most `sample_size` vectors. Ids must be integers.

    Rows are dropped if the id is null, or if the vector is null, empty or zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Empty input produces an index that returns no results.
    """
    vectors = materialize(_deduplicate_by_id(embeddings, id_col, vector_col))

    def build_router(dim: int, count: int) -> Router | NestedRouter:
        target_partitions = partitions or round(math.sqrt(count) / 4)
        outer_partitions = partitions or min(
            target_partitions, min(count, sample_size) // SAMPLE_PER_PARTITION
        )
        if outer_partitions <= 1:
            return make_single_partition_router(dim)
        dim_vectors = vectors.filter(F.size("vector") == dim)
        sample = bounded_sample(dim_vectors, sample_size, "id")
        unit_vectors = normalize_rows(
            to_scaled_matrix(sample.toArrow()["vector"].combine_chunks())
        )
        outer_router = fit_router(
            unit_vectors, min(outer_partitions, len(unit_vectors))
        )
        return (
            outer_router
            if outer_partitions == target_partitions
            else _fit_nested_router(
                dim_vectors, outer_router, count / target_partitions, sample_size
            )
        )

    dim_counts = sorted(vectors.groupBy(F.size("vector")).count().collect())
    routers = Routers({dim: build_router(dim, count) for dim, count in dim_counts})

    @F.arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*routers.rankings(batch, only_home=True)]))

    indexed_df = materialize(
        vectors.withColumn("partition", assign_partition("vector"))
    )
    sizes = dict(indexed_df.groupBy("partition").count().collect())
    return VectorIndex(
        indexed_df, routers, [sizes.get(n, 0) for n in range(routers.partitions or 1)]
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    probes: int | None = None,
    target_recall: float = 0.97,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `(query_id, rank, <id_col>, score)`.

    Each query scans its top `probes` partitions, or more if those hold fewer than `k` other
    vectors. `probes` defaults to the smallest value for which `compute_recall_by_probes` reaches
    `target_recall`. Large partitions are hashed into blocks of about `block_rows` rows, and their
    queries are replicated to every block.

    `score` is the exact cosine similarity. Ties are broken by the smaller id, and a query never
    matches its own id. Queries are filtered and deduplicated as in `build_index`. If none remain,
    the result is empty.
    """
    if probes is None:
        recalls = compute_recall_by_probes(
            index, queries, k, id_col=id_col, vector_col=vector_col
        )
        probes = int(np.searchsorted(recalls, target_recall)) + 1
    valid_queries = _deduplicate_by_id(queries, id_col, vector_col)
    routers = index.routers
    sizes = np.array(index.sizes)

    @F.arrow_udf("array<int>")
    def route(batch: pa.Array) -> pa.Array:
        probed_partitions = [
            ranking[: max(probes, (sizes[ranking].cumsum() <= k).sum() + 1)].copy()
            for ranking in routers.rankings(batch)
        ]
        return pa.array(probed_partitions, pa.list_(pa.int32()))

    def rerank(batches: Batches) -> Batches:
        indexed_rows, indexed_block_key = None, None
        for (*block_key, query_batch_id), rows in runs(
            batches, ["partition", "block", "turn"]
        ):
            if query_batch_id == _STORED_ROW_MARKER:
                indexed_rows, indexed_block_key = rows, block_key
            elif block_key == indexed_block_key:
                yield from _find_k_nearest(rows, indexed_rows, k)

    num_blocks = _lookup_by_partition(
        [max(1, math.ceil(size / block_rows)) for size in index.sizes]
    )
    num_query_batches = max(1, math.ceil(valid_queries.count() / block_rows))
    indexed_df = index.rows.withColumns(
        {"block": F.pmod(F.hash("id"), num_blocks), "turn": F.lit(_STORED_ROW_MARKER)}
    )
    routed_queries = (
        valid_queries.withColumn("partition", F.explode(route("vector")))
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn("turn", F.pmod(F.hash("id"), F.lit(num_query_batches)))
    )
    hits = (
        indexed_df.unionByName(routed_queries)
        .repartition("partition", "block")
        .sortWithinPartitions("partition", "block", "turn")
        .mapInArrow(rerank, _HITS_SCHEMA)
    )
    return _select_top_k(hits, k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def compute_recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    sample_size: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> np.ndarray:
    """Return recall@k for 1, 2, ... probes.

    Ground truth comes from a brute-force search of the index for at most `sample_size` queries.
    """
    valid_queries = _deduplicate_by_id(queries, id_col, vector_col)
    sample = bounded_sample(valid_queries, sample_size, "id").toArrow().sort_by("id")
    if not len(sample):
        return np.ones(len(index.sizes))
    sample = pa.concat_batches(sample.to_batches())

    def brute_force_search(batches: Batches) -> Batches:
        query_rows_by_dim = _by_length(sample["vector"])
        for batch in batches:
            for dim, rows in _by_length(batch["vector"]).items():
                if dim in query_rows_by_dim:
                    yield from _find_k_nearest(
                        sample.take(query_rows_by_dim[dim]), batch.take(rows), k
                    )

    ground_truth = _select_top_k(
        index.rows.mapInArrow(brute_force_search, _HITS_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    rankings = dict(
        zip(sample["id"].to_pylist(), index.routers.rankings(sample["vector"]))
    )
    probe_ranks = [
        np.argmax(rankings[hit["query_id"]] == hit["partition"])
        for hit in ground_truth.to_pylist()
    ]
    return np.bincount(probe_ranks, minlength=len(index.sizes)).cumsum() / len(
        ground_truth
    )


def _fit_nested_router(
    vectors: DataFrame,
    outer_router: Router,
    rows_per_partition: float,
    sample_size: int,
) -> NestedRouter:
    """Subdivide each outer partition in proportion to its size, training on a sample of its rows."""

    @F.arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(
            outer_router.home(normalize_rows(to_scaled_matrix(batch))), pa.int32()
        )

    assigned_df = materialize(
        vectors.withColumn("partition", assign_partition("vector"))
    )
    counts = dict(assigned_df.groupBy("partition").count().collect())
    sizes = [
        counts.get(partition_id, 0) for partition_id in range(outer_router.partitions)
    ]

    def fit_inner_routers(batches: Batches) -> Batches:
        for (partition_id,), rows in runs(batches, ["partition"]):
            unit_vectors = normalize_rows(
                to_scaled_matrix(rows["vector"][:sample_size])
            )
            target_partitions = round(sizes[partition_id] / rows_per_partition)
            if (
                num_partitions := min(
                    target_partitions, len(unit_vectors) // SAMPLE_PER_PARTITION
                )
            ) > 1:
                weights, biases = (
                    array.tolist() for array in fit_router(unit_vectors, num_partitions)
                )
                yield pa.record_batch(
                    [[partition_id], [weights], [biases]], ["n", "weights", "biases"]
                )

    router_params_df = (
        assigned_df.withColumn("draw", hash_to_uniform("id"))
        .filter(F.col("draw") * _lookup_by_partition(sizes) < sample_size)
        .repartition(outer_router.partitions, "partition")
        .sortWithinPartitions("partition", "draw", "id")
        .mapInArrow(
            fit_inner_routers,
            "n long, weights array<array<double>>, biases array<double>",
        )
    )
    inner_routers = [
        make_single_partition_router(len(outer_router.weights))
    ] * outer_router.partitions
    for partition_id, weights, biases in zip(*router_params_df.toArrow().columns):
        inner_routers[partition_id.as_py()] = Router(
            np.array(weights.as_py()), np.array(biases.as_py())
        )
    return NestedRouter(outer_router, inner_routers)


def _lookup_by_partition(values: Sequence[int]) -> Column:
    """Return `values[partition]` for each row.

    The values are encoded as a string so that the plan holds a single literal however many there are.
    """
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")[
        F.col("partition")
    ]


def _deduplicate_by_id(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = embeddings.select(F.col(id_col).cast("long"), vector_col).toDF("id", "vector")
    valid_df = df.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _by_length(vectors: pa.Array) -> dict[int, np.ndarray]:
    dims = pc.list_value_length(vectors).to_numpy()
    return {int(dim): np.flatnonzero(dims == dim) for dim in np.unique(dims)}


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _find_k_nearest(
    queries: pa.RecordBatch, indexed_rows: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's `k` nearest indexed rows, using a matrix product to select candidates."""
    ids = indexed_rows["id"].to_numpy()
    matrix = to_scaled_matrix(indexed_rows["vector"])
    unit_vectors = normalize_rows(matrix)
    kth = -min(k, len(indexed_rows))
    batch_size = max(1, COSINES_PER_BATCH // len(indexed_rows))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_ids = batch["id"].to_numpy()
        query_matrix = to_scaled_matrix(batch["vector"])
        non_self_mask = query_ids[:, None] != ids
        cosines = np.where(
            non_self_mask, normalize_rows(query_matrix) @ unit_vectors.T, -np.inf
        )
        threshold = (
            np.partition(cosines, kth, axis=1)[:, kth, None] - ROUNDING_TOLERANCE
        )
        query_idx, row_idx = np.nonzero(non_self_mask & (cosines >= threshold))

        scores = paired_cosine_similarity(query_matrix, matrix, query_idx, row_idx)
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "id": ids[row_idx[top_k]],
                "score": scores[top_k],
                "partition": indexed_rows["partition"].take(row_idx[top_k]),
            }
        )
