"""Test embedding deduplication and nearest neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from crowdgauge.llm import routing
from crowdgauge.llm.embedding_dedup import LshTables, cluster_duplicate_embeddings
from crowdgauge.llm.neighbour_search import (
    SAMPLE_PER_PARTITION,
    build_index,
    compute_recall_by_probes,
    search,
)
from crowdgauge.llm.vectors import normalize_rows
from tests.llm.corpus import components, embeddings
from tests.rows import values

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
]


@pytest.mark.parametrize("vectors", [100, 100_000, 10_000_000])
def test_pairs_at_threshold_share_lsh_bucket_at_any_corpus_size(vectors):
    rng = np.random.default_rng(0)
    base, unrelated = (
        normalize_rows(rng.standard_normal((2000, 64))) for _ in range(2)
    )
    orthogonal = normalize_rows(
        unrelated - base * (base * unrelated).sum(axis=1, keepdims=True)
    )
    lsh = LshTables.sized_for(vectors, 0.9, 0.99, seed=0)
    base_buckets = lsh.buckets(base)
    near_duplicates = 0.9 * base + math.sqrt(0.19) * orthogonal
    assert (base_buckets == lsh.buckets(near_duplicates)).any(axis=1).mean() > 0.975
    assert (base_buckets == lsh.buckets(unrelated)).mean() * vectors < 600


def test_clusters_match_brute_force_with_split_bucket(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((150, 32))[np.maximum(rng.integers(-75, 150, 600), 0)]
    vectors = centres + rng.standard_normal((600, 32)) * rng.choice(
        [0, 0.1, 0.35], (600, 1)
    )
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    roots = components(range(600), zip(*np.nonzero(is_similar)))
    df = embeddings(spark, enumerate(vectors.tolist()))
    result = cluster_duplicate_embeddings(df, recall=0.999999, block_rows=50)
    assert values(result) == [
        (n, is_similar[n].sum() - 1, roots[n], roots[n] == n) for n in range(600)
    ]


def test_invalid_and_dissimilar_vectors_are_singletons(spark):
    linked = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, 0.0]),
        (22, [1e-320, 0.0]),
    ]
    singletons = [
        *enumerate(INVALID_EMBEDDINGS * 2),
        (23, [-1.0, 0.0]),
        (24, [1.0, 0.0, 0.0]),
    ]
    result = cluster_duplicate_embeddings(
        embeddings(spark, [*linked, *singletons, (None, [1.0, 0.0])])
    )
    expected = [(n, 3, 20, n == 20) for n, _ in linked] + [
        (n, 0, n, True) for n, _ in singletons
    ]
    assert values(result) == sorted(expected)


def test_graph_partitions_are_balanced_and_colocate_neighbours():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 16))[rng.integers(40, size=2000)]
    unit_vectors = normalize_rows(centres + 0.4 * rng.standard_normal((2000, 16)))
    neighbours = routing.build_knn_graph(unit_vectors)
    labels = routing.partition_graph(unit_vectors, neighbours, 10)
    assert np.bincount(labels) == pytest.approx([200] * 10, abs=21)
    assert (labels[neighbours] == labels[:, None]).mean() > 0.9
    assert (
        routing.fit_router(unit_vectors, 10).home(unit_vectors) == labels
    ).mean() > 0.85


@pytest.mark.parametrize("spread, most_probes", [(0.4, 3), (100, 11)])
def test_search_meets_target_recall_with_exact_scores(spark, spread, most_probes):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 24))[rng.integers(40, size=3000)]
    vectors += spread * rng.standard_normal(vectors.shape)
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    np.fill_diagonal(cosines, -np.inf)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, sample_size=1500)
    queries = df.filter("vec_id % 5 = 0")
    assert sum(index.sizes) == 3000 and len(index.sizes) == 14
    assert compute_recall_by_probes(index, queries, 5)[most_probes - 1] >= 0.97

    result = np.array(values(search(index, queries, 5, block_rows=100))).reshape(
        600, 5, 4
    )
    query_ids, ranks, neighbour_ids = result[..., :3].astype(int).transpose(2, 0, 1)
    scores = result[..., 3]
    assert (ranks == [1, 2, 3, 4, 5]).all() and (np.diff(scores) <= 0).all()
    np.testing.assert_allclose(scores, cosines[query_ids, neighbour_ids], atol=1e-14)
    assert (scores >= np.sort(cosines[::5])[:, -5, None] - 1e-14).mean() > 0.95


def test_two_level_routing_scans_smaller_fraction_of_larger_table(
    spark, record_property
):
    scan_fractions = []
    for count in (1_000, 16_000):
        rng = np.random.default_rng(0)
        vectors = rng.standard_normal((100, 16))[rng.integers(100, size=count)]
        vectors += 0.2 * rng.standard_normal(vectors.shape)
        df = embeddings(spark, enumerate(vectors.tolist()))
        query_ids = np.arange(0, count, 50)
        index = build_index(df, sample_size=384)
        queries = df.filter("vec_id % 50 = 0")
        probes = (
            int(np.searchsorted(compute_recall_by_probes(index, queries, 5), 0.97)) + 1
        )
        rankings = np.array(
            [*index.routers.rankings(pa.array(vectors[query_ids].tolist()))]
        )
        scan_fractions.append(
            np.array(index.sizes)[rankings[:, :probes]].sum(axis=1).mean() / count
        )

        nearest = np.argsort(
            -normalize_rows(vectors[query_ids]) @ normalize_rows(vectors).T
        )[:, 1:6]
        result = values(search(index, queries, 5, probes=probes), "query_id", "vec_id")
        recall = (
            sum(vec_id in nearest[query_id // 50] for query_id, vec_id in result)
            / nearest.size
        )
        record_property(
            f"{count} vectors", f"share {scan_fractions[-1]:.3f}, recall {recall:.3f}"
        )
        assert sum(index.sizes) == count and recall >= 0.9
    assert (
        len(index.sizes) > 2 * 384 // SAMPLE_PER_PARTITION
        and scan_fractions[1] < 0.7 * scan_fractions[0]
    )


def test_search_breaks_ties_among_duplicates_by_smallest_id(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((900, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    result = search(build_index(df), df.filter("vec_id IN (3, 600)"), 3, block_rows=40)
    assert [row[2] for row in values(result)] == [0, 6, 9, 0, 3, 6]


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [0.0, 2.0]),
        (12, [-3.0, 0.0]),
    ]
    df = embeddings(
        spark,
        [*enumerate(INVALID_EMBEDDINGS), *valid_rows, (13, [1.0]), (None, [1.0, 1.0])],
    )
    result = search(
        build_index(df, partitions=3), df.filter("vec_id <= 10"), 5, probes=1
    )
    assert values(result) == [(10, 1, 11, 0), (10, 2, 12, -1)]


def test_search_returns_nearest_neighbours_of_same_dimension(spark):
    rng = np.random.default_rng(0)
    vectors = [
        rng.standard_normal(dim) for dim in [8] * 300 + [5] * 150 + [3] * 3 + [2]
    ]
    df = embeddings(spark, enumerate(vector.tolist() for vector in vectors))
    expected = []
    for query_id in (0, 300, 450):
        candidate_ids = [
            n
            for n, v in enumerate(vectors)
            if len(v) == len(vectors[query_id]) and n != query_id
        ]
        cosines = (
            normalize_rows(np.array([vectors[n] for n in candidate_ids]))
            @ vectors[query_id]
        )
        expected += [
            (query_id, rank, candidate_ids[n])
            for rank, n in enumerate(np.argsort(-cosines)[:4], 1)
        ]
    queries = df.filter("vec_id IN (0, 300, 450, 453)").union(
        embeddings(spark, [(999, [1.0])])
    )
    assert (
        values(search(build_index(df), queries, 4), "query_id", "rank", "vec_id")
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_empty_or_single_row_input_has_no_matches(spark, rows):
    df = embeddings(spark, rows)
    assert search(build_index(df), df, 5).isEmpty()
    assert values(cluster_duplicate_embeddings(df)) == [(1, 0, 1, True)] * len(rows)
