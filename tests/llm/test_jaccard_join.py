"""Test the Jaccard similarity join and its building blocks against brute-force results."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdgauge.llm import frames, links, signature_tree
from crowdgauge.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    build_overlap_bitsets,
)
from crowdgauge.llm.jaccard_join import drop_near_duplicates, jaccard_join
from crowdgauge.llm.links import find_components_in_tiles, connected_components
from tests.llm.corpus import components, documents, random_text
from tests.rows import values


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = itertools.combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], Fraction(str(threshold))
        )
    ]
    roots = components(range(len(shingle_sets)), edges)
    degrees = Counter(itertools.chain(*edges))
    return [
        (n, len(shingle_set), roots[n], degrees[n])
        for n, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
        words = words or ["ka"]
    return " ".join(words)


def generate_near_duplicate_texts():
    """Generate near-duplicates of varied length, a large cluster, a chain and a shared passage."""
    rng = random.Random(0)
    texts = [None, "", " \t\n", None, "One", "one", "one  two", "ONE\ftwo"]
    texts += ["É", "é", "a\xa0b", "a b"]
    for length in (3, 6, 12, 25, 60, 150, 900):
        for _ in range(3):
            original = random_text(rng, length)
            texts += [
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
                for _ in range(6)
            ]
    frequent_text = random_text(rng, 120)
    shared_passage = random_text(rng, 70)
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(0, 3)) for _ in range(150)
    ]
    texts += [
        f"{shared_passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    texts.append(random_text(rng, 100))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, block", [(3, 0.9, 1 << 18), (5, 0.8, 3000), (1, 0.3, 9000)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, block):
    texts = generate_near_duplicate_texts()
    docs = documents(spark, enumerate(texts))
    result = jaccard_join(
        docs, shingle_words=width, threshold=threshold, block_shingles=block
    )
    assert values(result) == brute_force_clusters(texts, width, threshold)


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    def make_text(start, count):
        return " ".join(f"w{number}" for number in range(start, start + count))

    rows = [
        (1, make_text(0, 9)),
        (2, make_text(0, 10)),
        (3, make_text(100, 89)),
        (4, make_text(100, 99)),
    ]
    rows += [(5, "twice"), (5, "twice"), (None, "twice"), (6, "this"), (6, "that")]
    # These long texts only start to overlap after several thousand words.
    rows += [(7, make_text(1000, 200_000)), (8, make_text(9000, 192_000))]
    assert values(
        jaccard_join(documents(spark, rows), shingle_words=1, threshold=0.9)
    ) == [
        (1, 9, 1, 1),
        (2, 10, 1, 1),
        (3, 89, 3, 0),
        (4, 99, 4, 0),
        *[(5, 1, 5, 1)] * 2,
        *[(6, 1, 6, 0)] * 2,
        (7, 200_000, 7, 1),
        (8, 192_000, 7, 1),
    ]


@pytest.mark.parametrize(
    "operator, width, threshold, own",
    [(jaccard_join, 3, 0.9, 20), (drop_near_duplicates, 5, 0.8, 33)],
)
def test_pages_sharing_a_template_avoid_pairwise_comparison(
    spark, monkeypatch, operator, width, threshold, own
):
    template = " ".join(f"t{n}" for n in range(180))
    texts = [
        " ".join([template, *(f"p{page}w{n}" for n in range(own))])
        for page in range(300)
    ]
    texts += [f"{texts[0]} more", " ".join(texts[1].split()[:-3])]
    original_report_tiles = links._report_tiles
    shuffled_row_counts = []

    def spy_report_tiles(blocked_df, find_links):
        shuffled_row_counts.append(
            blocked_df.selectExpr("sum(IF(block < leading, blocks, leading))").first()[
                0
            ]
        )
        return original_report_tiles(blocked_df, find_links)

    monkeypatch.setattr(links, "_report_tiles", spy_report_tiles)
    docs = documents(spark, enumerate(texts))
    expected = brute_force_clusters(texts, width, threshold)
    result = operator(
        docs, shingle_words=width, threshold=threshold, block_shingles=2000
    )
    if operator is jaccard_join:
        assert values(result) == expected
    else:
        assert (
            values(result, "doc_id")
            == sorted({row[2] for row in expected})
            == list(range(300))
        )
    assert sum(shuffled_row_counts) < 3 * len(texts)


@pytest.mark.parametrize("broadcast_keys", [frames.BROADCAST_KEYS, -1])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", broadcast_keys)
    text = random_text(random.Random(0), 200)
    expected_rows = [
        (2, text + " more"),
        (4, None),
        (5, ""),
        (6, "twice"),
        (8, "alone"),
        (None, text),
    ]
    docs = documents(
        spark, [(3, text), (6, "twice"), (7, text.upper()), *expected_rows]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df) == values(documents(spark, expected_rows))


def test_deduplication_with_small_blocks_matches_brute_force(spark):
    texts = generate_near_duplicate_texts()
    deduped_df = drop_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=600
    )
    roots = {root for _, _, root, _ in brute_force_clusters(texts, 5, 0.8)}
    assert values(deduped_df, "doc_id") == sorted(roots)


def test_large_component_needs_few_tiles_and_includes_outliers(spark):
    # 1-D points link within distance 1: a dense cluster, an attached chain, and a distant pair.
    points = [0] * 2000 + [1, 2, 3, 4, 50, 51, 99]
    members = spark.createDataFrame(list(enumerate(points)), "node long, point long")
    members = members.withColumns({"bucket": F.lit(7), "copies": F.lit(1)})
    tile_count = spark.sparkContext.accumulator(0)

    def find_links(tile):
        tile_count.add(1)
        coords = tile.members["point"].to_numpy()
        is_near = np.abs(coords[tile.left, None] - coords[tile.right]) <= 1
        left_idx, right_idx = np.nonzero(is_near & (tile.left[:, None] < tile.right))
        return tile.left[left_idx], tile.right[right_idx]

    roots = dict(values(find_components_in_tiles(members, F.lit(1), 20, find_links)))
    assert roots == dict.fromkeys(range(1, 2004), 0) | {2005: 2004}
    assert tile_count.value <= 2 * len(points) / 20 + 3


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def to_ragged_array(token_sets):
    return np.concatenate(
        [sorted(tokens) for tokens in token_sets]
    ), lengths_to_offsets([len(tokens) for tokens in token_sets])


@pytest.mark.parametrize("split", [0, 1, 37, 99])
@pytest.mark.parametrize("bits_per_token", [0, 1, 16])
def test_signature_tree_finds_all_pairs_despite_bitmap_collisions(
    monkeypatch, split, bits_per_token
):
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", bits_per_token)
    rng = random.Random(split)
    threshold = Fraction(4, 5)
    bases = [rng.sample(range(2000), size) for size in (2, 10, 50, 50, 300)]
    sampled_bases = rng.choices(bases, k=100)
    token_sets = [
        {n for n in base if rng.random() < 0.9} | {base[0]} for base in sampled_bases
    ]
    result = signature_tree.find_similar_pairs(
        *to_ragged_array(token_sets), split, threshold
    )
    pairs = [(a, b) for a in range(split or 100) for b in range(max(split, a + 1), 100)]
    expected = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(token_sets[a], token_sets[b], threshold)
    ]
    assert sorted(zip(np.minimum(*result), np.maximum(*result))) == expected


def test_tree_traversal_prunes_most_pairs(monkeypatch):
    tokens, offsets = to_ragged_array(
        [range(n // 2 * 20, n // 2 * 20 + 20) for n in range(1024)]
    )
    monkeypatch.setattr(signature_tree, "BITS_PER_TOKEN", 512)
    bitsets = build_overlap_bitsets(tokens, offsets_to_parent_indices(offsets), 1024)
    levels = signature_tree.build_levels(bitsets, np.diff(offsets), 0)
    comparison_counts = []
    original_may_link = signature_tree.TreeLevel.may_link

    def spy_may_link(level, left, right, threshold):
        comparison_counts.append(len(left))
        return original_may_link(level, left, right, threshold)

    monkeypatch.setattr(signature_tree.TreeLevel, "may_link", spy_may_link)
    candidate_pairs = signature_tree.iter_candidate_leaf_pairs(levels, Fraction(9, 10))
    assert sum((left != right).sum() for left, right in candidate_pairs) == 512
    assert sum(comparison_counts) < 0.01 * 1024**2 / 2


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = list(range(300))
    random.Random(0).shuffle(nodes)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *[(nodes[60], node) for node in nodes[60:]],
    ]
    result = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    expected = components(nodes, edges)
    assert dict(values(result)) == {
        node: root for node, root in expected.items() if node != root
    }
