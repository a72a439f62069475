"""Compare the prefix trie with a brute-force reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crowdgauge.llm import prefix_trie
from crowdgauge.llm.digests import sha256_concat_by_key
from crowdgauge.llm.prefix_trie import build_prefix_trie, get_distinct_turns
from tests.llm.corpus import conversation_turns, table
from tests.rows import values

NODE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def brute_force_trie(conversations):
    """Return each node's `NODE_COLUMNS` values and the IDs of the conversations ending there.

    `conversations` maps each conversation ID to a list of `(role, text)` turns.
    """
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(len, ids_by_prefix):
        children[node[:-1]].add(node)
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [node]
        for descendant in subtree:
            subtree.extend(children[descendant])
        saved_tokens = sum(
            (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode().split())
            for n in subtree
            if n
        )
        n_leaves = sum(not children[descendant] for descendant in subtree)
        parent_conv_id = ids_by_prefix[node[:-1]][0] if node else None
        terminal_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        ]
        counts = len(ids), len(children[node]), n_leaves, saved_tokens
        rows.append((ids[0], len(node), parent_conv_id, *counts, terminal_ids))
    return sorted(rows)


def to_turns_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return conversation_turns(spark, random.Random(0).sample(rows, len(rows)))


def assert_trie_matches_reference(trie, conversations):
    assert values(trie.nodes, *NODE_COLUMNS) == [
        row[:-1] for row in brute_force_trie(conversations)
    ]


@pytest.mark.parametrize("max_branch", [4, 1000])
def test_nodes_match_brute_force_trie(spark, max_branch):
    rng = random.Random(max_branch)
    sample_turns = [
        ("user", "Hi there"),
        ("assistant", "Hi there"),
        ("user", " a\tb c\n"),
        ("", ""),
    ]
    conversations = {
        conv_id: rng.choices(sample_turns, k=rng.randint(1, 6))
        for conv_id in range(-20, 130)
    }
    conversations |= {
        conv_id: [sample_turns[0]] * 300 + rng.choices(sample_turns, k=2)
        for conv_id in (200, 201, 202)
    }
    trie = build_prefix_trie(to_turns_df(spark, conversations), max_branch=max_branch)
    assert_trie_matches_reference(trie, conversations)


def test_shared_prefix_does_not_cause_task_skew(spark, monkeypatch):
    shared_prefix = [("system", f"Rule {n}.") for n in range(5)]
    conversations = {
        conv_id: [*shared_prefix, ("user", f"Q{conv_id % 150}"), ("a", "A")]
        for conv_id in range(450)
    }
    original_peel = prefix_trie._peel
    max_group_sizes = []

    def peel_spy(pending, floor):
        max_group_sizes.append(
            max(values(pending.groupBy(F.slice("path", 1, floor)).count(), "count"))
        )
        return original_peel(pending, floor)

    monkeypatch.setattr(prefix_trie, "_peel", peel_spy)
    trie = build_prefix_trie(to_turns_df(spark, conversations), max_branch=10)
    assert_trie_matches_reference(trie, conversations)
    assert len(max_group_sizes) == 3 and max(max_group_sizes) <= 10


def test_conversations_round_trip_through_trie(spark):
    conversations = {
        1: [("u", "a"), ("a", "b")],
        2: [("u", "a")],
        3: [("u:1", ""), ("u", "1:")],
    }
    turns = to_turns_df(spark, conversations)
    trie = build_prefix_trie(turns)
    nodes_with_text_df = trie.nodes.join(get_distinct_turns(turns), "turn_id")
    nodes = {row.node_id: row for row in nodes_with_text_df.collect()}

    def reconstruct_turns(node_id):
        node = nodes.get(node_id)
        return (
            [*reconstruct_turns(node.parent_id), (node.role, node.text)] if node else []
        )

    assert {
        conv_id: reconstruct_turns(node_id) for conv_id, node_id in trie.ends.collect()
    } == conversations


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (1, 5, "u", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        *[(2, 1, "u", long_text)] * 2,
    ]
    rows += [(None, 0, "u", "lost"), (3, 0, "u", "x"), (3, 0, "u", "y")]
    rows += [(4, 9, "u", "y"), (4, 9, "u", "x")]
    conv_ids_df = table(spark, [(0,), (1,), (None,), (0,)], "conv_id long")
    tied_turns = [("u", "x"), ("u", "y")]
    assert_trie_matches_reference(
        build_prefix_trie(conversation_turns(spark, rows), conv_ids_df),
        {
            0: [],
            1: [("", ""), ("u", long_text)],
            2: [("", ""), *[("u", long_text)] * 2],
            3: tied_turns,
            4: tied_turns,
        },
    )


def test_empty_table_returns_empty_trie(spark):
    trie = build_prefix_trie(conversation_turns(spark, []))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()


def test_large_group_digest_matches_sha256_of_concatenated_items(spark):
    groups = {False: range(-3000, 3000), True: [3000]}
    df = spark.range(-3000, 3001, numPartitions=3).withColumn(
        "last", F.col("id") == 3000
    )
    assert values(sha256_concat_by_key(df, "last", "id", F.col("id"), ",")) == [
        (key, hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        for key, ids in groups.items()
    ]
