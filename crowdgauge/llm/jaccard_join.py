"""Exact Jaccard similarity self-join of documents on their word shingles.

The join is a dual traversal of signature trees (`signature_tree`). A single tree over the whole
corpus would prune nothing near its root, where all bits are set, so the corpus is first partitioned
into many small trees without separating any similar pair (`jaccard_candidates`). Documents with
identical sets are compared once. Shingles are identified by 64-bit hashes, sets by 128-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.batches import to_ragged_array
from crowdgauge.llm.frames import broadcast_if_small, row_key, text_of
from crowdgauge.llm.jaccard_candidates import (
    build_candidate_groups,
    summarize_shingle_sets,
)
from crowdgauge.llm.links import (
    Pairs,
    Tile,
    find_components_in_tiles,
    summarize_class_links,
    find_links_in_tiles,
)
from crowdgauge.llm.signature_tree import find_similar_pairs
from crowdgauge.sources.folders import materialize

BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 1024


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `n_shingles`, `component_id` and `n_links`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`, evaluated in integer arithmetic. `n_links` counts the other directly linked rows,
    and `component_id` is the smallest id in the connected component. There are no false negatives.
    A task holds about twice `block_shingles` shingles at a time, however many documents are similar.

    Null texts and texts without words have no shingles and no links. Long texts are not truncated.
    Duplicate rows are treated like any other copy, and rows that share only an id are distinct
    documents. Rows with a null id are dropped, and empty input produces empty output.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    linked = _link(texts, shingle_words, threshold, block_shingles, count_links=True)
    return linked.select(
        F.col("node.id").alias(id_col),
        "n_shingles",
        F.col("root.id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, unchanged.

    Links are not counted here, so near-duplicates in a large group are compared only until they are
    known to be in the same component.

    Exact duplicate rows are kept once. Rows with no words or a null id match nothing and are kept.
    """
    texts = _select_keyed_texts(docs, id_col, text_col)
    linked = _link(texts, shingle_words, threshold, block_shingles, count_links=False)
    duplicates = materialize(
        linked.groupBy("node", (F.col("node") == F.col("root")).alias("is_root"))
        .count()
        .filter(~F.col("is_root") | (F.col("count") > 1))
    )
    rows = docs.select(
        F.struct("*").alias("row"), row_key(id_col, text_of(text_col)).alias("node")
    )
    unique_rows = rows.join(
        broadcast_if_small(duplicates.select("node")), "node", "left_anti"
    )
    duplicate_roots = rows.join(
        broadcast_if_small(duplicates.filter("is_root").select("node")), "node", "semi"
    )
    return unique_rows.unionByName(duplicate_roots.dropDuplicates(["node"])).select(
        "row.*"
    )


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.filter(F.col(id_col).isNotNull()).select(
        row_key(id_col, text_of(text_col)).alias("node"), text_of(text_col)
    )


def _link(
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    block_shingles: int,
    *,
    count_links: bool,
) -> DataFrame:
    """Return each row's `node`, `n_shingles` and component `root`.

    If `count_links` is set, also return `n_links`, which is null for rows without words.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sets = summarize_shingle_sets(texts, shingle_words, ratio)
    classes = materialize(
        sets.filter("n_shingles > 0")
        .groupBy(
            "fingerprint", "needed", "has_all_rare", F.size("prefix").alias("n_rare")
        )
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    )

    def find_links(tile: Tile) -> Pairs:
        return find_similar_pairs(
            *to_ragged_array(tile.members["shingles"]), int(tile.right[0]), ratio
        )

    members = build_candidate_groups(texts, sets, classes, shingle_words, ratio)
    weight = F.greatest("n_shingles", F.lit(block_shingles // BLOCK_SETS))
    tile_args = members, weight, block_shingles, find_links
    root = F.coalesce("root", "node").alias("root")
    if count_links:
        components = summarize_class_links(classes, find_links_in_tiles(*tile_args))
    else:
        components = classes.join(
            find_components_in_tiles(*tile_args), "node", "left"
        ).select("fingerprint", root)
    return sets.join(components, "fingerprint", "left").withColumn("root", root)
