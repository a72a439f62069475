"""The trie of the opening turns that conversations share, found by peeling them from the end.

The peeling starts at the greatest depth. At each depth, the conversations that end there are merged
with the nodes that survive from below, stripped of their last turn. Rows that have become equal are
one node, and as its children are known by then, so are the figures of its whole subtree.

A shuffle per depth would be one per turn of the longest conversation. So a round deals the rows by
their first `floor` turns, and tasks peel each such branch down to that depth. The floor is as low
as keeps every branch small, and a node with very many members or children is merged by an
aggregate.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdgauge.llm.batches import Batches, runs
from crowdgauge.llm.frames import map_batches, text_of
from crowdgauge.sources.folders import materialize

ROOT = ""
PARENT_SALTS = 1024
NODES_PER_BATCH = 10_000

_WORD = r"[^\x20\x09-\x0D]+"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PEELED = f"""node_id string, parent_id string, turn_id string, conv_id long, depth long,
    parent_conv_id long, {", ".join(f"{name} long" for name in _SUMS)},
    stripped array<struct<turn_id: string, words: long>>"""


@dataclass(frozen=True, eq=False)
class PrefixTrie:
    """The `nodes`, and in `ends` the `node_id` at which each `conv_id` ends.

    A node is a distinct sequence of `depth` first turns, and its members are the conversations that
    start with it. It has its `node_id`, its `parent_id`, the `turn_id` of its last turn, its
    smallest member `conv_id` and that of its parent, and counts its members in `n_convs` and its
    children in `n_children`. Over its subtree, itself included, `n_leaves` counts the childless
    nodes and `saved_tokens` the words that need not be processed again if each node is kept once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    max_branch: int = 256,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """The trie of all conversations in `turns`, whose ids are integers.

    `conversations` may list ids too; one without turns ends at the root. A task peels at most
    `max_branch` different paths at a time. Only a digest and a word count of each turn are
    shuffled, so the length of texts is of no concern.

    Turns are equal if their role and text are, where null is empty. A null turn number comes first.
    Rows that tie on it are in the order of their digests, and a repeated row is a further turn.
    Rows with a null id belong to no conversation. Without conversations there is not even a root.
    """
    described = _annotate_turns(turns, id_col, turn_col, role_col, text_col).drop(
        "role", "text"
    )
    if conversations is not None:
        listed = conversations.select(F.col(id_col).cast("long").alias("conv_id"))
        described = described.unionByName(listed, allowMissingColumns=True)
    turn = F.when(F.col("turn_id").isNotNull(), F.struct("turn", "turn_id", "words"))
    path = F.transform(
        F.sort_array(F.collect_list(turn)), lambda step: step.dropFields("turn")
    )
    by_conversation = described.dropna(subset="conv_id").groupBy("conv_id")
    paths = materialize(by_conversation.agg(path.alias("path")))

    last_node = F.aggregate(
        "path.turn_id", F.lit(ROOT), lambda node, t: F.md5(F.concat(node, t))
    )
    return PrefixTrie(
        _fill_parent_ids(
            reduce(DataFrame.union, _build_nodes_in_rounds(paths, max_branch))
        ),
        paths.select("conv_id", last_node.alias("node_id")),
    )


def get_distinct_turns(
    turns: DataFrame, *, role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The `role` and `text` behind each `turn_id`. With the trie, they restore the input."""
    spoken = turns.select(text_of(role_col).alias("role"), text_of(text_col))
    return spoken.select(_turn_id(), "role", "text").dropDuplicates(["turn_id"])


def _turn_id() -> Column:
    return F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("turn_id")


def _annotate_turns(
    turns: DataFrame, id_col: str, turn_col: str, *spoken: str
) -> DataFrame:
    return (
        turns.select(F.col(id_col).cast("long"), turn_col, *map(text_of, spoken))
        .toDF("conv_id", "turn", "role", "text")
        .select(
            "*",
            _turn_id(),
            F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"),
        )
    )


def _build_nodes_in_rounds(paths: DataFrame, max_branch: int) -> Iterator[DataFrame]:
    """The nodes of each round, the deepest first. The last round gives the root.

    In a round of a single depth every row is a branch of its own, so the rows need not be dealt.
    """
    tallies = {name: F.lit(int(name == "n_convs")) for name in _SUMS}
    totals = [
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUMS),
    ]
    parts = paths.withColumns(tallies)
    deepest = paths.select(F.max(F.size("path"))).first()[0] or 0
    while deepest >= 0:
        pending = materialize(parts.groupBy("path").agg(*totals))
        floor = _find_min_branch_depth(pending, deepest, max_branch)
        branches = pending.where(F.size("path") >= floor).select(
            "*", _branch_key(floor)
        )
        if floor < deepest:
            branches = branches.repartition("branch").sortWithinPartitions("branch")
        peeled = materialize(_peel(branches, floor))
        yield peeled.drop("stripped")
        survivors = peeled.where(F.col("depth") == floor).withColumns(
            {"path": F.col("stripped"), "n_children": F.lit(1)}
        )
        parts = pending.where(F.size("path") < floor).union(
            survivors.select(*pending.columns)
        )
        deepest = floor - 1


def _branch_key(floor: Column | int) -> Column:
    return F.xxhash64(F.slice("path", 1, floor)).alias("branch")


def _find_min_branch_depth(pending: DataFrame, deepest: int, max_branch: int) -> int:
    """A low depth at which no branch has over `max_branch` rows. Only the root is peeled to 0."""
    if deepest <= 1:
        return deepest
    steps = [1 << power for power in range(deepest.bit_length())]
    floors = sorted({*steps, *(deepest + 1 - step for step in steps)})
    crowded = (
        pending.withColumn("floor", F.explode(F.lit(floors[:-1])))
        .where(F.size("path") >= F.col("floor"))
        .groupBy("floor", _branch_key(F.col("floor")))
        .count()
        .where(F.col("count") > max_branch)
    )
    deepest_crowded = crowded.select(F.max("floor")).first()[0] or 0
    return min(floor for floor in floors if floor > deepest_crowded)


def _peel(branches: DataFrame, floor: int) -> DataFrame:
    schema = StructType.fromDDL(_PEELED)
    arrow_schema = to_arrow_schema(schema)

    def peel(batches: Batches) -> Batches:
        branches = (
            _build_branch_nodes(rows.to_pylist(), floor)
            for _, rows in runs(batches, ["branch"])
        )
        for nodes in itertools.batched(
            itertools.chain.from_iterable(branches), NODES_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(nodes, arrow_schema)

    return map_batches(branches, peel, schema)


@dataclass
class _NodeBuilder:
    """A node while it is gathered: a `path` that leads through it, with the `ids` along that."""

    path: list[dict]
    ids: list[str]
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def adopt(self, child: _NodeBuilder) -> None:
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens

    def count_itself(self, depth: int) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * (
            self.path[depth - 1]["words"] if depth else 0
        )

    def row(self, depth: int, **further) -> dict:
        return {
            "node_id": self.ids[depth],
            "parent_id": self.ids[depth - 1] if depth else None,
            "turn_id": self.path[depth - 1]["turn_id"] if depth else None,
            "depth": depth,
            **{name: getattr(self, name) for name in ("conv_id", *_SUMS)},
            **further,
        }


def _child_id(node_id: str, turn: dict) -> str:
    return hashlib.md5(
        f"{node_id}{turn['turn_id']}".encode(), usedforsecurity=False
    ).hexdigest()


def _build_branch_nodes(rows: Iterable[dict], floor: int) -> Iterator[dict]:
    """The nodes from `floor` down that some rows with distinct paths end in or lead through."""
    ended = defaultdict(list)
    for row in rows:
        ids = list(itertools.accumulate(row["path"], _child_id, initial=ROOT))
        ended[len(ids) - 1].append(
            _NodeBuilder(row["path"], ids, *map(row.get, ("conv_id", *_SUMS)))
        )

    survivors: list[_NodeBuilder] = []
    for depth in range(max(ended), floor - 1, -1):
        level = {node.ids[depth]: node for node in ended[depth]}
        for child in survivors:
            unseen = _NodeBuilder(child.path, child.ids, child.conv_id)
            level.setdefault(child.ids[depth], unseen).adopt(child)
        for child in survivors:
            yield child.row(depth + 1, parent_conv_id=level[child.ids[depth]].conv_id)
        survivors = list(level.values())
        for node in survivors:
            node.count_itself(depth)
    for node in survivors:
        yield node.row(floor, stripped=node.path[: floor - 1])


def _fill_parent_ids(nodes: DataFrame) -> DataFrame:
    """Fill in `parent_conv_id` where the parent was found in a later round.

    A parent can have most of all nodes as its children, so they fetch it in `PARENT_SALTS` groups.
    """
    is_open = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
    salt = F.pmod(F.hash("node_id"), F.lit(PARENT_SALTS))
    orphans = nodes.where(is_open).drop("parent_conv_id").withColumn("salt", salt)
    parents = nodes.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    fetched = orphans.select("parent_id", "salt").distinct().join(parents, "parent_id")
    return nodes.where(~is_open).unionByName(
        orphans.join(fetched, ["parent_id", "salt"]).drop("salt")
    )
