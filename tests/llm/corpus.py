"""Helpers for building small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate and result columns.
CLASHING_NAMES = (
    "id",
    "key",
    "node",
    "row",
    "root",
    "bucket",
    "group",
    "draw",
    "copy",
    "copies",
    "count",
    "word",
    "score",
    "rank",
    "rate",
    "start",
    "length",
    "host",
    "findings",
    "blob_id",
    "vector",
    "partition",
    "rejected",
    "n_links",
    "n_tokens",
    "component_id",
    "path",
    "depth",
    "section",
    "place",
    "version",
    "spans",
    "anchor",
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that collide with operator columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    extra_cols = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_cols, F.lit("extra")))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "vec_id long, embedding array<double>")


def conversation_turns(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate `num_words` random words, each made of one to four of the given syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def components(ids: Sequence[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_by_node = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
