"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crowdgauge.llm.batches import BATCH_BYTES, Batches, rebatch_by_bytes
from crowdgauge.sources.folders import finished_step, materialize

BROADCAST_KEYS = 1_000_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: str) -> Column:
    """Return `column` as valid UTF-8 aliased to `text`, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key(id_col: str, content: Column) -> Column:
    """Build a row key that sorts by id and uses a content hash to distinguish duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(content).alias("content"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of fixed-width keys if small, else hint a sort-merge join."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys.hint("merge")


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53


def approx_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample about `size` rows (all if there are fewer) by hashing `keys`, without a shuffle."""
    return df.where(hash_to_uniform(*keys) < size / max(df.count(), 1))


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most `size` rows by hashing `keys`, so partitioning does not affect the result."""
    return (
        approx_sample(df, 2 * size, *keys)
        .orderBy(hash_to_uniform(*keys), *keys)
        .limit(size)
    )


def approx_top_k(
    counts: DataFrame, limit: int, key: str, group_col: str | None = None
) -> DataFrame:
    """Return at most `limit` rows of a materialized table, with approximately the highest `n`.

    Each value of `group_col` gets an equal quota. A sort would send `limit` rows from every
    partition through one task, so rows are binned into bands by count and whole bands are kept.
    """
    band = F.floor(F.log2("n") * 4) * 64 + F.pmod(F.hash(key), 64)
    group = F.col(group_col) if group_col else F.lit("")
    histogram = (
        counts.groupBy(group.alias("group"), band.alias("band")).count().collect()
    )
    quota = limit // max(1, len({row.group for row in histogram}))
    running_totals, min_bands = Counter(), {}
    for group_value, band_id, size in sorted(histogram, reverse=True):
        running_totals[group_value] += size
        if running_totals[group_value] <= quota:
            min_bands[group_value] = band_id
    cutoffs = [
        F.when(group == group_value, band_id)
        for group_value, band_id in min_bands.items()
    ]
    return counts.where(band >= F.coalesce(*cutoffs, F.lit(None)))


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables that it wrote."""
    outer_context = copy_context()
    with finished_step():
        return outer_context.run(materialize, build())


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each query finishes.

    Shuffle files otherwise accumulate until garbage collection, even though a chain of materialized
    tables never reads them again.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP).lower() == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, False)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to wide rows while limiting Python worker memory.

    Spark's default batch size is 64 MB, and each batch is copied several times in transit. The size
    is lowered to `BATCH_BYTES` unless the session already sets it. Workers are reused across tasks,
    so unused Arrow memory is also released at the end of each task.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_and_release, schema)


def compute_text_features(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    columns: str,
    feature_fn: Callable[[pa.Array], Sequence],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each document's id and the `columns` computed by `feature_fn`, without a shuffle.

    `feature_fn` receives about `batch_bytes` of text per call, with nulls as empty strings.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col))
    feature_schema = StructType.fromDDL(columns)
    names = ["id", *feature_schema.names]
    arrow_types = [to_arrow_type(field.dataType) for field in feature_schema]

    def extract_features(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            values = map(pa.array, feature_fn(batch["text"]), arrow_types)
            yield pa.record_batch([batch["id"], *values], names)

    schema = StructType([texts.schema["id"], *feature_schema]).toNullable()
    return map_batches(texts, extract_features, schema).withColumnRenamed("id", id_col)
