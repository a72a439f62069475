"""Repartitioning helpers that keep partition size stable as the input grows.

Spark coalesces small shuffle partitions based on their compressed size, but never creates more
than `spark.sql.shuffle.partitions`. Readings take many times their compressed size in a sort or
hash table, so partitions would grow with the input until they spill. These helpers scale the
partition count with the input size instead.
"""

from __future__ import annotations

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from crowdgauge.sources.folders import materialize

# Target input size per task: about one million readings stored as Parquet.
TASK_BYTES = 8 << 20
BROADCAST_PLACES = 500_000


def repartition_by_hash(df: DataFrame, *keys: str, weight: float = 1) -> DataFrame:
    """Hash-partition by `keys`. `weight` is the expected downstream row expansion factor."""
    return df.repartition(*_partition_count_args(df, weight), *keys)


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by `keys`. A later grouping that includes all of them needs no shuffle."""
    return df.repartitionByRange(*_partition_count_args(df, 1), *keys)


def materialize_place_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow per-place lookup, hinting a broadcast join if small, else sort-merge."""
    lookup_df = materialize(df)
    return lookup_df.hint(
        "broadcast" if lookup_df.count() <= BROADCAST_PLACES else "merge"
    )


def estimate_partition_count(df: DataFrame, weight: float = 1) -> int:
    """Estimate the partitions needed for each to hold `TASK_BYTES` of the source tables of `df`."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        _estimate_size_bytes(leaves.apply(i), df.sparkSession._jconf)
        for i in range(leaves.size())
    )
    return math.ceil(sum(sizes) * weight / TASK_BYTES)


def _partition_count_args(df: DataFrame, weight: float) -> list[int]:
    """Return `[num_partitions]`, or an empty list if Spark's default is sufficient."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = estimate_partition_count(df, weight)
    return (
        [num_partitions]
        if num_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else []
    )


def _estimate_size_bytes(table: JavaObject, sql_conf: JavaObject) -> int:
    """Return a table's size from plan statistics, or 0 if unreliable. Does not trigger a job."""
    if table.isStreaming():
        return 0
    size_limit = sql_conf.defaultSizeInBytes()
    if table.nodeName() == "LogicalRDD":
        # A micro-batch has only a size estimate, which can be arbitrarily inflated after a join.
        size_limit = (
            2 * table.rdd().getNumPartitions() * sql_conf.filesMaxPartitionBytes()
        )
    size = table.stats().sizeInBytes()
    return size if size < size_limit else 0
