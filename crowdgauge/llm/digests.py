"""Order-sensitive checksums for groups too large to concatenate into a single string."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdgauge.llm.batches import Batches
from crowdgauge.llm.frames import map_batches

PART_BITS = 10
DIGESTS_PER_BATCH = 10_000
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def sha256_concat_by_key(
    df: DataFrame, key: str, order_col: str, item: Column, separator: str
) -> DataFrame:
    """Return, per `key`, the hex `sha256` of its items concatenated with `separator`.

    `order_col` must be an integer column without ties, and items must not be null. Items are
    concatenated into chunks in parallel. SHA-256 is inherently sequential, so a single task then
    streams each group's chunks through the hash.
    """
    sorted_items = F.sort_array(
        F.collect_list(F.struct(order_col, item.cast("string").alias("item")))
    )
    chunks = (
        df.withColumn("part", F.shiftright(order_col, PART_BITS))
        .groupBy(key, "part")
        .agg(
            F.array_join(sorted_items["item"], separator).cast("binary").alias("joined")
        )
    )
    schema = StructType([df.schema[key]]).add("sha256", "string").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_group(key_value: object, group: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(group)["joined"])
        for row in group:
            hasher.update(separator.encode() + row["joined"])
        return {key: key_value, "sha256": hasher.hexdigest()}

    def hash_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = itertools.starmap(
            hash_group, itertools.groupby(rows, itemgetter(key))
        )
        for digest_batch in itertools.batched(digests, DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    partitioned = chunks.repartition(key).sortWithinPartitions(key, "part")
    return map_batches(partitioned, hash_partition, schema)
