"""Exact substring deduplication using a suffix array (Lee et al., 2022).

1. Texts are split into overlapping segments of bounded length, and exact duplicates are flagged.
2. `repeat_candidates` prunes the ranges that provably contain no repeated substring.
3. The remaining excerpts are packed into blocks, and `suffix_array` sorts all their suffixes.
4. Suffixes with a common prefix are now adjacent. Each is compared with its predecessor, and all
   but the earliest occurrence mark the start of a duplicate.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdgauge.llm.batches import Batches, ranges
from crowdgauge.llm.frames import (
    materialize_with_cleanup,
    map_batches,
    shuffles_released,
)
from crowdgauge.llm.record_sort import (
    Fields,
    Records,
    pack_fields,
    iter_rows,
    unpack_fields,
)
from crowdgauge.llm.repeat_candidates import (
    find_candidate_spans,
    extract_candidate_excerpts,
)
from crowdgauge.llm.suffix_array import mark_first_occurrences, sampling_period
from crowdgauge.sources.folders import materialize

# Block and bucket sizes scale with the square root of the corpus size, so that each shuffle message
# holds roughly this many records.
RECORDS_PER_MESSAGE = 128
BLOCKS_PER_TASK = 4

_DOCUMENT_KEY = ["id", "version"]
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_SIGN_BIT = np.uint64(1 << 63)


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    block_bytes: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `n_bytes`, `n_removed`, removed `spans` and remaining text (`kept`).

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs
    earlier, either in a document with a smaller id or earlier in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. `spans` are the
    maximal runs of removed bytes as `(start, stop)`. `kept` is binary because a span boundary can
    fall inside a character. The result is exact; `block_bytes` only controls how much data a task
    holds at a time.

    Ids are integers. Null text is treated as empty, and long texts are processed in full. Rows with
    a null id are excluded from matching and keep their text. Duplicate rows count as one document,
    but each produces an output row; different texts with the same id are ordered by hash. Empty
    input produces no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts_df = docs.select(F.col(id_col).cast("long"), F.xxhash64(text), text).toDF(
        *_DOCUMENT_KEY, "text"
    )
    with shuffles_released(docs.sparkSession):
        spans_df = materialize_with_cleanup(
            lambda: _find_repeated_spans(texts_df, min_bytes, block_bytes)
        )
    stats_schema = (
        "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>"
    )
    annotated_df = texts_df.join(spans_df, _DOCUMENT_KEY, "left").drop("version")
    deduplicated_df = map_batches(
        annotated_df, _cut, f"id long, {stats_schema}, kept binary"
    )
    return deduplicated_df.withColumnRenamed("id", id_col)


def _find_repeated_spans(
    texts_df: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document's sorted, possibly overlapping `spans` that also occur earlier."""
    segments_df = _segments(texts_df, window, max(block_bytes // 4, 1))
    catalog_df = materialize_with_cleanup(lambda: _build_segment_catalog(segments_df))
    total_bytes = catalog_df.selectExpr("zeroifnull(sum(stop - start))").first()[0]
    block_size = max(block_bytes, math.isqrt(RECORDS_PER_MESSAGE * total_bytes))

    def build_candidate_excerpts() -> DataFrame:
        spans_df = materialize_with_cleanup(
            lambda: find_candidate_spans(segments_df, window, block_size)
        )
        originals_df = catalog_df.filter("NOT is_copy").join(spans_df, "content")
        candidates_df = segments_df.join(originals_df, [*_DOCUMENT_KEY, "start"])
        return extract_candidate_excerpts(
            candidates_df.select("id", "twin", "start", "text", "spans"), window
        )

    def build_candidate_blocks() -> DataFrame:
        return _build_blocks(
            materialize_with_cleanup(build_candidate_excerpts),
            block_size,
            sampling_period(window),
        )

    def extract_duplicates(batches: Batches) -> Batches:
        return (_extract_duplicate_runs(row, window) for row in iter_rows(batches))

    marked_df = mark_first_occurrences(
        build_candidate_blocks,
        window,
        block_size,
        partial(_attach_origins, window=window),
        fields=3,
    )
    duplicates_df = map_batches(
        marked_df, extract_duplicates, "id long, twin long, start long, stop long"
    )
    versions_df = catalog_df.select(*_DOCUMENT_KEY, "twin").distinct()
    span = F.struct("start", "stop")
    return (
        duplicates_df.join(versions_df, ["id", "twin"])
        .select(*_DOCUMENT_KEY, span.alias("span"))
        .union(catalog_df.filter("is_copy").select(*_DOCUMENT_KEY, span))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )


def _segments(texts_df: DataFrame, window: int, stride: int) -> DataFrame:
    """Split texts into segments with `start` offsets. Exactly one segment contains each window."""
    starts = F.sequence(F.lit(0), F.length("text") - window, F.lit(stride))
    segment = F.substring("text", F.col("start") + 1, F.lit(stride + window - 1))
    return (
        texts_df.filter(F.col("id").isNotNull() & (F.length("text") >= window))
        .withColumn("start", F.explode(starts))
        .select(*_DOCUMENT_KEY, F.col("start").cast("long"), segment.alias("text"))
    )


def _build_segment_catalog(segments_df: DataFrame) -> DataFrame:
    """Return segment metadata without the text, flagging duplicates of earlier segments (`is_copy`).

    `twin` is the version number that distinguishes different texts with the same id.
    """
    metadata_df = materialize(
        segments_df.select(
            *_DOCUMENT_KEY,
            "start",
            (F.col("start") + F.length("text")).alias("stop"),
            F.xxhash64("text").alias("content"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        ).distinct()
    )
    origin = F.struct(*_DOCUMENT_KEY, "start")
    earliest_df = metadata_df.groupBy("digest").agg(F.min(origin).alias("origin"))
    originals_df = earliest_df.select("origin.*", F.lit(False).alias("is_copy"))
    return (
        metadata_df.drop("digest")
        .join(originals_df, [*_DOCUMENT_KEY, "start"], "left")
        .fillna(True, "is_copy")
        .withColumn(
            "twin", F.dense_rank().over(Window.partitionBy("id").orderBy("version"))
        )
    )


def _build_blocks(excerpts_df: DataFrame, block_size: int, period: int) -> DataFrame:
    """Pack excerpts into blocks of about `block_size` symbols, each with its excerpts' `layout`.

    Excerpts with the same `landmark` are placed together and aligned to the sampling period, so
    most duplicate records are colocated before any shuffle. A frequent landmark spans many blocks.
    """
    sort_cols = ["landmark", "id", "twin", "start"]

    def encode_partition(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, excerpts in enumerate(
            _batch_into_blocks(batches, block_size), first_block_id
        ):
            symbols, layout = _encode_block(excerpts, period)
            yield pa.record_batch(
                {"block": [block_id], "values": [symbols], "layout": [layout]}
            )

    total_bytes = excerpts_df.selectExpr("zeroifnull(sum(length(text)))").first()[0]
    partitioned_df = excerpts_df.repartitionByRange(
        total_bytes // (BLOCKS_PER_TASK * block_size) + 1, *sort_cols
    )
    schema = "block long, values binary, layout binary"
    return map_batches(
        partitioned_df.sortWithinPartitions(*sort_cols), encode_partition, schema
    )


def _batch_into_blocks(batches: Batches, block_size: int) -> Iterator[list[dict]]:
    """Group sorted excerpts into lists of about `block_size` bytes, dropping duplicate rows."""
    excerpts, buffered_bytes = [], 0
    for excerpt, _ in itertools.groupby(iter_rows(batches)):
        excerpts.append(excerpt)
        buffered_bytes += len(excerpt["text"])
        if buffered_bytes >= block_size:
            yield excerpts
            excerpts, buffered_bytes = [], 0
    if excerpts:
        yield excerpts


def _encode_block(excerpts: Sequence[dict], period: int) -> tuple[bytes, bytes]:
    """Return the excerpts' packed symbols and layout (offsets, lengths, ids, versions, starts)."""
    layout, end = [], 0
    for excerpt in excerpts:
        offset = end + -(end + excerpt["landmark_at"]) % period
        length = len(excerpt["text"])
        layout.append(
            (offset, length, excerpt["id"], excerpt["twin"], excerpt["start"])
        )
        end = offset + length + 1
    layout_table = np.array(layout, np.int64).T
    text = np.frombuffer(b"".join(excerpt["text"] for excerpt in excerpts), np.uint8)
    symbols = np.zeros(end, np.uint16)
    symbols[ranges(layout_table[0], layout_table[1])] = text.astype(np.uint16) + 1
    return pack_fields(symbols), layout_table.tobytes()


def _decode_layout(row: dict) -> np.ndarray:
    return np.frombuffer(row["layout"], np.int64).reshape(5, -1)


def _attach_origins(row: dict, records: Records, window: int) -> Records:
    """Return a block's windows in corpus order, each with its id, version number and start."""
    offsets, lengths, ids, versions, starts = _decode_layout(row)
    corpus_order = np.lexsort((starts, versions, ids))

    def get_origins(positions: np.ndarray) -> Fields:
        excerpt_idx = np.searchsorted(offsets, positions, "right") - 1
        return [
            (ids.view(np.uint64) ^ _SIGN_BIT)[excerpt_idx],
            versions[excerpt_idx],
            positions + (starts - offsets)[excerpt_idx],
        ]

    window_starts = ranges(offsets[corpus_order], lengths[corpus_order] - window + 1)
    return Records(records.sources, window_starts, get_origins)


def _extract_duplicate_runs(row: dict, window: int) -> pa.RecordBatch:
    (is_first,), (offsets, lengths, ids, versions, starts) = unpack_fields(
        row["values"]
    ), _decode_layout(row)
    is_duplicate = np.zeros(len(is_first), bool)
    is_duplicate[ranges(offsets, lengths - window + 1)] = True
    is_duplicate &= is_first == 0
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    excerpt_idx = np.searchsorted(offsets, run_starts, "right") - 1
    shifts = (starts - offsets)[excerpt_idx]
    spans = {"start": run_starts + shifts, "stop": run_ends + shifts + window - 1}
    return pa.record_batch(
        {"id": ids[excerpt_idx], "twin": versions[excerpt_idx], **spans}
    )


def _cut(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        texts = batch["text"].to_pylist()
        removed_spans = [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        cleaned_texts = [
            _remove_spans(text, spans) for text, spans in zip(texts, removed_spans)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(cleaned)
                    for text, cleaned in zip(texts, cleaned_texts)
                ],
                "spans": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def _merge_spans(spans: Sequence[dict]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["stop"])
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def _remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    bounds = [0, *itertools.chain(*spans), len(text)]
    return b"".join(text[start:stop] for start, stop in itertools.batched(bounds, 2))
