"""Prefilter texts to the spans that may contain a repeated substring, with no false negatives.

A *window* is a substring of the minimum repeat length, and its *anchor* is the minimum hash of its
k-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a
run of windows with a unique anchor does not need to be sorted. This module only generates
candidates; it does not verify that a window is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdgauge.llm.batches import (
    Batches,
    rebatch_by_bytes,
    ranges,
    to_byte_buffers,
    sliding_reduce,
)
from crowdgauge.llm.frames import map_batches
from crowdgauge.llm.record_sort import (
    Fields,
    Records,
    pack_fields,
    rank_fields,
    iter_rows,
    sort_records,
    unpack_fields,
)
from crowdgauge.sources.folders import materialize

HASH_CHUNK_BYTES = 1 << 16
MINIMIZER_BYTES = 16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_EXCERPT_SCHEMA = "start long, text binary, landmark long, landmark_at long"


def find_candidate_spans(
    segments: DataFrame, window: int, block_size: int
) -> DataFrame:
    """Return the `spans` of windows with a shared anchor, per `content` hash of the binary `text`.

    Duplicate texts count as one. Runs are sorted by anchor and origin, so a frequent anchor is
    spread over many tasks and each run only has to be compared with its neighbours.
    """

    def build_blocks(batches: Batches) -> Batches:
        first_block = TaskContext.get().partitionId() << 32
        anchor_runs = (
            _find_anchor_runs(texts, window)
            for texts in rebatch_by_bytes(batches, HASH_CHUNK_BYTES)
        )
        for block, parts in enumerate(
            _batch_into_blocks(anchor_runs, block_size // 4), first_block
        ):
            anchors, *runs = map(np.concatenate, zip(*parts))
            row = {
                "block": block,
                "anchors": pack_fields(anchors),
                "runs": pack_fields(*runs),
            }
            yield pa.RecordBatch.from_pylist([row])

    def merge_runs(batches: Batches) -> Batches:
        return (_extract_shared_spans(row, window) for row in iter_rows(batches))

    texts = segments.select(F.xxhash64("text").alias("content"), "text")
    blocks = materialize(
        map_batches(texts, build_blocks, "block long, anchors binary, runs binary")
    )
    shared_flags = sort_records(
        blocks, _build_anchor_records, block_size // 4, answer=_may_share_anchor
    )
    flagged_blocks = shared_flags.join(blocks.drop("anchors"), "block")
    return (
        map_batches(flagged_blocks, merge_runs, "content long, start long, stop long")
        .groupBy("content")
        .agg(F.sort_array(F.collect_set(F.array("start", "stop"))).alias("spans"))
    )


def extract_candidate_excerpts(segments: DataFrame, window: int) -> DataFrame:
    """Explode each segment's `start`, `text` and `spans` into one excerpt row per span.

    Each excerpt has its own `start` and `text`. `landmark` is the minimizer (minimum hash) of its
    group of overlapping spans, and `landmark_at` is the minimizer's byte offset from the excerpt's
    start. Near-duplicates usually have the same minimizer.
    """
    passthrough_schema = segments.drop("start", "text", "spans").schema
    excerpt_schema = StructType.fromDDL(_EXCERPT_SCHEMA)
    passthrough_cols = passthrough_schema.names
    output_cols = passthrough_schema.names + excerpt_schema.names
    minimizer_length = min(MINIMIZER_BYTES, _anchor_length(window))

    def explode_spans(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            excerpts = [
                (row_index, row["start"] + start, *rest)
                for row_index, row in enumerate(
                    batch.select(["start", "text", "spans"]).to_pylist()
                )
                for start, *rest in _iter_excerpts(
                    row["text"], row["spans"], minimizer_length
                )
            ]
            row_indices, *columns = map(pa.array, zip(*excerpts))
            passthrough = batch.select(passthrough_cols).take(row_indices)
            yield pa.record_batch([*passthrough.columns, *columns], output_cols)

    return map_batches(
        segments,
        explode_spans,
        StructType([*passthrough_schema, *excerpt_schema]).toNullable(),
    )


def _anchor_length(window: int) -> int:
    """Return the largest power of two that is at most two thirds of the window length."""
    return 1 << max(2 * window // 3, 1).bit_length() - 1


def _rolling_hashes(data: np.ndarray | bytes, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position, doubling the hashed width from one machine word."""
    width = min(length, 8)
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    hashes = words.astype(np.uint64)
    hashes ^= hashes >> 29
    while width < length:
        combined = hashes[:-width] * pow(_HASH_MULTIPLIER, width // 8, 1 << 64)
        combined += hashes[width:]
        hashes, width = combined, 2 * width
    hashes *= _HASH_MULTIPLIER
    return hashes


def _find_anchor_runs(texts: pa.RecordBatch, window: int) -> Fields:
    """Return the anchor, content hash, start and stop of each run of windows with one anchor."""
    data, offsets = to_byte_buffers(texts["text"])
    hashes = _rolling_hashes(data, _anchor_length(window))
    hashes_per_window = window - _anchor_length(window) + 1
    anchors = sliding_reduce(np.minimum, hashes, hashes_per_window)

    # Also split a run where its anchor recurs, so that it never contains two equal windows.
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1 : len(anchors)] = (anchors[1:] != anchors[:-1]) | (
        anchors[1:] == hashes[hashes_per_window:]
    )
    is_run_start[ranges(offsets[1:] - window + 1, np.full(len(texts), window))] = True
    bounds = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    fits_in_text = bounds[:-1] + window <= offsets[text_indices + 1]
    starts = bounds[:-1][fits_in_text]
    stops = bounds[1:][fits_in_text]
    text_indices = text_indices[fits_in_text]
    content_hashes = texts["content"].to_numpy().view(np.uint64)[text_indices]
    return (
        anchors[starts],
        content_hashes,
        starts - offsets[text_indices],
        stops - offsets[text_indices],
    )


def _batch_into_blocks(
    anchor_runs: Iterator[Fields], target_size: int
) -> Iterator[list[Fields]]:
    parts, num_records = [], 0
    for part in anchor_runs:
        parts.append(part)
        num_records += len(part[0])
        if num_records >= target_size:
            yield parts
            parts, num_records = [], 0
    if parts:
        yield parts


def _build_anchor_records(row: dict) -> Records:
    (anchors,), (content_hashes, starts, _) = unpack_fields(
        row["anchors"]
    ), unpack_fields(row["runs"])
    return Records([anchors, content_hashes + starts], np.arange(len(anchors)))


def _may_share_anchor(fields: Fields) -> np.ndarray:
    """Flag records whose neighbour in sort order has the same anchor or is in the next bucket."""
    ranks = rank_fields(fields).astype(np.intp)
    anchors = np.empty(ranks.max() + 1, fields[0].dtype)
    anchors[ranks] = fields[0]
    matches_previous = np.concatenate([[False], anchors[1:] == anchors[:-1], [True]])
    return matches_previous[ranks] | matches_previous[ranks + 1]


def _extract_shared_spans(row: dict, window: int) -> pa.RecordBatch:
    is_shared = unpack_fields(row["values"])[0] > 0
    content_hashes, starts, stops = (
        field[is_shared].astype(np.int64) for field in unpack_fields(row["runs"])
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (content_hashes[1:] != content_hashes[:-1]) | (
        starts[1:] != stops[:-1]
    )
    is_span_start = is_boundary[:-1]
    is_span_end = is_boundary[1:]
    spans = {"start": starts[is_span_start], "stop": stops[is_span_end] + window - 1}
    return pa.record_batch({"content": content_hashes[is_span_start], **spans})


def _iter_excerpts(
    text: bytes, spans: Sequence[list[int]], minimizer_length: int
) -> Iterator[tuple]:
    overlap_groups: list[list[list[int]]] = []
    for span in spans:
        if overlap_groups and span[0] < overlap_groups[-1][-1][1]:
            overlap_groups[-1].append(span)
        else:
            overlap_groups.append([span])
    for group in overlap_groups:
        hashes = _rolling_hashes(
            text[group[0][0] : group[-1][1]], minimizer_length
        ).view(np.int64)
        min_index = int(hashes.argmin())
        for start, stop in group:
            yield start, text[start:stop], int(hashes[min_index]), group[0][
                0
            ] + min_index - start
