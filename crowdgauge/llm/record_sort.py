"""Distributed sort of integer records that returns each record's result to its source block.

A suffix array has one record per byte, far too many to store as rows. Instead, each row is a
*block* with array columns, and each shuffle row holds one block's records for one *bucket*, a range
partition of the sort order. Records are stored column-wise as `Fields`: one array per field.
"""

from __future__ import annotations

import struct
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdgauge.llm.batches import Batches, lengths_to_offsets, runs
from crowdgauge.llm.frames import map_batches

# With 32 samples per bucket, only one bucket in 10**22 reaches four times its target size.
SAMPLES_PER_BUCKET = 32
BUCKET_SLACK = 4

# With this many fields or fewer, ranking all records is faster than deduplicating them first.
NARROW_FIELDS = 3

_MESSAGE_SCHEMA = "bucket long, block long, data binary"
_HEADER_FORMAT = "<I32p"

Fields = Sequence[np.ndarray]

# Maps each record to a rank below the record count. Ranks preserve both ordering and ties.
Ranking = Callable[[Fields], np.ndarray]


class Records(NamedTuple):
    """A block's records, defined as the elements of the `sources` arrays at `positions`.

    `origins` optionally maps positions to extra fields, which must ascend in `positions` order.
    Among records that differ only in those fields, the block may drop all but the first.
    """

    sources: Fields
    positions: np.ndarray
    origins: Callable[[np.ndarray], Fields] | None = None

    def at(self, positions: np.ndarray) -> Fields:
        origins = self.origins(positions) if self.origins else []
        return [*_take_records(self.sources, positions), *origins]


def pack_fields(*fields: np.ndarray) -> bytes:
    """Serialize equal-length arrays of non-negative integers as zstd-compressed byte planes."""
    widths = bytes(
        (int(field.max(initial=0)).bit_length() + 7) // 8 for field in fields
    )
    planes = np.empty((sum(widths), len(fields[0])), np.uint8)
    plane_iter = iter(planes)
    for field, width in zip(map(np.ascontiguousarray, fields), widths):
        for byte_index in range(width):
            next(plane_iter)[:] = field.view(np.uint8)[byte_index :: field.itemsize]
    body = pa.compress(planes.reshape(-1), "zstd", asbytes=True)
    return struct.pack(_HEADER_FORMAT, len(fields[0]), widths) + body


def unpack_fields(data: bytes) -> list[np.ndarray]:
    """Deserialize `pack_fields` output, using the narrowest unsigned dtype for each array."""
    count, widths = struct.unpack_from(_HEADER_FORMAT, data)
    raw = pa.decompress(
        data[struct.calcsize(_HEADER_FORMAT) :],
        sum(widths) * count,
        "zstd",
        asbytes=True,
    )
    planes = iter(np.frombuffer(raw, np.uint8).reshape(sum(widths), count))
    fields = [np.zeros(count, np.min_scalar_type(256**width - 1)) for width in widths]
    for field, width in zip(fields, widths):
        for byte_index in range(width):
            field.view(np.uint8)[byte_index :: field.itemsize] = next(planes)
    return fields


def argsort_records(
    fields: Fields, subset: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the records, or only those in `subset`, lexicographically.

    Also returns a mask of the sorted records that differ from their predecessor. The sort key packs
    the record index and as many leading bits as fit into one word; only ties are sorted again.
    """
    count = len(fields[0] if subset is None else subset)
    index_bits = len(fields[0]).bit_length()
    pending_fields = deque((field, 8 * field.itemsize) for field in fields if count)
    order, is_run_start = _sort_by_next_bits(
        np.zeros(count, np.uint64), pending_fields, subset, index_bits
    )
    while pending_fields and len(
        tied := np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
    ):
        group_ids = np.cumsum(is_run_start[tied], dtype=np.uint64)
        order[tied], is_run_start[tied] = _sort_by_next_bits(
            group_ids, pending_fields, order[tied], index_bits
        )
    return order, is_run_start


def rank_fields(fields: Fields) -> np.ndarray:
    """Return the zero-based dense rank of each record in lexicographic order."""
    order, is_run_start = argsort_records(fields)
    is_run_start[:1] = False
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32)
    return ranks


def find_duplicate_records(records: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicate records and of their first occurrences.

    Records are matched by a short hash and then compared, which is much cheaper than ranking them
    but may miss a few duplicates.
    """
    hashes = np.zeros(len(records.sources[0]), np.uint32)
    for source in records.sources:
        np.bitwise_xor(hashes, source, out=hashes, casting="unsafe")
        hashes *= np.uint32(0x9E3779B1)
    order, is_run_start = argsort_records([hashes.take(records.positions)])
    repeats = np.flatnonzero(~is_run_start)
    indices = order.take(repeats)
    distances = np.zeros(len(order), np.int32)
    distances[indices] = (
        indices - order.take(find_run_starts(is_run_start).take(repeats))
    ).astype(np.int32)

    indices = np.flatnonzero(distances != 0)
    duplicates, originals = map(
        records.positions.take, (indices, indices - distances.take(indices))
    )
    is_equal = np.ones(len(duplicates), bool)
    for source in records.sources:
        is_equal &= source.take(duplicates) == source.take(originals)
    return duplicates[is_equal], originals[is_equal]


def find_run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Map each position in an `argsort_records` result to the start of its run of equal records."""
    return np.maximum.accumulate(
        np.arange(len(is_run_start), dtype=np.int32) * is_run_start
    )


def sort_records(
    blocks: DataFrame,
    records_fn: Callable[[dict], Records],
    bucket_size: int,
    rank_fn: Ranking = rank_fields,
    answer: Callable[[Fields], np.ndarray] | None = None,
) -> DataFrame:
    """Rank the records of all blocks and return one `(block, values)` row per block.

    `values` is a packed array with each record's global rank, and 0 at positions without a record.
    Global ranks are positive and preserve record order across blocks. If `answer` is given, the
    values are instead its output for each bucket's records. Its input also includes the bucket's
    bounds, so it sees the record just before the bucket.

    Each block deduplicates tied records before the shuffle. A record shared by many blocks is
    spread over several buckets, so buckets stay within about `bucket_size` regardless of skew.
    """
    bucket_size = max(bucket_size, SAMPLES_PER_BUCKET)
    bounds = _sample_bucket_bounds(blocks, records_fn, rank_fn, bucket_size)
    stride = BUCKET_SLACK * bucket_size

    def partition_blocks(batches: Batches) -> Batches:
        _raise_mmap_threshold()
        for row in iter_rows(batches):
            yield _partition_into_buckets(
                row["block"], records_fn(row), bounds, rank_fn
            )

    def sort_buckets(batches: Batches) -> Batches:
        _raise_mmap_threshold()
        for (bucket,), messages in runs(batches, ["bucket"]):
            if bucket < 0:
                yield messages
                continue
            parts = [unpack_fields(data) for data in messages["data"].to_pylist()]
            fields = bounds.appended_to(parts, slice(max(bucket - 1, 0), bucket + 1))
            results = (
                answer(fields)
                if answer
                else _assign_global_ranks(rank_fn(fields), bucket, bounds, stride)
            )
            offsets = lengths_to_offsets([len(part[0]) for part in parts])
            payloads = [
                pack_fields(results[start:stop]) for start, stop in pairwise(offsets)
            ]
            yield messages.set_column(2, "data", pa.array(payloads, pa.binary()))

    def gather_results(batches: Batches) -> Batches:
        for block, messages in runs(batches, ["block"]):
            result_indices, *results = (
                unpack_fields(data)[0] for data in messages["data"].to_pylist()
            )
            values = np.concatenate([np.zeros(1, np.uint8), *results]).take(
                result_indices
            )
            yield pa.record_batch({"block": block, "values": [pack_fields(values)]})

    bucketed_df = (
        map_batches(blocks, partition_blocks, _MESSAGE_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    results_df = map_batches(bucketed_df, sort_buckets, _MESSAGE_SCHEMA).repartition(
        "block"
    )
    sorted_df = results_df.sortWithinPartitions("block", "bucket")
    return map_batches(sorted_df, gather_results, "block long, values binary")


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


class _BucketBounds(NamedTuple):
    """The inclusive upper bound of each bucket but the last, and the first bucket sharing it."""

    fields: Fields
    first_bucket: np.ndarray

    def appended_to(
        self, parts: Sequence[Fields], selection: slice = slice(None)
    ) -> Fields:
        return _concat_fields(
            [*parts, _take_records(self.fields, selection)] if self.fields else parts
        )


def _raise_mmap_threshold() -> None:
    """Allocate and free a large buffer so glibc reuses smaller chunks instead of calling mmap."""
    np.empty(31 << 20, np.uint8)


def _take_records(fields: Fields, selection: np.ndarray | slice) -> Fields:
    return [
        field[selection] if isinstance(selection, slice) else field.take(selection)
        for field in fields
    ]


def _concat_fields(parts: Sequence[Fields]) -> Fields:
    return [np.concatenate(arrays) for arrays in zip(*parts, strict=True)]


def _sample_bucket_bounds(
    blocks: DataFrame,
    records_fn: Callable[[dict], Records],
    rank_fn: Ranking,
    bucket_size: int,
) -> _BucketBounds:
    """Estimate bucket bounds by sampling `SAMPLES_PER_BUCKET` records per bucket."""

    def sample_records(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            records = records_fn(row)
            rng = np.random.default_rng(row["block"])
            count = rng.binomial(
                len(records.positions), SAMPLES_PER_BUCKET / bucket_size
            )
            sampled_positions = rng.choice(records.positions, count, replace=False)
            yield pa.record_batch(
                {"data": [pack_fields(*records.at(sampled_positions))]}
            )

    sample_rows = map_batches(blocks, sample_records, "data binary").collect()
    sample = _concat_fields([unpack_fields(row.data) for row in sample_rows])
    ranks = rank_fn(sample) if sample else np.zeros(0, np.intp)
    bound_indices = np.argsort(ranks)[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]
    return _BucketBounds(
        _take_records(sample, bound_indices),
        np.searchsorted(ranks[bound_indices], ranks[bound_indices]),
    )


def _partition_into_buckets(
    block: int, records: Records, bounds: _BucketBounds, rank_fn: Ranking
) -> pa.RecordBatch:
    """Range-partition a block's records into one message per non-empty bucket.

    A leading message with a negative bucket ID maps each position in the block to its result.
    """
    duplicates, originals = (
        find_duplicate_records(records)
        if len(records.sources) > NARROW_FIELDS
        else ([], [])
    )
    is_retained = np.zeros(len(records.sources[0]), bool)
    is_retained[records.positions] = True
    is_retained[duplicates] = False
    retained = np.flatnonzero(is_retained)
    fields = records.at(retained)
    all_ranks = rank_fn(bounds.appended_to([fields]))
    ranks, bound_ranks = np.split(all_ranks.astype(np.intp), [len(retained)])
    index_by_rank = np.full(all_ranks.max(initial=0) + 1, -1, np.int32)
    index_by_rank[ranks] = np.arange(len(retained), dtype=np.int32)
    rank_offsets = np.cumsum(np.append(False, index_by_rank >= 0), dtype=np.uint32)
    order = index_by_rank.compress(index_by_rank >= 0).astype(np.intp)

    result_indices = np.zeros(len(is_retained), np.uint32)
    result_indices[retained] = rank_offsets[1:].take(ranks)
    if not records.origins:
        result_indices[duplicates] = result_indices[originals]

    # When several buckets share an upper bound, salt by block ID to pick one for that record.
    tie_start, tie_stop = (
        np.searchsorted(bound_ranks, bound_ranks, side) for side in ("left", "right")
    )
    includes_bound = np.arange(len(bound_ranks)) >= tie_start + block % (
        tie_stop - tie_start
    )
    bucket_ends = rank_offsets[bound_ranks + includes_bound]
    fields = _take_records(fields, order)
    messages = {-1 - block: pack_fields(result_indices)}
    for bucket, (start, end) in enumerate(pairwise([0, *bucket_ends, len(order)])):
        if start < end:
            messages[bucket] = pack_fields(*_take_records(fields, slice(start, end)))
    return pa.record_batch(
        {
            "bucket": [*messages],
            "block": [block] * len(messages),
            "data": [*messages.values()],
        }
    )


def _assign_global_ranks(
    ranks: np.ndarray, bucket: int, bounds: _BucketBounds, stride: int
) -> np.ndarray:
    """Return the global ranks of a bucket's records, followed by those of its bounds.

    Each bucket reserves `stride` ranks. A record that is the upper bound of several buckets gets
    the same rank in all of them: the last rank reserved by the first of those buckets.
    """
    ranks = np.cumsum(np.minimum(np.bincount(ranks), 1))[ranks]
    if ranks.max() >= stride:
        raise OverflowError(
            f"bucket {bucket} holds more than {stride} distinct records"
        )
    global_ranks = bucket * stride + ranks
    if bucket < len(bounds.first_bucket):
        global_ranks[ranks == ranks[-1]] = (bounds.first_bucket[bucket] + 1) * stride
    return global_ranks


def _sort_by_next_bits(
    key: np.ndarray,
    pending_fields: deque[tuple[np.ndarray, int]],
    subset: np.ndarray | None,
    index_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `subset`, or all records, by an ascending `key` and as many further bits as fit.

    `pending_fields` pairs each field with the number of its low bits not yet consumed.
    """
    free_bits = 64 - index_bits - int(key[-1:].sum()).bit_length()
    while pending_fields and free_bits:
        field, remaining_bits = pending_fields.popleft()
        digits = (field if subset is None else field.take(subset)).view(
            f"u{field.itemsize}"
        )
        num_bits = min(remaining_bits, int(digits.min() ^ digits.max()).bit_length())
        if num_bits:
            digits = digits & (1 << num_bits) - 1
            if num_bits > free_bits:
                pending_fields.appendleft((field, num_bits - free_bits))
                digits = digits >> num_bits - free_bits
                num_bits = free_bits
            key <<= num_bits
            key |= digits
            free_bits -= num_bits
    key <<= index_bits
    key |= (
        np.arange(len(key), dtype=np.uint32)
        if subset is None
        else subset.view(np.uint64)
    )
    key.sort()
    order = (key & (1 << index_bits) - 1).view(np.int64)
    key >>= index_bits
    is_run_start = np.ones(len(key), bool)
    np.not_equal(key[1:], key[:-1], out=is_run_start[1:])
    return order, is_run_start
