"""Helpers for the Arrow batches and ragged arrays that tasks work on.

A ragged array is a flat array with `offsets`: item `i` is `flat[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 << 20


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to at most `limit`; a larger item is alone."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Batches:
    """Slices with about `limit` bytes in their `text` column, however long the texts are."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def runs(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Regroup batches that are sorted by the integer columns `keys` into one batch per key."""
    held, held_key = [], None
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *changes.tolist(), len(batch)]):
            key = values[start].tolist()
            if held and key != held_key:
                yield held_key, pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            held_key = key
    if held:
        yield held_key, pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """The offsets of a ragged array whose items have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start .. start + length`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Each run of `width` values reduced by `combine`, which must not mind repeats."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def to_ragged_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the offsets of an Arrow list column without nulls."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of an Arrow string or binary column without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    values: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """An Arrow binary or string column that holds the bytes of each item of a ragged array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_code_points(
    texts: Sequence[str], fold: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """The texts as a ragged array of code points, each character replaced by `fold` of it."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    table = np.zeros(int(codes.max(initial=0)) + 1, "<u4")
    table[codes] = 1
    present = np.flatnonzero(table)
    table[present] = [ord(fold(chr(code))) for code in present]
    return table[codes], lengths_to_offsets([len(text) for text in texts])


def hash_columns(columns: Iterable[np.ndarray], rows: int) -> np.ndarray:
    """A 64-bit hash for each row of some integer columns; their order matters."""
    hashes = np.full(rows, 0x243F6A8885A308D3, np.uint64)
    for column in columns:
        np.bitwise_xor(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def build_overlap_bitsets(
    values: np.ndarray, rows: np.ndarray, n_rows: int
) -> np.ndarray:
    """One bitset per row, with a bit for each of its values that some other row has too.

    No row may hold a value twice. The bits that two rows have in common count their overlap.
    """
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts > 1
    kept = shared[inverse]
    bits = (np.cumsum(shared) - 1)[inverse[kept]]
    words = int(shared.sum()) // 64 + 1
    bitsets = np.zeros(n_rows * words, np.uint64)
    np.add.at(
        bitsets, rows[kept] * words + (bits >> 6), 1 << (bits & 63).astype(np.uint64)
    )
    return bitsets.reshape(n_rows, words)


def count_common_bits(
    bitsets: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For pairs of row numbers, how many bits the two rows share."""
    counts = np.zeros(len(first), np.int64)
    step = max(1, (1 << 17) // bitsets.shape[1])
    for start in range(0, len(first), step):
        part = slice(start, start + step)
        counts[part] = np.bitwise_count(
            bitsets[first[part]] & bitsets[second[part]]
        ).sum(axis=1)
    return counts
