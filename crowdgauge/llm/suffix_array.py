"""Distributed suffix array construction with DC3 (Kärkkäinen and Sanders, 2003).

DC3 samples suffixes by a difference cover modulo 3. The text is a DataFrame of `(block, values)`,
where `values` is a packed vector of positive symbols and 0 terminates a string. Suffixes are only
compared up to a given depth. This is enough to find repeats of that length, and it limits the
recursion to log3(depth) levels, however repetitive the text is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from crowdgauge.llm.batches import sliding_reduce
from crowdgauge.llm.frames import materialize_with_cleanup
from crowdgauge.llm.record_sort import (
    Fields,
    Ranking,
    Records,
    rank_fields,
    find_run_starts,
    sort_records,
    argsort_records,
    unpack_fields,
)

# For any two positions, a shift of at most this size moves both into the sample (1 or 2 modulo 3).
MAX_SHIFT = 2

# Recursion base case: prefixes this short are barely wider than merge records, so sort them directly.
MAX_DIRECT_SORT_DEPTH = 10

Locator = Callable[[dict, Records], Records]


def sampling_period(depth: int) -> int:
    """Return the period at which the sampling pattern within a block repeats on all levels."""
    return (
        1
        if depth <= MAX_DIRECT_SORT_DEPTH
        else 3 * sampling_period(_reduced_depth(depth))
    )


def rank_suffixes(text_df: DataFrame, depth: int, bucket_size: int) -> DataFrame:
    """Rank every suffix by its first `depth` symbols, returning the ranks as `(block, values)`.

    Equal prefixes get equal ranks. The rank is 0 where fewer than `depth` symbols remain in the string.
    """
    blocks_df, build_records, rank_prefixes = _prepare_suffix_comparison(
        lambda: text_df, depth, bucket_size
    )
    return sort_records(blocks_df, build_records, bucket_size, rank_prefixes)


def mark_first_occurrences(
    build_text: Callable[[], DataFrame],
    depth: int,
    bucket_size: int,
    locator: Locator,
    fields: int,
) -> DataFrame:
    """Return the blocks with `values` set to 1 where a substring of `depth` symbols first occurs.

    `locator` attaches an origin to each suffix in a block, and `fields` is the number of fields in
    that origin. Origins break ties between equal prefixes, so a suffix is a first occurrence if its
    prefix differs from that of its predecessor in the suffix array.
    """
    blocks_df, build_records, rank_prefixes = _prepare_suffix_comparison(
        build_text, depth, bucket_size
    )

    def rank_by_prefix_and_origin(records: Fields) -> np.ndarray:
        return rank_fields([rank_prefixes(records[:-fields]), *records[-fields:]])

    def compare_adjacent(records: Fields) -> np.ndarray:
        prefix_ranks = rank_prefixes(records[:-fields])
        order, _ = argsort_records([prefix_ranks, *records[-fields:]])
        is_first = np.ones(len(order), bool)
        is_first[order[1:][np.diff(prefix_ranks.take(order)) == 0]] = False
        return is_first

    flags_df = sort_records(
        blocks_df,
        lambda row: locator(row, build_records(row)),
        bucket_size,
        rank_by_prefix_and_origin,
        compare_adjacent,
    )
    return blocks_df.drop("values", "sample_ranks").join(flags_df, "block")


def _prepare_suffix_comparison(
    build_text: Callable[[], DataFrame], depth: int, bucket_size: int
) -> tuple[DataFrame, Callable[[dict], Records], Ranking]:
    """Return the materialized blocks, record builder and ranking function for comparing suffixes.

    Triples at the sample positions are sorted and replaced by their ranks (lexicographic naming),
    and the resulting reduced text is ranked recursively.
    """
    if depth <= MAX_DIRECT_SORT_DEPTH:
        return (
            materialize_with_cleanup(build_text),
            partial(_build_prefix_records, depth=depth),
            rank_fields,
        )

    def build_text_with_sample_ranks() -> DataFrame:
        text_df = materialize_with_cleanup(build_text)
        reduced_text_df = sort_records(text_df, _build_triple_records, bucket_size)
        ranks_df = materialize_with_cleanup(
            lambda: rank_suffixes(reduced_text_df, _reduced_depth(depth), bucket_size)
        )
        return text_df.join(
            ranks_df.withColumnRenamed("values", "sample_ranks"), "block"
        )

    return (
        materialize_with_cleanup(build_text_with_sample_ranks),
        partial(_build_merge_records, depth=depth),
        _rank_merge_records,
    )


def _reduced_depth(depth: int) -> int:
    """Return the number of complete triples that fit within `depth` symbols after any shift."""
    return (depth - MAX_SHIFT) // 3


def _take_sample_positions(values: np.ndarray) -> np.ndarray:
    """Return the sampled values in reduced-text order, padded so both halves run past the end."""
    padded = np.pad(values, (0, 1))
    return np.concatenate([padded[1::3], padded[2::3]])


def _has_full_depth(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the positions with at least `depth` symbols remaining in their string."""
    return sliding_reduce(np.logical_and, np.pad(symbols > 0, (0, depth - 1)), depth)


def _shift_values(values: np.ndarray, shifts: Sequence[int]) -> list[np.ndarray]:
    padded = np.pad(values, (0, max(shifts)))
    return [padded[shift:][: len(values)] for shift in shifts]


def _build_prefix_records(row: dict, depth: int) -> Records:
    (symbols,) = unpack_fields(row["values"])
    return Records(
        _shift_values(symbols, range(depth)),
        np.flatnonzero(_has_full_depth(symbols, depth)),
    )


def _build_triple_records(row: dict) -> Records:
    (symbols,) = unpack_fields(row["values"])
    triples = [
        _take_sample_positions(source) for source in _shift_values(symbols, range(3))
    ]
    return Records(
        triples, np.flatnonzero(_take_sample_positions(_has_full_depth(symbols, 3)))
    )


def _build_merge_records(row: dict, depth: int) -> Records:
    """Build one record per suffix: the sample rank at each shift, then the symbols ranks may omit.

    One of the three ranks is 0. The symbols are the first two and those after the triples.
    """
    (symbols,), (sample_ranks,) = unpack_fields(row["values"]), unpack_fields(
        row["sample_ranks"]
    )
    ranks = np.zeros(len(symbols) + 1, sample_ranks.dtype)
    ranks[1::3], ranks[2::3] = np.split(sample_ranks, [len(ranks[1::3])])
    uncovered_offsets = [*range(MAX_SHIFT), *range(3 * _reduced_depth(depth), depth)]
    sources = _shift_values(ranks[:-1], range(3)) + _shift_values(
        symbols, uncovered_offsets
    )
    return Records(sources, np.flatnonzero(_has_full_depth(symbols, depth)))


def _rank_merge_records(fields: Fields) -> np.ndarray:
    """For each record from `_build_merge_records`, count the smaller records in the input.

    Each shift moves two of the three residue classes into the sample, making them comparable. One
    class counts the smaller suffixes in both. The other counts only those in the first class, and
    counts its own under its second shift.
    """
    ranks = fields[:3]
    leading = fields[3:]
    trailing = fields[3 + MAX_SHIFT :]
    is_sampled = [rank > 0 for rank in ranks]
    smaller_counts = np.zeros(len(fields[0]), np.int32)
    for shift in range(3):
        sort_key = [*leading[:shift], ranks[shift], *trailing[shift:]]
        order, key_changed = argsort_records(
            sort_key, np.flatnonzero(is_sampled[shift])
        )
        counts_both_classes = is_sampled[(shift + 1) % 3].take(order)
        smaller_in_both = find_run_starts(key_changed)
        smaller_in_other = (
            np.cumsum(counts_both_classes, dtype=np.int32) - counts_both_classes
        ).take(smaller_in_both)
        np.add.at(
            smaller_counts,
            order,
            np.maximum(smaller_in_both * counts_both_classes, smaller_in_other),
        )
    return smaller_counts
