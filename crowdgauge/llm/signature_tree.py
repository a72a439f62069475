"""Exact Jaccard similarity join on a bounded number of sets, by dual traversal of signature trees.

Each leaf stores one set's token bitmap and size. Each internal node stores the bitwise OR of its
children's bitmaps and the range of their sizes. This gives an upper bound on the overlap between
any two sets under a pair of nodes, and node pairs whose bound is too low are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from crowdgauge.llm.batches import (
    count_common_bits,
    offsets_to_parent_indices,
    build_overlap_bitsets,
)
from crowdgauge.llm.links import Pairs

FAN_OUT = 4
BITS_PER_TOKEN = 16
OPEN_PAIRS = 1 << 13


class TreeLevel(NamedTuple):
    """One level of the signature trees.

    `hidden` is the maximum number of tokens that any set under a node lost to bitmap collisions.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def parents(self, starts: np.ndarray) -> TreeLevel:
        """Build the parent level, with one node per group of siblings beginning at `starts`."""
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.hidden, starts),
            starts,
            np.diff(starts, append=len(self.bitmaps)),
        )

    def may_link(
        self, first: np.ndarray, second: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Flag node pairs whose maximum overlap and minimum set sizes would meet `threshold`."""
        overlap = count_common_bits(self.bitmaps, first, second)
        overlap += np.minimum(self.hidden[first], self.hidden[second])
        overlap = np.minimum(
            overlap, np.minimum(self.largest[first], self.largest[second])
        )
        return _meets_threshold(
            overlap, self.smallest[first] + self.smallest[second], threshold
        )

    def child_pairs(self, first: np.ndarray, second: np.ndarray) -> Pairs:
        left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        left = self.first_child[first, None] + left_offsets
        right = self.first_child[second, None] + right_offsets
        in_bounds = (left_offsets < self.children[first, None]) & (
            right_offsets < self.children[second, None]
        )
        is_valid = in_bounds & (left <= right)
        return left[is_valid], right[is_valid]


def find_similar_pairs(
    tokens: np.ndarray, offsets: np.ndarray, split: int, threshold: Fraction
) -> Pairs:
    """Return the pairs of sets whose Jaccard similarity is at least `threshold`.

    The sets must be non-empty and are given as a ragged array. If `split` is 0, all sets form one
    tree that is self-joined. Otherwise, the sets before index `split` are joined with the rest.
    """
    sizes = np.diff(offsets)
    # Tokens unique to one set cannot contribute to an overlap and would only saturate the bitmaps.
    bitsets = build_overlap_bitsets(
        tokens, offsets_to_parent_indices(offsets), len(sizes)
    )
    # Sets of similar size with the same minimum token are likely to match, so make them siblings.
    min_tokens = np.minimum.reduceat(tokens, offsets[:-1])
    order = np.lexsort(
        (sizes, min_tokens, np.log2(sizes) // 0.25, np.arange(len(sizes)) >= split)
    )

    matches = [np.zeros((2, 0), np.intp)]
    for leaf_pairs in iter_candidate_leaf_pairs(
        build_levels(bitsets[order], sizes[order], split), threshold
    ):
        first = order[leaf_pairs[0]]
        second = order[leaf_pairs[1]]
        overlap = count_common_bits(bitsets, first, second)
        is_match = _meets_threshold(
            overlap, sizes[first] + sizes[second], threshold
        ) & (first != second)
        matches.append(np.stack([first[is_match], second[is_match]]))
    first, second = np.concatenate(matches, axis=1)
    return first, second


def build_levels(bitsets: np.ndarray, sizes: np.ndarray, split: int) -> list[TreeLevel]:
    """Build the levels, leaves first, of one tree or of two trees divided at leaf index `split`."""
    token_counts = np.bitwise_count(bitsets).sum(axis=1, dtype=np.int64)
    num_words = min(
        bitsets.shape[1], int(token_counts.max()) * BITS_PER_TOKEN // 64 + 1
    )
    fold_starts = np.arange(num_words) * bitsets.shape[1] // num_words
    bitmaps = np.bitwise_or.reduceat(bitsets, fold_starts, axis=1)
    collisions = token_counts - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    no_children = np.zeros(len(sizes), np.intp)

    levels = [TreeLevel(bitmaps, sizes, sizes, collisions, no_children, no_children)]
    while (num_nodes := len(levels[-1].bitmaps)) > (2 if split else 1):
        left_starts = np.arange(0, split, FAN_OUT)
        levels.append(
            levels[-1].parents(
                np.concatenate([left_starts, np.arange(split, num_nodes, FAN_OUT)])
            )
        )
        split = len(left_starts)
    return levels


def iter_candidate_leaf_pairs(
    levels: list[TreeLevel], threshold: Fraction
) -> Iterator[Pairs]:
    """Traverse depth-first from the root pair and yield the leaf pairs that are not pruned."""
    last_root = len(levels[-1].bitmaps) - 1
    stack = [(len(levels) - 1, np.array([0]), np.array([last_root]))]
    while stack:
        height, first, second = stack.pop()
        is_candidate = levels[height].may_link(first, second, threshold)
        first = first[is_candidate]
        second = second[is_candidate]
        if height == 0:
            yield first, second
            continue
        first, second = levels[height].child_pairs(first, second)
        for start in range(0, len(first), OPEN_PAIRS):
            chunk = slice(start, start + OPEN_PAIRS)
            stack.append((height - 1, first[chunk], second[chunk]))


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator
