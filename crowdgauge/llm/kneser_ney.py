"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999) stored in sorted hash arrays.

An n-gram is a row of code points, and its context is that row without the last code point.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from crowdgauge.llm.batches import hash_columns

ALPHABET_SIZE = 1 << 17
DEFAULT_DISCOUNT = 0.75


class SortedHashMap(NamedTuple):
    """A map from sorted 64-bit hashes to numbers, with binary search lookups."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class NgramTable(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights for one order of a model."""

    shares: SortedHashMap
    backoffs: SortedHashMap


CharacterModel = list[NgramTable]


def fit_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit one table per order, lowest first, from the distinct highest-order n-grams and counts.

    Lower orders use continuation counts (the number of distinct characters that precede an n-gram)
    instead of raw frequencies.
    """
    ngrams = ngrams[counts > 0]
    counts = counts[counts > 0]
    tables = []
    while ngrams.shape[1]:
        n1, n2 = (counts == 1).sum(), (counts == 2).sum()
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
        contexts, context_idx = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_idx, counts)
        keys, sort_idx = np.unique(_hash_ngrams(ngrams), return_index=True)
        probs = ((counts - discount) / totals[context_idx])[sort_idx].astype(np.float32)
        backoffs = (discount * np.bincount(context_idx) / totals).astype(np.float32)
        tables.append(
            NgramTable(SortedHashMap(keys, probs), SortedHashMap(contexts, backoffs))
        )

        _, first_idx, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_idx, 1:]
    return tables[::-1]


def compute_surprisal(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last character, shaped (models, n-grams)."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order in range(1, ngrams.shape[1] + 1):
        keys, key_idx = np.unique(_hash_ngrams(ngrams[:, -order:]), return_inverse=True)
        contexts, context_idx = np.unique(
            _hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            discounted_probs, backoffs = model[order - 1]
            model_probs *= backoffs.get(contexts, 1.0)[context_idx]
            model_probs += discounted_probs.get(keys, 0.0)[key_idx]
    return -np.log2(probs)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return hash_columns(ngrams.T, len(ngrams))
