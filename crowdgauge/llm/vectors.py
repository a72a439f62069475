"""Helpers for embedding columns and double-precision cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    # Spark orders NaN above infinity, so a single comparison excludes both.
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_cosine_similarity(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the row-wise cosine similarity of `left[left_indices]` and `right[right_indices]`.

    Unlike a matrix product, this rounds a pair identically regardless of which block it is in.
    """
    dot_products = np.zeros(len(left_indices))
    chunk_size = max(1, (1 << 18) // left.shape[1])
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        dot_products[chunk] = (
            left[left_indices[chunk]] * right[right_indices[chunk]]
        ).sum(axis=1)
    return dot_products / np.sqrt(
        np.square(left).sum(axis=1)[left_indices]
        * np.square(right).sum(axis=1)[right_indices]
    )
