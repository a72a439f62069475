"""Learn a partitioning of a vector space from a sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax
classifier is then trained to predict the partitions of a vector's neighbours, which extends the
partitioning to the whole space. One sample supports only a limited number of partitions; to get
more, each partition is subdivided using its own sample.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GRAPH_NEIGHBOURS = 10
MAX_IMBALANCE = 0.1
REFINEMENT_SWEEPS = 12
TRAINING_STEPS = 60


class Router(NamedTuple):
    """A linear classifier that assigns unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.biases)

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability of each partition for each vector."""
        logits = vectors @ self.weights + self.biases
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (vectors @ self.weights + self.biases).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -(vectors @ self.weights + self.biases), axis=1, kind="stable"
        )


class NestedRouter(NamedTuple):
    """A two-level router in which each `outer` partition is subdivided by an `inner` router."""

    outer: Router
    inner: list[Router]

    @property
    def partitions(self) -> int:
        return sum(router.partitions for router in self.inner)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable subpartition of each vector's most probable outer partition."""
        outer_ids = self.outer.home(vectors)
        partition_ids = np.zeros(len(vectors), np.intp)
        offset = 0
        for outer_id, router in enumerate(self.inner):
            partition_ids[outer_ids == outer_id] = offset + router.home(
                vectors[outer_ids == outer_id]
            )
            offset += router.partitions
        return partition_ids

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all subpartitions for each vector by descending joint probability."""
        outer_log_probs = self.outer.log_chances(vectors)
        joint_log_probs = [
            outer_log_probs[:, [i]] + router.log_chances(vectors)
            for i, router in enumerate(self.inner)
        ]
        return np.argsort(-np.hstack(joint_log_probs), axis=1, kind="stable")


def make_single_partition_router(dim: int) -> Router:
    """Create a router that assigns all `dim`-dimensional vectors to a single partition."""
    return Router(np.zeros((dim, 1)), np.zeros(1))


def fit_router(vectors: np.ndarray, num_partitions: int) -> Router:
    """Fit a router with `num_partitions` partitions on at least that many sampled unit vectors."""
    vectors = vectors.astype(np.float32)
    neighbours = build_knn_graph(vectors)
    labels = partition_graph(vectors, neighbours, num_partitions)
    targets = np.zeros((len(vectors), num_partitions), np.float32)
    np.add.at(targets, (np.arange(len(vectors))[:, None], labels[neighbours]), 1)
    return _fit_softmax(vectors, targets / neighbours.shape[1])


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, including the vector itself."""
    k = min(GRAPH_NEIGHBOURS + 1, len(vectors))
    neighbours = np.empty((len(vectors), k), np.intp)
    for start in range(0, len(vectors), 128):
        similarities = vectors[start : start + 128] @ vectors.T
        neighbours[start : start + 128] = np.argpartition(similarities, -k, axis=1)[
            :, -k:
        ]
    return neighbours


def partition_graph(
    vectors: np.ndarray, neighbours: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each vector to a partition, keeping sizes within about `MAX_IMBALANCE` of the mean.

    Starts from a balanced split of the space, then greedily moves vertices to the partition they
    have the most edges to, highest gain first, subject to the size limits.
    """
    num_vertices = len(vectors)
    labels = _bisect_recursively(vectors, num_partitions)
    sizes = np.bincount(labels, minlength=num_partitions).tolist()
    min_size = (1 - MAX_IMBALANCE) * num_vertices / num_partitions
    max_size = (1 + MAX_IMBALANCE) * num_vertices / num_partitions
    vertices = np.arange(num_vertices)
    src = np.repeat(vertices, neighbours.shape[1])
    dst = neighbours.ravel()
    src, dst = src[src != dst], dst[src != dst]
    for sweep in range(REFINEMENT_SWEEPS):
        edge_counts = np.zeros((num_vertices, num_partitions), np.int32)
        np.add.at(edge_counts, (src, labels[dst]), 1)
        np.add.at(edge_counts, (dst, labels[src]), 1)
        best_labels = edge_counts.argmax(axis=1)
        gains = edge_counts[vertices, best_labels] - edge_counts[vertices, labels]
        # Only half of the vertices may move per sweep; otherwise neighbours would keep swapping.
        candidates = np.flatnonzero((gains > 0) & (vertices % 2 == sweep % 2))
        for vertex in candidates[np.argsort(-gains[candidates], kind="stable")]:
            source = labels[vertex]
            target = best_labels[vertex]
            if sizes[source] > min_size and sizes[target] < max_size:
                sizes[source] -= 1
                sizes[target] += 1
                labels[vertex] = target
    return labels


def _bisect_recursively(vectors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign equal-sized partitions by recursive bisection on the first principal component."""
    labels = np.zeros(len(vectors), np.intp)
    if num_partitions > 1:
        centred = vectors - vectors.mean(axis=0)
        direction = centred[0]
        for _ in range(8):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        num_left = num_partitions // 2
        order = np.argsort(centred @ direction, kind="stable")
        left, right = np.split(order, [len(vectors) * num_left // num_partitions])
        labels[left] = _bisect_recursively(vectors[left], num_left)
        labels[right] = num_left + _bisect_recursively(
            vectors[right], num_partitions - num_left
        )
    return labels


def _fit_softmax(vectors: np.ndarray, targets: np.ndarray) -> Router:
    """Minimize cross-entropy on whitened inputs using gradient descent with momentum."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    whitening = eigenvectors / np.sqrt(
        np.abs(variances) + 0.01 * variances.mean() + 1e-9
    )
    inputs = np.column_stack([centred @ whitening, np.ones(len(vectors), np.float32)])
    weights = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        scores = inputs @ weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        residuals = scores / scores.sum(axis=1, keepdims=True) - targets
        velocity = 0.9 * velocity - 2 * inputs.T @ residuals / len(vectors)
        weights += velocity
    coefficients = (whitening @ weights[:-1]).astype(np.float64)
    return Router(coefficients, weights[-1] - mean @ coefficients)
