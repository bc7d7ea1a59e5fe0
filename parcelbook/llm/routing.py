"""Learn a partitioning of a vector space from a sample of unit vectors.

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a small classifier
generalizes those partitions to the whole space (Dong, Indyk, Razenshteyn and Wagner, "Learning
space partitions for nearest neighbor search", 2020). One sample supports a limited number of partitions,
so the space is first split into regions, and each region is then partitioned using its own sample.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 0.1
_SWEEPS = 40
_STEPS, _BATCH, _LEARNING_RATE = 600, 512, 0.3


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def learn(cls, points: np.ndarray, num_partitions: int) -> Router:
        """Train a router with ``num_partitions`` partitions, capped at the number of distinct points."""
        points = np.unique(points.astype(np.float32), axis=0)
        num_partitions = min(num_partitions, len(points))
        if num_partitions <= 1:
            return cls(np.zeros((points.shape[1], 1)), np.zeros(1))
        graph = build_knn_graph(points)
        return _fit_classifier(
            points,
            graph,
            partition_graph(points, graph, num_partitions),
            num_partitions,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Router:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, weights=self.weights, bias=self.bias)
        return buffer.getvalue()

    @property
    def parts(self) -> int:
        return len(self.bias)

    def best(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.weights + self.bias).argmax(axis=1)

    def log_chances(self, points: np.ndarray) -> np.ndarray:
        logits = points @ self.weights + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class RouterTree:
    """A top-level router over regions, plus one router per region. Partition ids are consecutive across regions."""

    top: Router
    regions: list[Router]

    @property
    def parts(self) -> int:
        return sum(region.parts for region in self.regions)

    @property
    def vector_length(self) -> int:
        return len(self.top.weights)

    def best(self, points: np.ndarray) -> np.ndarray:
        """Return the most probable partition of the most probable region, evaluating two routers per point."""
        region_ids = self.top.best(points)
        partition_ids = np.cumsum([0, *(region.parts for region in self.regions)])[
            region_ids
        ]
        for region_id in np.unique(region_ids):
            partition_ids[region_ids == region_id] += self.regions[region_id].best(
                points[region_ids == region_id]
            )
        return partition_ids

    def log_chances(self, points: np.ndarray) -> np.ndarray:
        region_log_probs = self.top.log_chances(points)
        return np.hstack(
            [
                region_log_probs[:, [i]] + region.log_chances(points)
                for i, region in enumerate(self.regions)
            ]
        )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, excluding the point itself."""
    degree = min(_GRAPH_DEGREE, len(points) - 1)
    blocks = []
    for start in range(0, len(points), _BATCH):
        similarities = points[start : start + _BATCH] @ points.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(
            np.argpartition(similarities, -degree, axis=1)[:, -degree:].copy()
        )
    return np.concatenate(blocks)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each point to a partition by label propagation, keeping partition sizes within 10% of the mean.

    Labels are initialized by an exactly balanced bisection. In each iteration, a random half of the points
    propose a move to the most common partition among their neighbours, and the moves with the highest
    gain are applied as far as the size bounds allow.
    """
    n = len(points)
    indices = np.arange(len(points))
    rng = np.random.default_rng(0)
    labels = _bisect(points, num_partitions)
    min_size = math.floor(n / num_partitions * (1 - _MAX_IMBALANCE))
    max_size = math.ceil(n / num_partitions * (1 + _MAX_IMBALANCE))
    src = np.repeat(indices, graph.shape[1])
    dst = graph.ravel()
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    for _ in range(_SWEEPS):
        votes = np.bincount(
            src * num_partitions + labels[dst], minlength=n * num_partitions
        ).reshape(n, num_partitions)
        targets = votes.argmax(axis=1)
        sizes = np.bincount(labels, minlength=num_partitions)
        gains = votes[indices, targets] - votes[indices, labels]
        candidates = np.flatnonzero((gains > 0) & (rng.random(n) < 0.5))
        candidates = candidates[np.argsort(-gains[candidates], kind="stable")]
        candidates = candidates[
            _cumulative_count(targets[candidates])
            < (max_size - sizes)[targets[candidates]]
        ]
        candidates = candidates[
            _cumulative_count(labels[candidates])
            < (sizes - min_size)[labels[candidates]]
        ]
        labels[candidates] = targets[candidates]
    return labels


def _bisect(points: np.ndarray, num_partitions: int) -> np.ndarray:
    """Split points into equal-sized partitions by recursive bisection on the first principal component."""
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        centred = points - points.mean(axis=0)
        half = num_partitions // 2
        direction = centred[np.square(centred).sum(axis=1).argmax()]
        for _ in range(8):
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        low, high = np.split(
            np.argsort(centred @ direction), [len(points) * half // num_partitions]
        )
        labels[low], labels[high] = _bisect(points[low], half), half + _bisect(
            points[high], num_partitions - half
        )
    return labels


def _cumulative_count(values: np.ndarray) -> np.ndarray:
    """Count, for each entry, the earlier entries with the same value."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.int64)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return counts


def _fit_classifier(
    points: np.ndarray, graph: np.ndarray, labels: np.ndarray, num_partitions: int
) -> Router:
    """Fit a router with AdaGrad on soft labels from each point and its neighbours, so it also learns the probe order."""
    mean = points.mean(axis=0)
    rng = np.random.default_rng(0)
    std = (points - mean).std() or 1
    inputs = np.column_stack([(points - mean) / std, np.ones(len(points), np.float32)])
    neighbour_labels = labels[np.column_stack([np.arange(len(points)), graph])]
    weights, squared_grad_sum = np.zeros(
        (2, inputs.shape[1], num_partitions), np.float32
    )
    for _ in range(_STEPS):
        batch = rng.integers(len(points), size=_BATCH)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(_BATCH)[:, None], neighbour_labels[batch]),
            np.float32(1 / neighbour_labels.shape[1]),
        )
        gradient = inputs[batch].T @ errors
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / (np.sqrt(squared_grad_sum) + 1e-6)
    coefficients = weights[:-1].astype(np.float64) / std
    return Router(coefficients, weights[-1] - mean @ coefficients)
