"""Min-heaps that track which vectors in a block may need reassigning to another cluster.

A vector's gap is the distance to its second-nearest centroid minus the distance to its own. An iteration
shrinks the gap by at most its own centroid's shift plus the largest shift of any other. Each cluster accumulates
this bound as its drift. A heap key is the gap plus the drift at insertion, so keys never need updating: a gap expires
when the drift reaches its key (Hamerly and Drake, "Accelerating Lloyd's algorithm for k-means clustering", 2015).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from edgeloom.llm.vectors import sum_by_group

# A heap entry packs the key into the high bits and the vector's row index within its block into the low bits.
ROW_INDEX_BITS = 12
MAX_BLOCK_ROWS = 2**ROW_INDEX_BITS
# Distance bounds are fixed-point integers with this many units per quantization step, rounded conservatively.
DISTANCE_SCALE = 256


@dataclass(frozen=True, eq=False)
class Centroids:
    """The centroids for one iteration, and each cluster's cumulative drift since initialization."""

    points: np.ndarray
    drift: np.ndarray

    def moved_to(self, points: np.ndarray) -> Centroids:
        shifts = _distance_upper_bound(np.square(points - self.points).sum(axis=1))
        *_, second_largest, largest = np.sort([0, 0, *shifts])
        return Centroids(
            points,
            self.drift + shifts + np.where(shifts == largest, second_largest, largest),
        )


@dataclass
class GapHeaps:
    """One binary heap per cluster, and the ``sum_by_group`` totals of the vectors in each."""

    heaps: list[list[int]]
    totals: np.ndarray

    @classmethod
    def scan(cls, vectors: np.ndarray, centroids: Centroids) -> GapHeaps:
        num_clusters, dimension = centroids.points.shape
        gap_heaps = cls(
            [[] for _ in range(num_clusters)],
            np.zeros((num_clusters, dimension + 1), np.int64),
        )
        gap_heaps._push(vectors.astype(np.int64), np.arange(len(vectors)), centroids)
        return gap_heaps

    def rescan(self, vectors: np.ndarray, centroids: Centroids) -> int:
        """Reassign vectors with an expired gap to their nearest centroid's heap and return the number rescanned."""
        popped, counts = [], []
        for heap, drift in zip(self.heaps, centroids.drift.tolist(), strict=True):
            initial_size = len(heap)
            min_valid_entry = drift + 1 << ROW_INDEX_BITS
            while heap and heap[0] < min_valid_entry:
                popped.append(heapq.heappop(heap))
            counts.append(initial_size - len(heap))
        row_indices = np.array(popped, np.int64) % MAX_BLOCK_ROWS
        expired = vectors[row_indices].astype(np.int64)
        self.totals = self.totals - sum_by_group(
            expired, np.repeat(np.arange(len(counts)), counts), len(counts)
        )
        self._push(expired, row_indices, centroids)
        return len(popped)

    def clusters(self) -> np.ndarray:
        """Return the cluster assignment of each vector."""
        clusters = np.empty(sum(map(len, self.heaps)), np.int32)
        for cluster, heap in enumerate(self.heaps):
            clusters[np.array(heap, np.int64) % MAX_BLOCK_ROWS] = cluster
        return clusters

    def _push(
        self, vectors: np.ndarray, row_indices: np.ndarray, centroids: Centroids
    ) -> None:
        points = centroids.points
        distances = (
            np.square(vectors).sum(axis=1)[:, None]
            - 2 * vectors @ points.T
            + np.square(points).sum(axis=1)
        )
        clusters = distances.argmin(axis=1)
        sentinel = np.full(len(vectors), np.iinfo(np.int64).max)
        nearest, second_nearest = np.partition(
            np.column_stack([distances, sentinel]), 1, axis=1
        )[:, :2].T
        keys = (
            _distance_lower_bound(second_nearest)
            - _distance_upper_bound(nearest)
            + centroids.drift[clusters]
        )
        for cluster, entry in zip(
            clusters.tolist(),
            (keys << ROW_INDEX_BITS | row_indices).tolist(),
            strict=True,
        ):
            heapq.heappush(self.heaps[cluster], entry)
        self.totals = self.totals + sum_by_group(vectors, clusters, len(points))


def _distance_upper_bound(squared_distances: np.ndarray) -> np.ndarray:
    """Return a fixed-point upper bound on each distance. The extra unit covers rounding error in the square root."""
    return np.ceil(DISTANCE_SCALE * np.sqrt(squared_distances)).astype(np.int64) + (
        squared_distances > 0
    )


def _distance_lower_bound(squared_distances: np.ndarray) -> np.ndarray:
    return np.floor(DISTANCE_SCALE * np.sqrt(squared_distances)).astype(np.int64) - 1
