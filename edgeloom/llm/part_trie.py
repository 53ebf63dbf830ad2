"""A trie over subvector components that reuses partial distances across subvectors with a common prefix."""

from __future__ import annotations

import numpy as np

# Maximum number of adjacent nodes processed per batch, so that their distances fit in the CPU cache.
RUN_NODES = 1024


class SubvectorTrie:
    """A trie built from lexicographically sorted matrix rows. Duplicate rows share a leaf.

    A node at depth ``d`` represents a row prefix of ``d + 1`` components. Nodes at each depth are
    numbered in sorted order, so the children of adjacent nodes are contiguous.
    """

    def __init__(self, parts: np.ndarray) -> None:
        new_node_mask = np.ones(parts.shape[::-1], bool)
        new_node_mask[:, 1:] = np.logical_or.accumulate((parts[1:] != parts[:-1]).T)
        node_ids = np.zeros(len(parts), np.int64)
        self._values, self._parents = [], []
        for components, is_new in zip(parts.T, new_node_mask, strict=True):
            self._values.append(components[is_new])
            self._parents.append(node_ids[is_new])
            node_ids = np.cumsum(is_new) - 1
        self._leaves = node_ids

    @property
    def node_count(self) -> int:
        """The number of nodes. A search computes one squared difference per node and codebook entry."""
        return sum(map(len, self._values))

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest codebook entry and its squared distance. Ties go to the lowest index.

        The traversal is depth-first. Each node adds its component's squared differences to its parent's
        partial distances to all entries, and each leaf takes the minimum.
        """
        nearest_entries, min_distances = np.empty((2, len(self._values[-1])), np.int64)
        stack = self._children(
            depth=-1, first=0, distances=np.zeros((1, len(codebook)), np.int64)
        )
        while stack:
            depth, nodes, first_parent, parent_distances = stack.pop()
            distances = np.square(self._values[depth][nodes, None] - codebook[:, depth])
            distances += parent_distances[self._parents[depth][nodes] - first_parent]
            if depth + 1 < len(self._values):
                stack += self._children(depth, nodes.start, distances)
            else:
                nearest_entries[nodes], min_distances[nodes] = distances.argmin(
                    axis=1
                ), distances.min(axis=1)
        return nearest_entries[self._leaves], min_distances[self._leaves]

    def _children(
        self, depth: int, first: int, distances: np.ndarray
    ) -> list[tuple[int, slice, int, np.ndarray]]:
        """Return batches of children, in reverse order, for the ``len(distances)`` nodes starting at ``first``."""
        low, high = np.searchsorted(
            self._parents[depth + 1], [first, first + len(distances)]
        ).tolist()
        starts = reversed(range(low, high, RUN_NODES))
        return [
            (depth + 1, slice(start, min(start + RUN_NODES, high)), first, distances)
            for start in starts
        ]
