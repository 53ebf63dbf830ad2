"""Best-fit decreasing bin packing, computed from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are windows with equal remaining capacity. Both are
therefore processed in runs, so the cost depends on the window size but not on the number of pieces.
The result is the same as placing the pieces one at a time (Ding et al., "Fewer truncations improve
language modeling", 2024).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of consecutive ``pieces`` of equal ``length`` assigned to consecutive windows, ``per_window`` to each.

    ``first_piece`` is the number of pieces placed before this run; ``offset`` is the token count already in each window.
    """

    length: int
    first_piece: int
    pieces: int
    first_window: int
    per_window: int
    offset: int


class WindowCapacityIndex:
    """Ranges of window ids indexed by remaining capacity. A segment tree counts the ranges per capacity."""

    def __init__(self, size: int) -> None:
        self._leaves = 1 << size.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._ranges: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def add(self, capacity: int, first_window: int, count: int) -> None:
        """Add ``count`` consecutive windows starting at ``first_window``. Full windows are not tracked."""
        if capacity and count:
            heapq.heappush(self._ranges[capacity], (first_window, count))
            self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int, int]:
        """Pop the smallest ``(capacity, first_window, count)`` that can hold ``length``. Such a range must exist."""
        node = self._leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            node += 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return capacity, *heapq.heappop(self._ranges[capacity])

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._tree[node] += delta
            node //= 2


def best_fit_decreasing(counts: Mapping[int, int], size: int) -> Iterator[PlacementRun]:
    """Pack ``counts[length]`` pieces of each length, longest first, each into the fullest window that can hold it.

    Ties go to the earliest window. Each run either at least halves its windows' remaining capacity or
    exhausts a length, so there are O(size log size) runs.
    """
    if not all(length is not None and 0 < length <= size for length in counts):
        raise ValueError(f"A piece must have from 1 to {size} tokens")
    windows, num_placed = WindowCapacityIndex(size), 0
    windows.add(size, 0, sum(counts.values()))
    for length, num_remaining in sorted(counts.items(), reverse=True):
        while num_remaining:
            capacity, first_window, count = windows.take_tightest(length)
            per_window = min(capacity // length, num_remaining)
            windows_used = min(count, num_remaining // per_window)
            yield PlacementRun(
                length,
                num_placed,
                windows_used * per_window,
                first_window,
                per_window,
                size - capacity,
            )
            windows.add(capacity - per_window * length, first_window, windows_used)
            windows.add(capacity, first_window + windows_used, count - windows_used)
            num_placed += windows_used * per_window
            num_remaining -= windows_used * per_window
