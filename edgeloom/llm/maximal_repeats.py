"""Find maximal repeats using the longest common prefix (LCP) interval tree of an enhanced suffix array.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from edgeloom.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets, sums
from edgeloom.llm.suffix_array import build_suffix_array

# Nested repeats emit the same suffix many times, so occurrences are yielded in chunks of roughly this size.
OCCURRENCES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class RepeatGroups:
    """Occurrences grouped by repeat. The slice ``bounds[i]:bounds[i + 1]`` holds all occurrences of repeat ``i``."""

    bounds: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


def find_maximal_repeats(
    symbols: np.ndarray, bounds: np.ndarray, min_length: int
) -> Iterator[RepeatGroups]:
    """Yield repeats of at least ``min_length`` symbols that cannot be extended without losing an occurrence.

    Sequences should be short, because their suffixes are compared in full.
    """
    suffix_array = build_suffix_array(
        symbols, bounds, int(np.diff(bounds).max()), min_length
    )
    offsets = suffix_array.starts - bounds[suffix_array.sequences]
    lcp = suffix_array.common_prefixes()
    lcp[lcp < min_length] = 0
    # Give each sequence start a unique sentinel so it differs from every symbol and every other start.
    left_symbols = np.where(
        offsets > 0, symbols[suffix_array.starts - 1], -1 - suffix_array.sequences
    )
    left_diverse = (left_symbols != np.roll(left_symbols, -1)) & (lcp > 0)

    # Prune subtrees whose suffixes all have the same left symbol, since they contain no maximal repeat.
    subtree_bounds = np.append(0, np.flatnonzero(lcp == 0) + 1)
    ranks = np.flatnonzero(
        np.repeat(sums(left_diverse, subtree_bounds) > 0, np.diff(subtree_bounds))
    )
    intervals = list(
        _left_diverse_intervals(lcp[ranks].tolist(), left_diverse[ranks].tolist())
    )
    if not intervals:
        return
    lengths, interval_starts, sizes = np.array(intervals).T
    for start, end in itertools.pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // OCCURRENCES_PER_CHUNK)
    ):
        chunk = slice(start, end)
        occurrence_ranks = ranks[concat_ranges(interval_starts[chunk], sizes[chunk])]
        occurrence_lengths = np.repeat(lengths[chunk], sizes[chunk])
        yield RepeatGroups(
            lengths_to_offsets(sizes[chunk]),
            suffix_array.sequences[occurrence_ranks],
            offsets[occurrence_ranks],
            occurrence_lengths,
        )


def _left_diverse_intervals(
    lcp: list[int], left_diverse: list[bool]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding ``(length, first rank, size)`` for each left-diverse node.

    For the suffixes of rank ``i`` and ``i + 1``, ``lcp[i]`` is the length of their longest common prefix
    and ``left_diverse[i]`` is true if they are preceded by different symbols.
    """
    stack = [(0, 0)]
    last_diverse_rank = -1
    for rank, (prefix_length, is_diverse) in enumerate(
        zip(lcp, left_diverse, strict=True)
    ):
        first_rank = rank
        while prefix_length < stack[-1][0]:
            length, first_rank = stack.pop()
            if last_diverse_rank >= first_rank:
                yield length, first_rank, rank - first_rank + 1
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, first_rank))
        if is_diverse:
            last_diverse_rank = rank
