"""NumPy helpers for ragged arrays, stored as flat values plus offsets.

``offsets`` always has one more entry than there are sequences: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

WindowCombiner = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets (prefix sums starting at 0)."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each integer sequence. An empty sequence sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of ``width`` elements that fits within one sequence."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def reduce_windows(
    values: np.ndarray, width: int, combine: WindowCombiner
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values in log(width) passes.

    ``combine(left, right, shift)`` merges the results of two windows that start ``shift`` apart.
    The windows may overlap.
    """
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:], shift)
        current_width += shift
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of ``width`` well-distributed 64-bit values."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        combined = left * np.uint64(pow(HASH_MULTIPLIER, shift, 2**64))
        combined += right
        return combined

    return reduce_windows(hashes, width, combine_hashes)


def string_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a well-distributed 64-bit hash of each byte sequence. Sequences must not end in a zero byte."""
    powers = np.cumprod(np.broadcast_to(np.uint64(HASH_MULTIPLIER), len(data) + 1))
    # The modular inverses make each hash independent of the sequence's start offset.
    inverses = powers[len(data) - offsets[:-1]] * np.uint64(
        pow(HASH_MULTIPLIER, -len(data), 2**64)
    )
    hashes = (
        np.add.reduceat(np.multiply(powers[:-1], data, out=powers[:-1]), offsets[:-1])
        * inverses
    )
    return hashes ^ hashes >> np.uint64(32)


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Encode windows of ``width`` non-negative 32-bit ids. Codes are equal if and only if the windows are."""
    return reduce_windows(ids, width, lambda left, right, _: pair_ids(left, right))


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of non-negative 32-bit ids as dense, collision-free integer codes."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def subtract_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    excluded_starts: np.ndarray,
    excluded_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Subtract excluded ranges from disjoint half-open spans. The ranges must be disjoint and inside the spans."""
    starts = np.sort(np.append(starts, excluded_ends))
    ends = np.sort(np.append(ends, excluded_starts))
    return starts[starts < ends], ends[starts < ends]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
