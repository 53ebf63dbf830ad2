"""In-memory suffix array over the sequences of a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from edgeloom.llm.arrays import window_starts

# Most suffixes differ within this many leading bytes, which are compared as a single integer.
PREFIX_BYTES = 8


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes sorted lexicographically by their leading symbols.

    The ``i``-th suffix starts at offset ``starts[i]`` in the concatenated sequences, belongs to sequence
    ``sequences[i]`` and has ``lengths[i]`` symbols. ``keys[i]`` is its sort key.
    """

    starts: np.ndarray
    sequences: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray

    def common_prefixes(self) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with the next, capped at the depth; 0 for the last."""
        prefixes = self.keys[:, : PREFIX_BYTES // self.keys.itemsize]
        lcp = np.zeros(len(prefixes), np.int64)
        lcp[:-1] = _common_prefix_lengths(prefixes[:-1], prefixes[1:])
        tied_indices = np.flatnonzero(lcp == prefixes.shape[1])
        lcp[tied_indices] = _common_prefix_lengths(
            self.keys[tied_indices], self.keys[tied_indices + 1]
        )
        return np.minimum(lcp, np.minimum(self.lengths, np.roll(self.lengths, -1)))

    def find(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search the range of suffixes that begin with ``patterns[i, :lengths[i]]``, for each ``i``."""
        is_padding = np.arange(self.keys.shape[1]) >= lengths[:, None]
        lower_keys, upper_keys = (
            _as_bytes(
                np.where(is_padding, fill_value, patterns).astype(self.keys.dtype)
            )
            for fill_value in (0, np.iinfo(self.keys.dtype).max)
        )
        keys = _as_bytes(self.keys)
        return np.searchsorted(keys, lower_keys), np.searchsorted(
            keys, upper_keys, side="right"
        )


def build_suffix_array(
    symbols: np.ndarray, bounds: np.ndarray, depth: int, min_length: int = 1
) -> SuffixArray:
    """Sort the suffixes that have at least ``min_length`` symbols by their first ``depth`` symbols.

    ``symbols`` is an unsigned array. The maximum value of its dtype terminates each sequence, so common
    prefixes and matches never cross a sequence boundary.
    """
    terminator = np.iinfo(symbols.dtype).max
    terminated = np.pad(np.insert(symbols, bounds[1:], terminator), (0, depth))
    windows = sliding_window_view(
        terminated.astype(symbols.dtype.newbyteorder(">")), depth
    )
    starts = window_starts(bounds, min_length)
    sequence_ids = np.repeat(
        np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - min_length + 1, 0)
    )
    order = _stable_argsort(windows, starts + sequence_ids)
    starts = starts[order]
    sequence_ids = sequence_ids[order]
    return SuffixArray(
        starts,
        sequence_ids,
        bounds[1:][sequence_ids] - starts,
        windows[starts + sequence_ids],
    )


def _stable_argsort(windows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the stable sort order of ``windows[places]``, comparing full windows only when their prefixes tie."""
    prefix_width = PREFIX_BYTES // windows.itemsize
    if windows.shape[1] < prefix_width:
        return np.argsort(_as_bytes(windows[places]), kind="stable")
    prefixes = (
        windows[:, :prefix_width].view(f">u{PREFIX_BYTES}")[places, 0].astype(np.uint64)
    )
    order = np.argsort(prefixes)
    is_tied = np.zeros(len(order), bool)
    is_tied[1:] = np.diff(prefixes[order]) == 0
    is_tied[:-1] |= is_tied[1:]
    tied_indices = np.sort(order[is_tied])
    order[is_tied] = tied_indices[
        np.argsort(_as_bytes(windows[places[tied_indices]]), kind="stable")
    ]
    return order


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of rows."""
    is_mismatch = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(axis=1)


def _as_bytes(keys: np.ndarray) -> np.ndarray:
    """View each row of big-endian symbols as a single value that preserves lexicographic order."""
    return keys.view(f"V{keys.shape[1] * keys.itemsize}").ravel()
