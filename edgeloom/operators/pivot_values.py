"""Sparse vectors of per-pivot values, and their aggregation by account.

``slots`` is a bitmask with one bit per pivot, and ``numbers`` holds one double per set bit, so a row
stores values only for the pivots it uses. Spark sorts the rows by key, and NumPy aggregates each batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from edgeloom.plans.grouping import opens_group

KEY = ("id", "forward")
SCHEMA = "id bigint, forward boolean, slots binary, numbers binary"


class GroupedBatch:
    """A record batch in which rows with the same key are contiguous."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        is_group_start = opens_group(batch, KEY)
        self.keys = batch.select(KEY).filter(is_group_start)
        self._numbers = batch["numbers"]
        self._group = np.cumsum(is_group_start) - 1
        self._slots = _contents(batch["slots"], np.uint8).reshape(len(batch), -1)

    def slots(self, row_mask: np.ndarray) -> np.ndarray:
        """Unpack bitmasks into a key-by-pivot boolean matrix. ``row_mask`` must select at most one row per key."""
        bitmasks = np.zeros((len(self.keys), self._slots.shape[1]), np.uint8)
        bitmasks[self._group[row_mask]] = self._slots[row_mask]
        return np.unpackbits(bitmasks, axis=1).view(bool)

    def sums(self, row_mask: np.ndarray) -> np.ndarray:
        """Sum the rows selected by ``row_mask`` into a key-by-pivot matrix."""
        bitmasks = self._slots[row_mask]
        width = 8 * self._slots.shape[1]
        flat_indices = np.flatnonzero(np.unpackbits(bitmasks).view(bool))
        offsets = (self._group[row_mask] - np.arange(len(bitmasks))) * width
        flat_indices += np.repeat(
            offsets, np.bitwise_count(bitmasks).sum(axis=1, dtype=np.int64)
        )
        values = _contents(self._numbers.filter(row_mask), np.float64)
        return np.bincount(flat_indices, values, len(self.keys) * width).reshape(
            -1, width
        )


def summed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sum a sorted batch by key, returning one ``SCHEMA`` row per key."""
    groups = GroupedBatch(batch)
    sums = groups.sums(np.ones(len(batch), bool))
    return pack_batch(groups.keys, sums > 0, sums[sums > 0])


def pack_batch(
    keys: pa.RecordBatch, mask: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Build a ``SCHEMA`` batch from a boolean matrix and the values of its true cells in row-major order."""
    packed_values = _to_binary_array(
        values.astype(np.float64, copy=False), 8 * np.count_nonzero(mask, axis=1)
    )
    return keys.append_column("slots", pack_bitmasks(mask)).append_column(
        "numbers", packed_values
    )


def pack_bitmasks(mask: np.ndarray) -> pa.Array:
    """Pack a boolean matrix into a ``slots`` column with one bitmask per row."""
    return _to_binary_array(np.packbits(mask), np.full(len(mask), mask.shape[1] // 8))


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _contents(column: pa.Array, dtype: type) -> np.ndarray:
    """Return the concatenated values of a binary column as a flat array of ``dtype``."""
    if not len(column):
        return np.empty(0, dtype)
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].view(dtype)
