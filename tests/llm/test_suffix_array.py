"""Tests for suffix array construction within a single task."""

from __future__ import annotations

import os
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from edgeloom.llm import suffix_array


@pytest.mark.parametrize("kind", [np.uint8, np.uint16, np.uint32, np.uint64])
@pytest.mark.parametrize("depth", [1, 7, 8, 30])
def test_suffix_order_and_lcp_match_brute_force(kind, depth):
    symbols = np.tile(np.random.default_rng(0).integers(0, 2, 90), 2).astype(kind)
    index = suffix_array.build_suffix_array(symbols, np.arange(0, 181, 30), depth)
    suffixes = [
        symbols[start : start // 30 * 30 + 30].tolist()[:depth] for start in range(180)
    ]
    with_sentinels = [
        symbol
        for row in symbols.reshape(6, 30).tolist()
        for symbol in (*row, np.iinfo(kind).max)
    ] + [0] * depth
    order = sorted(
        range(180), key=lambda start: with_sentinels[start + start // 30 :][:depth]
    )
    lcp_lengths = [
        len(os.path.commonprefix([suffixes[left], suffixes[right]]))
        for left, right in pairwise(order)
    ]
    assert index.starts.tolist() == order
    assert index.common_prefixes().tolist() == [*lcp_lengths, 0]


def test_only_suffixes_with_shared_prefix_are_fully_compared(monkeypatch):
    as_bytes_spy = Mock(wraps=suffix_array._as_bytes)
    monkeypatch.setattr(suffix_array, "_as_bytes", as_bytes_spy)
    symbols = np.random.default_rng(1).integers(0, 255, 15_000).astype(np.uint8)
    symbols[-150:] = symbols[:150]
    suffix_array.build_suffix_array(
        symbols, np.arange(0, 15_001, 150), depth=150, min_length=100
    )
    assert sum(len(call.args[0]) for call in as_bytes_spy.call_args_list) == 2 * 51
