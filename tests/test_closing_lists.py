"""Tests for closing-edge counts computed from paths shuffled as lists."""

from __future__ import annotations

from collections import Counter

from edgeloom.operators.paths import closing_edge_counts
from tests.support import create_edges_df, count_shuffled_rows, collect_sorted_tuples


def test_only_paths_from_hot_keys_are_shuffled_individually(small_tasks):
    edges = [(src, 0) for src in range(1, 151)] + [(0, dst) for dst in range(140, 200)]
    edges += [(900, dst) for dst in range(1000, 1260)] + [
        (901, 900),
        (901, 900),
        (1000, 901),
        (5, 5),
        (160, 1),
    ]
    actual = []
    edges_df = create_edges_df(small_tasks, edges)
    shuffled_rows = count_shuffled_rows(
        small_tasks,
        lambda: actual.extend(collect_sorted_tuples(closing_edge_counts(edges_df))),
    )
    edge_counts = Counter(edges)
    path_counts = Counter(
        (c, a) for a, b in edges for mid, c in edges if b == mid and a != c
    )
    assert actual == [
        (*pair, edge_counts[pair], path_counts[pair])
        for pair in sorted({*edge_counts, *path_counts})
    ]
    assert shuffled_rows < len(path_counts) / 2
