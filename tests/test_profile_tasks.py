"""Tests for task sizes in graph profiling."""

from __future__ import annotations

from edgeloom.operators.degrees import graph_profile
from tests.support import create_edges_df, collect_task_metrics, collect_sorted_tuples


def test_pair_counting_has_bounded_shuffle_read_per_task(small_tasks):
    edges = create_edges_df(
        small_tasks, [(src, dst) for src in range(70) for dst in range(src)]
    )
    actual = []
    task_metrics = collect_task_metrics(
        small_tasks, lambda: actual.extend(collect_sorted_tuples(graph_profile(edges)))
    )
    assert actual == [(0, 2415, 2415, 0, 70, 1, 1, 69, 69, 70 * 69 * 68 // 6)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        < 1000
    )
