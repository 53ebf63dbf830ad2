"""Tests for task sizes when counting followers in sliding windows."""

from __future__ import annotations

from edgeloom.streaming.events import TrendingStream
from tests.support import collect_task_metrics, collect_sorted_tuples


def test_window_aggregation_has_bounded_shuffle_read_per_task(small_tasks, tmp_path):
    job = TrendingStream(small_tasks, str(tmp_path))
    df = small_tasks.range(400).selectExpr(
        "if(id < 10, 0, id) AS id", "100L AS hour", "id + 1000 AS src"
    )
    task_metrics = collect_task_metrics(small_tasks, lambda: job.write(df, "batch-0"))
    actual = collect_sorted_tuples(
        job.result().selectExpr(
            "id", "unix_seconds(window_start) div 3600", "new_followers"
        )
    )
    assert actual == [(0, start, 10) for start in range(95, 101)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        < 500
    )
