"""Tests for streaming triangle counts when batches are large relative to the stored graph."""

from __future__ import annotations

from edgeloom.streaming.edges import TriangleCountStream
from tests.support import create_edges_df, collect_sorted_tuples


def test_only_small_batches_look_up_adjacent_edges(spark, tmp_path, monkeypatch):
    job = TriangleCountStream(spark, str(tmp_path))
    lookup_key_counts = []
    original_lookup = job._incoming.lookup
    monkeypatch.setattr(
        job._incoming,
        "lookup",
        lambda keys: lookup_key_counts.append(keys.count()) or original_lookup(keys),
    )
    for batch_index, edges in enumerate(
        [[(1, 2), (2, 3), (4, 5)], [(3, 1), (5, 6), (1, 2)], [(6, 4)]]
    ):
        job.write(create_edges_df(spark, edges), f"batch-{batch_index}")
    assert collect_sorted_tuples(job.result()) == [(6, 2)]
    assert lookup_key_counts == [1]
