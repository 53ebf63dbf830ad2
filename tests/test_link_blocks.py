"""Tests for sum aggregation over block-partitioned edges."""

from __future__ import annotations

from collections import Counter

import pytest

from edgeloom.operators.pagerank import RankGraph
from edgeloom.plans.link_blocks import LinkBlocks, compute_id_ranges, explode_blocks
from edgeloom.plans.workspace import Workspace
from tests.support import (
    create_edges_df,
    random_edges,
    count_shuffled_rows,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(("sink", "repeats"), [(None, False), (0, True)])
def test_sums_across_blocks_and_partitions_match_brute_force(
    small_tasks, sink, repeats
):
    edges = random_edges(seed=1, accounts=200, count=700) + [
        (90, neighbor) for neighbor in range(-300, 600)
    ]
    edges += [(90, 91)] * 600 + [(2**63 - 1, 2**63 - 2), (2**63 - 2, -(2**63))]
    edges = [edge for edge in edges if edge[0] != sink]
    out_degree = Counter()
    sink_counts = Counter()
    in_sums = Counter()
    for src, dst in edges if repeats else set(edges):
        out_degree[src] += 1
        sink_counts[src] += dst == sink
        in_sums[dst] += src % 7
    with Workspace(small_tasks, "test") as workspace:
        edges_df = create_edges_df(small_tasks, edges)
        ranges = compute_id_ranges(edges_df)
        assert ranges.count > 8 and max(ranges.widths) > 1
        layout = LinkBlocks(edges_df, ranges, workspace, sink, repeats)
        vector = layout.pack(
            explode_blocks(layout.blocks, lost="lost").selectExpr("id", "pmod(id, 7)")
        )
        actual = collect_sorted_tuples(
            explode_blocks(
                layout.spread(vector), sent="out_degree", gone="lost", amount="received"
            )
        )
    assert actual == [
        (id, out_degree[id], sink_counts[id], in_sums[id])
        for id in sorted({*out_degree, *in_sums} - {sink})
    ]


def test_iteration_with_change_tracking_avoids_per_account_shuffle(small_tasks):
    with Workspace(small_tasks, "test") as workspace:
        graph = RankGraph(
            create_edges_df(
                small_tasks, random_edges(seed=2, accounts=500, count=1000)
            ),
            workspace,
        )
        ranking = graph.advance(graph.uniform_start())
        assert (
            count_shuffled_rows(
                small_tasks, lambda: graph.advance(ranking, track_change=True)
            )
            < 50
        )
