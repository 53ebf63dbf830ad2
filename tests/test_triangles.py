"""Tests for the three triangle counting modes, join strategies and incremental counts."""

from __future__ import annotations

import pytest

from edgeloom.operators.events import triangle_changes
from edgeloom.operators.triangle_search import STRATEGIES, TriangleSearch
from edgeloom.operators.triangles import MODES, id_cap_sweep, triangle_count
from edgeloom.plans.workspace import Workspace
from edgeloom.sources.literals import create_dataframe
from tests import brute_force
from tests.support import (
    create_edges_df,
    physical_plan,
    random_edges,
    collect_sorted_tuples,
)

PARALLEL_EDGES = [(1, 2)] * 4 + [(2, 3), (3, 1)]
LOOP_EDGES = [(4, 4), (4, 5), (5, 4)]


@pytest.mark.parametrize(
    ("edges", "paths", "walks", "no_return", "set_lookup"),
    [
        pytest.param([(1, 2), (2, 3), (3, 1)], 3, 1, 1, 1, id="cycle"),
        pytest.param([(1, 2), (2, 3), (1, 3)], 1, 0, 0, 0, id="transitive"),
        pytest.param([(1, 2), (2, 1)], 2, 0, 0, 0, id="reciprocal"),
        pytest.param(
            [(1, 2), (2, 1), (2, 3), (3, 2), (1, 3), (3, 1)], 12, 2, 2, 2, id="mutual"
        ),
        pytest.param(PARALLEL_EDGES, 9, 4, 4, 2, id="parallel"),
        pytest.param(LOOP_EDGES, 5, 1, 0, 1, id="loop"),
        pytest.param(PARALLEL_EDGES + LOOP_EDGES, 14, 5, 4, 3, id="mixed"),
    ],
)
def test_counts_match_hand_computed_values(
    spark, edges, paths, walks, no_return, set_lookup
):
    sweep_df = id_cap_sweep(create_edges_df(spark, edges), caps=[None])
    assert collect_sorted_tuples(sweep_df) == [
        ("none", len(edges), paths, walks, no_return, set_lookup)
    ]


@pytest.mark.parametrize(("max_id", "expected"), [(3, 0), (4, 4)])
def test_max_id_is_exclusive(spark, max_id, expected):
    assert (
        triangle_count(create_edges_df(spark, PARALLEL_EDGES), max_id).first().triangles
        == expected
    )


@pytest.mark.parametrize(("strategy", "mode"), list(zip(STRATEGIES, MODES * 2)))
def test_every_strategy_matches_brute_force(spark, strategy, mode):
    edges = random_edges(seed=1, accounts=30, count=500)
    result_df = triangle_count(
        create_edges_df(spark, edges), mode=mode, strategy=strategy
    )
    assert result_df.first().triangles == brute_force.triangle_sums(edges)[mode] // 3


def get_triangle_search_plan(session, strategy):
    with Workspace(session, "plan") as workspace:
        return physical_plan(
            TriangleSearch(
                create_edges_df(session, PARALLEL_EDGES), workspace, strategy=strategy
            ).triples()
        )


@pytest.mark.parametrize(
    ("strategy", "join", "intersects_lists"),
    [
        ("auto", "SortMergeJoin", True),
        ("merge", "SortMergeJoin", True),
        ("shuffle_hash", "ShuffledHashJoin", True),
        ("broadcast", "BroadcastHashJoin", False),
        ("adjacency", "BroadcastHashJoin", True),
    ],
)
def test_plan_uses_requested_join_strategy(spark, strategy, join, intersects_lists):
    session = spark.newSession()
    if strategy != "merge":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_triangle_search_plan(session, strategy)
    assert join in plan and ("array_intersect" in plan) == intersects_lists


@pytest.mark.parametrize("strategy", ["broadcast", "adjacency"])
def test_graph_above_size_limit_is_not_broadcast(strained, strategy):
    assert "Broadcast" not in get_triangle_search_plan(strained, strategy)
    assert (
        triangle_count(
            create_edges_df(strained, PARALLEL_EDGES + LOOP_EDGES), strategy=strategy
        )
        .first()
        .triangles
        == 5
    )


def test_scales_to_hub_with_ten_billion_two_hop_paths(spark):
    spokes_df = spark.range(1, 100_001)
    wheel_df = spokes_df.selectExpr(
        "stack(3, 0L, id, id, 0L, id, id + 1) AS (src, dst)"
    ).filter("dst <= 100000")
    assert triangle_count(wheel_df).first().triangles == 99_999


@pytest.mark.parametrize("argument", [{"mode": "undirected"}, {"strategy": "fastest"}])
def test_rejects_unknown_mode_or_strategy(spark, argument):
    with pytest.raises(ValueError, match="must be one of"):
        triangle_count(create_edges_df(spark, PARALLEL_EDGES), **argument)


def test_incremental_count_matches_full_recompute(strained):
    edges = sorted(set(random_edges(seed=2, accounts=60, count=600)))
    rows = [
        (src, dst, index % 41 != 0, index % 41 != 1)
        for index, (src, dst) in enumerate(edges)
    ]
    rows += [(100, 101, False, True), (101, 102, False, True), (102, 100, False, True)]
    changes_df = create_dataframe(
        strained, rows, "src bigint, dst bigint, before boolean, after boolean"
    )
    full_result = triangle_changes(changes_df).first()
    assert full_result.created > 1 and full_result.destroyed > 0
    assert (
        triangle_changes(changes_df, full_result.triangles_before).first()
        == full_result
    )
