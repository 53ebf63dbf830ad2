"""Tests for follow periods, new-follow origins, rank traps and file job inputs against pure-Python references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice, pairwise

import pytest

from edgeloom.jobs.ranking import rank_from_files, write_rank_input
from edgeloom.operators.history import follow_periods, new_follow_origins
from edgeloom.operators.traps import audit_traps
from edgeloom.queries.files import unreadable_line_stop_job
from edgeloom.sources.edge_files import RANK_SCHEMA
from edgeloom.sources.literals import create_dataframe
from edgeloom.sources.tables import EVENT_SCHEMA
from tests import awkward_tables, brute_force
from tests.awkward_tables import START_TIME
from tests.support import (
    Edge,
    create_edges_df,
    collect_as_dict,
    random_edges,
    shuffled_chain,
    count_shuffled_rows,
    collect_sorted_tuples,
)


def replay_events(
    edges: list[Edge], events: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Replay deduplicated events in order and return the expected follow periods and new-follow origins."""
    graph = set(edges)
    periods = defaultdict(list, {edge: [[None, None]] for edge in edges})
    origins = []
    for event_id, src, dst, kind, event_time, _ in sorted(
        set(events), key=lambda event: (event[4], event[0])
    ):
        if kind == "follow" and (src, dst) not in graph:
            followees = brute_force.followees(graph)
            followers = brute_force.followers(graph)
            if src != dst:
                two_hop_counts = len(followees[src] & followers[dst]), len(
                    followees[dst] & followers[src]
                )
                origins.append(
                    (event_id, src, dst, src in followees[dst], *two_hop_counts)
                )
            graph.add((src, dst))
            periods[src, dst].append([event_time, None])
        elif kind == "unfollow" and (src, dst) in graph:
            graph.remove((src, dst))
            periods[src, dst][-1][1] = event_time
    return [
        (*edge, index, *span)
        for edge, spans in periods.items()
        for index, span in enumerate(spans, 1)
    ], origins


def test_periods_and_origins_match_event_replay(strained):
    rng = random.Random(3)
    edges = random_edges(seed=3, accounts=8, count=25)
    events = []
    for event_id in rng.sample(range(-300, 300), 600):
        event_time = START_TIME + timedelta(seconds=rng.randrange(200))
        kind = rng.choice(["follow", "unfollow", "mute"])
        events.append(
            (event_id, rng.randrange(9), rng.randrange(7), kind, event_time, START_TIME)
        )
    input_dfs = create_edges_df(strained, edges), create_dataframe(
        strained, events + events[:50], EVENT_SCHEMA
    )
    periods, origins = replay_events(edges, events)

    def normalize_row(row: tuple) -> tuple:
        return tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )

    assert Counter(map(normalize_row, follow_periods(*input_dfs).collect())) == Counter(
        map(normalize_row, periods)
    )
    assert collect_sorted_tuples(new_follow_origins(*input_dfs)) == sorted(origins)


def test_shuffle_is_linear_in_event_count_for_high_churn_pairs(spark):
    events_df = spark.range(120_000).selectExpr(
        "id AS event_id",
        "id % 3 AS follower_id",
        "(id + 1) % 3 AS user_id",
        "if(id % 6 < 3, 'follow', 'unfollow') AS event_kind",
        "timestamp_seconds(id) AS event_time",
        "timestamp_seconds(id) AS logged_at",
    )

    def check_origins() -> None:
        counts_df = (
            new_follow_origins(create_edges_df(spark, []), events_df)
            .groupBy("src", "triangles_closed")
            .count()
        )
        assert collect_sorted_tuples(counts_df) == [
            (0, 0, 20_000),
            (1, 0, 20_000),
            (2, 1, 20_000),
        ]

    assert count_shuffled_rows(spark, check_origins) < 30 * 120_000


def test_traps_and_their_ranks_match_brute_force(spark):
    chain = shuffled_chain(seed=1, first_id=1000, length=40)
    links = [
        *chain,
        (chain[-1][1], chain[0][0]),
        *pairwise([*range(2000, 2030), 1000]),
        (2029, 1000),
        (0, 1000),
    ]
    links += [
        (-5, -5),
        (-5, -5),
        (-6, -6),
        (-6, -5),
        (-7, -8),
        (-8, -7),
        (-8, 0),
        (-9, -10),
        (-10, -9),
        (-10, -11),
    ]
    links += random_edges(seed=5, accounts=60, count=70) + [
        (70, 71),
        (71, 70),
        (71, 71),
        (9, 70),
        (9, 71),
    ]
    valid_links = [link for link in links if link[0]]
    pages = brute_force.ids(valid_links) - {0}
    out_degree = Counter(src for src, _ in valid_links)
    adjacency = brute_force.followees(valid_links)
    ranks = initial_ranks = {page: float(page % 3) for page in pages}
    for _ in range(2):
        dangling_mass = sum(ranks.values()) - sum(
            ranks[src] / out_degree[src] for src, dst in valid_links if dst
        )
        contribs = {
            page: sum(
                ranks[src] / out_degree[src] for src, dst in valid_links if dst == page
            )
            for page in pages
        }
        ranks = {page: contribs[page] + dangling_mass / len(pages) for page in pages}

    reachable = {
        page: frozenset(brute_force.bfs_distances(adjacency, page))
        for page in [0, *pages]
    }
    traps = {
        reachable[page]
        for page in out_degree
        if all(page in reachable[other] for other in reachable[page])
    }
    expected = [
        (
            min(trap),
            len(trap),
            sum(src not in trap and dst in trap for src, dst in valid_links),
        )
        + tuple(
            pytest.approx(sum(map(rank_by_page.get, trap)))
            for rank_by_page in (initial_ranks, ranks)
        )
        for trap in sorted(traps, key=min)
    ]
    initial_df = create_dataframe(
        spark, [row for row in initial_ranks.items() if row[1]] * 2, RANK_SCHEMA
    )
    assert len(expected) >= 3
    assert (
        collect_sorted_tuples(
            audit_traps(create_edges_df(spark, links), initial_df, iterations=2, sink=0)
        )
        == expected
    )


def test_exported_rank_input_yields_same_ranks_as_source_graph(spark, tmp_path):
    edges = random_edges(seed=6, accounts=30, count=50) + [
        (-(2**63), 0),
        (0, 2**63 - 1),
    ]
    pages_df = write_rank_input(create_edges_df(spark, edges), str(tmp_path / "input"))
    assert collect_sorted_tuples(pages_df) == list(
        enumerate(sorted(brute_force.ids(edges)), start=1)
    )
    ranks_df = rank_from_files(
        spark, str(tmp_path / "input"), str(tmp_path / "ranks"), iterations=2
    )
    expected = next(islice(brute_force.pagerank_iterations(edges, alpha=0), 2, None))
    assert collect_as_dict(
        ranks_df.toDF("page", "rank").join(pages_df, "page"), "id", "rank"
    ) == pytest.approx(expected)


def test_each_strict_job_fails_only_when_its_own_input_is_malformed(spark, tmp_path):
    rows = {
        "edge_lines": list(enumerate(["1,2", "2,03,extra", "+3,1"])),
        "page_links": [(1, 2), (2, 0), (None, 2)],
    }
    result_df = unreadable_line_stop_job(spark, awkward_tables.write(tmp_path, rows))
    assert collect_sorted_tuples(result_df) == [
        ("ranking", 3, 1, True, 0),
        ("triangles", 3, 0, False, 2),
    ]
