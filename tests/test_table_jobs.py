"""Tests for jobs that maintain stored tables: strict loads, reruns, replays and partial failures."""

from __future__ import annotations

from itertools import islice

import pytest
from pyspark.sql.functions import col, lit

from edgeloom.cli import main
from edgeloom.jobs.errors import RunMismatchError, ValidationError
from edgeloom.jobs.ingest import EdgeLoader
from edgeloom.jobs.maintenance import EdgeTable, FollowerCountTable
from edgeloom.jobs.ranking import (
    RankTable,
    ResumableRanking,
    get_rank_report_table,
    validate_and_rank,
)
from edgeloom.queries.updates import CURRENT_EDGES_SQL, FOLLOWER_CHANGES_SQL
from edgeloom.sources import tables
from edgeloom.sources.edge_files import RANK_SCHEMA
from edgeloom.sources.literals import create_dataframe
from edgeloom.sources.tables import LINE_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_table,
    create_edges_df,
    collect_as_dict,
    random_edges,
    run_sql,
    write_text_folder,
    collect_sorted_tuples,
)


def test_rerun_completes_interrupted_load_and_is_idempotent(spark, tmp_path):
    lines = create_dataframe(spark, [(1, "1,2"), (2, " 3,4"), (5, "1,2")], LINE_SCHEMA)
    loader = EdgeLoader(spark, str(tmp_path))
    loader.load(lines, "monday")
    next(tmp_path.glob("edges/*/_SUCCESS")).unlink()
    assert loader.edges.read().collect() == []
    for _ in range(2):
        loader.load(lines, "monday")
        assert collect_sorted_tuples(loader.edges.read()) == [(1, 1, 2), (5, 1, 2)]
        assert collect_sorted_tuples(loader.quarantine.read()) == [
            (2, " 3,4", "bad_follower")
        ]


def test_strict_load_publishes_only_report_on_malformed_line(spark, tmp_path):
    loader = EdgeLoader(spark, str(tmp_path))
    with pytest.raises(ValidationError, match="one_field"):
        loader.load_strictly(
            create_dataframe(spark, [(1, "1,2"), (2, "3")], LINE_SCHEMA), "monday"
        )
    assert not loader.edges.exists()
    assert collect_sorted_tuples(loader.report.read()) == [
        ("clean", 1, 1, False),
        ("one_field", 1, 2, True),
    ]

    loader.load_strictly(
        create_dataframe(spark, [(1, "1,2"), (2, "03,3")], LINE_SCHEMA), "monday"
    )
    assert collect_sorted_tuples(loader.edges.read()) == [(1, 1, 2), (2, 3, 3)]


def test_strict_ranking_requires_valid_initial_ranks(spark, tmp_path):
    links = create_edges_df(spark, [(1, 2), (2, 0)])
    with pytest.raises(
        ValidationError, match="1 ids with a problem, 2 rank rows without a page id"
    ):
        validate_and_rank(
            links,
            create_dataframe(spark, [(1, 1.0), (None, 0.5), (None, 0.5)], RANK_SCHEMA),
            str(tmp_path),
        )
    assert collect_sorted_tuples(
        get_rank_report_table(spark, str(tmp_path)).read()
    ) == [(2, "missing", 0)]

    ranks = validate_and_rank(
        links,
        create_dataframe(spark, [(0, 0.0), (1, 0.5), (2, 0.5)], RANK_SCHEMA),
        str(tmp_path),
    )
    assert sum(collect_as_dict(ranks, "id", "rank").values()) == pytest.approx(1)
    assert get_rank_report_table(spark, str(tmp_path)).read().collect() == []


def test_resume_skips_completed_iterations_and_ignores_partial_write(spark, tmp_path):
    edges = random_edges(seed=14, accounts=20, count=40)
    ResumableRanking(spark, str(tmp_path)).run(
        create_edges_df(spark, edges), iterations=3
    )
    next(tmp_path.glob("iteration-3/*/_SUCCESS")).unlink()
    completed_paths = sorted(tmp_path.glob("iteration-[12]/*"))

    resumed_job = ResumableRanking(spark, str(tmp_path))
    assert resumed_job.finished_iterations() == 2
    ranks = resumed_job.run(create_edges_df(spark, edges), iterations=4)
    assert collect_as_dict(ranks, "id", "rank") == pytest.approx(
        next(islice(brute_force.pagerank_iterations(edges), 4, None))
    )
    assert sorted(tmp_path.glob("iteration-[12]/*")) == completed_paths
    with pytest.raises(ValueError, match="exactly one usable rank"):
        resumed_job.run(create_edges_df(spark, [*edges, (1, 99)]), iterations=5)


@pytest.mark.parametrize(
    ("last_edge", "options"),
    [((1, 3), {"alpha": 0.9}), ((1, 3), {"sink": 9}), ((3, 2), {})],
)
def test_resume_rejects_changed_settings_or_edges(spark, tmp_path, last_edge, options):
    job = ResumableRanking(spark, str(tmp_path))
    cycle = [(1, 2), (2, 3), (3, 1)]
    job.run(create_edges_df(spark, [*cycle, (1, 3)]), iterations=1)
    with pytest.raises(RunMismatchError):
        job.run(create_edges_df(spark, [*cycle, last_edge]), iterations=2, **options)
    assert job.finished_iterations() == 1


def test_refresh_replaces_stored_ranks(spark, tmp_path):
    table = RankTable(spark, str(tmp_path))
    table.publish(create_edges_df(spark, [(1, 2), (2, 1)]), iterations=1)
    refreshed = table.refresh(create_edges_df(spark, [(2, 3), (3, 2)]), iterations=1)
    assert collect_sorted_tuples(refreshed) == [(2, 0.5, 0.5), (3, None, 0.5)]
    assert collect_sorted_tuples(table.read()) == [(2, 0.5), (3, 0.5)]


def test_edge_table_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    table = EdgeTable(spark, str(tmp_path))
    events = tables.follow_events(spark, awkward_dir)
    table.create(tables.follows(spark, awkward_dir))
    is_recent = col("event_time") > lit("2024-03-11T00:00:00Z").cast("timestamp")
    for batch_id, df in {
        "recent": events.filter(is_recent),
        "old": events.filter(~is_recent),
        "again": events,
    }.items():
        table.merge_events(df, batch_id)
    table.create(tables.follows(spark, awkward_dir))
    assert table.updates(events).collect() == []
    assert_same_table(table.read().toArrow(), run_sql(CURRENT_EDGES_SQL, awkward_dir))


@pytest.mark.parametrize(
    ("unwritten", "labels"),
    [
        (["edges"], ["march", "march-again"]),
        (["edges"], ["other"]),
        (["edges", "counts"], ["other"]),
    ],
)
def test_counts_are_correct_after_crash_between_writes_and_replay(
    spark, awkward_dir, tmp_path, unwritten, labels
):
    table = FollowerCountTable(spark, str(tmp_path))
    events = tables.follow_events(spark, awkward_dir)
    table.create(tables.follows(spark, awkward_dir))
    table.merge_events(events, "march")
    for table_name in unwritten:
        next(tmp_path.glob(f"{table_name}/*.march.*/_SUCCESS")).unlink()
    for label in labels:
        table.merge_events(events, label)
    assert_same_table(
        table.read().toArrow(), run_sql(FOLLOWER_CHANGES_SQL, awkward_dir)
    )


def test_cli_ingests_edges(spark, awkward_dir, tmp_path):
    args = ["ingest", f"{awkward_dir}/edge_lines.parquet", str(tmp_path), "monday"]
    assert main([*args, "--strict"]) == 1
    assert main(args) == 0
    assert (
        EdgeLoader(spark, str(tmp_path)).outcomes().count()
        == tables.edge_lines(spark, awkward_dir).count()
    )


def test_cli_merges_events(spark, awkward_dir, tmp_path):
    table_dir = str(tmp_path / "table")
    main(
        [
            "create-table",
            "edges",
            write_text_folder(tmp_path / "crawl", ["101,102", "101,103"]),
            table_dir,
        ]
    )
    main(
        [
            "merge-events",
            "edges",
            f"{awkward_dir}/follow_events.parquet",
            table_dir,
            "march",
        ]
    )
    assert collect_sorted_tuples(
        EdgeTable(spark, table_dir).read().filter("src = 101")
    ) == [(101, 103, None)]


def test_cli_runs_ranking_jobs(spark, tmp_path):
    edges_path = write_text_folder(tmp_path / "in" / "edges.txt", ["1,2", "2,0"])
    write_text_folder(tmp_path / "in" / "pagerank.txt", ["1,0.5", "2,-1"])
    assert main(["rank-strictly", str(tmp_path / "in"), str(tmp_path / "strict")]) == 1
    assert collect_sorted_tuples(
        get_rank_report_table(spark, str(tmp_path / "strict" / "report")).read()
    ) == [(2, "bad_rank", 1)]
    assert (
        main(
            [
                "rank-resumably",
                edges_path,
                str(tmp_path / "run"),
                "--iterations",
                "1",
                "--sink",
                "0",
            ]
        )
        == 0
    )
    assert ResumableRanking(spark, str(tmp_path / "run")).finished_iterations() == 1
