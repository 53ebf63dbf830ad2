"""Tests for streaming jobs: crash recovery, out-of-order data and watermarks."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id

from edgeloom.cli import main
from edgeloom.plans.partitioning import with_shuffle_partitions
from edgeloom.queries import streams
from edgeloom.session import BUCKET_ROWS
from edgeloom.sources import tables
from edgeloom.sources.literals import create_dataframe
from edgeloom.sources.tables import EVENT_SCHEMA
from edgeloom.streaming import edges, events
from edgeloom.streaming.replay import replay, read_parquet_stream
from tests.awkward_tables import START_TIME
from tests.support import (
    assert_same_table,
    create_edges_df,
    run_sql,
    count_scanned_rows,
    list_scratch_entries,
    count_shuffled_rows,
    write_text_folder,
    collect_sorted_tuples,
)


def simulate_crash_before_commit(job_dir: Path, lose_main_table: bool) -> None:
    """Remove commit markers to simulate a crash in the first batch, before or after its final write."""
    for marker in job_dir.glob("checkpoint/commits/*"):
        marker.unlink()
    if lose_main_table:
        next(job_dir.glob("table/*/_SUCCESS")).unlink()


@pytest.mark.parametrize(
    ("job_type", "read", "sql", "lose_main_table"),
    [
        (
            edges.PathCountStream,
            tables.follow_rows,
            streams.EDGE_AND_PATH_TOTALS_SQL,
            True,
        ),
        (
            edges.TriangleCountStream,
            tables.follow_rows,
            streams.EDGE_AND_TRIANGLE_TOTALS_SQL,
            True,
        ),
        (events.EdgeStateStream, tables.follow_events, streams.PAIR_STATES_SQL, False),
        (
            events.DailyFollowStream,
            tables.follow_events,
            streams.DAILY_FOLLOWS_SQL,
            True,
        ),
        (
            events.DailyFollowStream,
            tables.follow_events,
            streams.DAILY_FOLLOWS_SQL,
            False,
        ),
        (
            events.TrendingStream,
            tables.follow_events,
            streams.TRENDING_ACCOUNTS_SQL,
            False,
        ),
        (
            events.FollowBurstStream,
            tables.follow_events,
            streams.FOLLOW_BURSTS_SQL,
            True,
        ),
        (
            events.FollowBackStream,
            tables.follow_events,
            streams.FOLLOW_BACKS_SQL,
            False,
        ),
    ],
    ids=lambda value: "sql" if isinstance(value, str) else None,
)
def test_result_is_unaffected_by_crash_and_out_of_order_data(
    spark, awkward_dir, tmp_path, job_type, read, sql, lose_main_table
):
    df = read(spark, awkward_dir)
    input_dir = tmp_path / "inbox"
    # Splitting by row number also puts duplicate rows into different batches.
    tagged_df = df.withColumn("first", monotonically_increasing_id() % 2 == 0)
    tagged_df.filter("first").drop("first").write.parquet(str(input_dir / "first"))
    job_type(spark, str(tmp_path)).drain(
        read_parquet_stream(spark, str(input_dir), df.schema)
    )
    simulate_crash_before_commit(tmp_path, lose_main_table)

    tagged_df.filter("NOT first").drop("first").write.parquet(str(input_dir / "second"))
    restarted_job = job_type(spark, str(tmp_path))
    restarted_job.drain(read_parquet_stream(spark, str(input_dir), df.schema))
    assert_same_table(restarted_job.result().toArrow(), run_sql(sql, awkward_dir))


def test_follower_counts_are_updated_after_each_run(spark, tmp_path):
    args = ["stream", "follower-count", str(tmp_path / "inbox"), str(tmp_path / "job")]
    job = edges.FollowerCountStream(spark, str(tmp_path / "job"))
    write_text_folder(tmp_path / "inbox" / "monday", ["1,2", "3,2", "oops"])
    main(args)
    assert collect_sorted_tuples(job.result()) == [(2, 2)]
    write_text_folder(tmp_path / "inbox" / "tuesday", ["1,2", "2,1"])
    main(args)
    assert collect_sorted_tuples(job.result()) == [(1, 1), (2, 3)]


def test_cli_runs_event_stream(spark, awkward_dir, tmp_path):
    tables.follow_events(spark, awkward_dir).write.parquet(str(tmp_path / "inbox"))
    main(["stream", "edge-state", str(tmp_path / "inbox"), str(tmp_path / "job")])
    result_df = events.EdgeStateStream(spark, str(tmp_path / "job")).result()
    assert_same_table(
        result_df.toArrow(), run_sql(streams.PAIR_STATES_SQL, awkward_dir)
    )


def test_replaying_small_table_limits_state_store_partitions(spark, tmp_path):
    session = with_shuffle_partitions(spark, 5000)
    df = create_dataframe(
        session, [(1, 2, 0), (3, 2, 1)], "src bigint, dst bigint, delivery int"
    )
    assert collect_sorted_tuples(
        replay(edges.FollowerCountStream(session, str(tmp_path)), df)
    ) == [(2, 2)]
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )


def test_state_is_stored_on_disk_and_session_conf_is_unchanged(spark, tmp_path):
    initial_conf = spark.conf.getAll
    df = create_edges_df(spark, [(1, 2)]).withColumn("delivery", lit(0))
    replay(edges.FollowerCountStream(spark, str(tmp_path)), df)
    assert list(tmp_path.glob("checkpoint/state/0/*/1.changelog"))
    assert spark.conf.getAll == initial_conf


@pytest.mark.parametrize(
    ("job_type", "total"),
    [(edges.TriangleCountStream, 3), (edges.PathCountStream, 200_005)],
)
def test_small_batches_do_not_shuffle_stored_graph_or_leak_scratch_files(
    spark, tmp_path, job_type, total
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = job_type(session, str(tmp_path))
    job.write(
        session.range(200_000).selectExpr("id AS src", "id + 1 AS dst"), "history"
    )
    initial_entries = list_scratch_entries(session)
    for start in (10, 20, 30):
        write_batch = partial(
            job.write, create_edges_df(session, [(start + 2, start)]), f"batch-{start}"
        )
        assert 0 < count_shuffled_rows(session, write_batch) < 100
    assert list_scratch_entries(session) == initial_entries
    assert collect_sorted_tuples(job.result()) == [(200_003, total)]


@pytest.mark.parametrize(
    ("job_type", "columns"),
    [
        (edges.TriangleCountStream, ["id AS src", "id + step AS dst"]),
        (edges.PathCountStream, ["id AS src", "id + step AS dst"]),
        (events.TrendingStream, ["id", "0L AS hour", "step AS src"]),
        (
            events.FollowBurstStream,
            [
                "id",
                "at AS slot",
                "at AS first_time",
                "at AS last_time",
                "step AS follow_count",
            ],
        ),
        (
            events.DailyFollowStream,
            [
                "id AS event_id",
                "step AS src",
                "id AS dst",
                "true AS is_follow",
                "at AS event_time",
                "at AS logged_at",
            ],
        ),
    ],
)
def test_small_batch_scans_only_matching_buckets(spark, tmp_path, job_type, columns):
    session = spark.newSession()
    session.conf.set(BUCKET_ROWS, "1000")
    job = job_type(session, str(tmp_path))

    def write_batch(num_accounts: int, step: int) -> None:
        df = session.range(num_accounts).selectExpr(
            "id", f"{step}L AS step", "timestamp_seconds(0) AS at"
        )
        job.write(df.selectExpr(*columns), f"batch-{step}")

    write_batch(num_accounts=40_000, step=1)
    assert (
        0
        < count_scanned_rows(session, partial(write_batch, num_accounts=1, step=2))
        < 8000
    )


def test_events_over_one_day_late_go_to_side_output(spark, tmp_path):
    delays = {1: timedelta(days=1), 2: timedelta(days=1, microseconds=1)}
    rows = [
        (event_id, event_id, 9, "follow", START_TIME, START_TIME + delay, 0)
        for event_id, delay in delays.items()
    ] * 2
    job = events.DailyFollowStream(spark, str(tmp_path))
    counts = replay(job, create_dataframe(spark, rows, f"{EVENT_SCHEMA}, delivery int"))
    assert collect_sorted_tuples(counts) == [(9, START_TIME.date(), 1, 0, 1)]
    assert [row.event_id for row in job.too_late.read().collect()] == [2]


@pytest.mark.parametrize(
    ("job_type", "account"),
    [
        (events.TrendingStream, "id"),
        (events.FollowBurstStream, "id"),
        (events.FollowBackStream, "src"),
    ],
)
def test_watermark_drops_only_events_beyond_max_lateness(
    spark, tmp_path, job_type, account
):
    def make_follow_backs(hub: int, day: int, delivery: int) -> list[tuple]:
        """Build events where ``hub`` follows ten accounts and each follows back a minute later."""
        ts = START_TIME + timedelta(days=day)
        reply_ts = START_TIME + timedelta(days=day, minutes=1)
        follows = [
            (hub * 100 + peer, hub, peer, "follow", ts, ts, delivery)
            for peer in range(10, 20)
        ]
        return follows + [
            (-event_id, peer, hub, "follow", reply_ts, ts, delivery)
            for event_id, _, peer, *_ in follows
        ]

    rows = (
        make_follow_backs(hub=1, day=30, delivery=0)
        + make_follow_backs(2, day=29, delivery=1)
        + make_follow_backs(3, day=0, delivery=1)
    )
    job = job_type(spark, str(tmp_path), max_lateness="7 days")
    result_df = replay(
        job, create_dataframe(spark, rows, f"{EVENT_SCHEMA}, delivery int")
    )
    assert {row[account] for row in result_df.collect()} == {1, 2}
