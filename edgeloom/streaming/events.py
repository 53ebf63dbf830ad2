"""Streaming jobs over raw follow events. Every job counts redelivered events only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    timestamp_seconds,
    unix_micros,
    window,
)

from edgeloom.operators.events import PAIR_STATE_SCHEMA, pair_states, valid_events
from edgeloom.plans.partitioning import aggregate_evenly
from edgeloom.plans.workspace import Workspace
from edgeloom.sources.stored_table import VersionedTable
from edgeloom.streaming.job import StreamJob

SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# Days since the Unix epoch in UTC, independent of the session time zone.
UTC_DAY = f"int((unix_micros(event_time) - pmod(unix_micros(event_time), {MICROS_PER_DAY})) div {MICROS_PER_DAY})"


class EdgeStateStream(StreamJob):
    """Maintains the current follow state of each ``(src, dst)`` pair seen. Late events are never dropped."""

    SCHEMA = PAIR_STATE_SCHEMA
    KEY = ("src", "dst")

    def transform(self, stream: DataFrame) -> DataFrame:
        return pair_states(stream)


class DailyFollowStream(StreamJob):
    """Maintains follow and unfollow counts per account and UTC day.

    Events logged more than a day after their event time are routed to the ``too_late`` table instead. Lateness
    is based on the event's own timestamps rather than a watermark, so it does not depend on batch boundaries.
    """

    SCHEMA = "id bigint, event_date date, follow_count bigint, unfollow_count bigint, net bigint"
    KEY = BUCKET_BY = ("id", "event_date")
    OUTPUT_MODE = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.too_late = VersionedTable(
            spark,
            f"{folder}/too_late",
            "event_id bigint, src bigint, dst bigint, is_follow boolean, event_time timestamp, logged_at timestamp",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_events(stream).dropDuplicates(["event_id"])

    def write(self, batch_df: DataFrame, batch: str) -> None:
        is_late = expr(
            f"unix_micros(logged_at) - unix_micros(event_time) > {MICROS_PER_DAY}"
        )
        with Workspace(self.spark, "daily-follows") as workspace:
            events = workspace.store(batch_df)
            self.too_late.merge(events.filter(is_late), batch)
            deltas = events.filter(~is_late).selectExpr(
                "dst AS id",
                f"date_from_unix_date({UTC_DAY}) AS event_date",
                "int(is_follow) AS follow_count",
                "int(NOT is_follow) AS unfollow_count",
            )
            counts = (
                deltas.unionByName(self.table.lookup(deltas).drop("net"))
                .groupBy(*self.KEY)
                .agg(
                    F.sum("follow_count").alias("follow_count"),
                    F.sum("unfollow_count").alias("unfollow_count"),
                )
            )
            self.table.merge(
                counts.withColumn("net", expr("follow_count - unfollow_count")), batch
            )


class EventTimeFollowStream(StreamJob):
    """Base class for jobs that process follows by event time.

    By default, late events are never dropped, so state grows with the event log. Setting ``max_lateness``
    (e.g. ``"7 days"``) adds a watermark that bounds the state and drops events that arrive behind it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._max_lateness = max_lateness

    def follows(self, stream: DataFrame) -> DataFrame:
        follows = (
            valid_events(stream)
            .filter("is_follow")
            .select("event_id", "src", "dst", "event_time")
        )
        return (
            follows
            if self._max_lateness is None
            else follows.withWatermark("event_time", self._max_lateness)
        )

    def distinct_follows(self, stream: DataFrame) -> DataFrame:
        return self.follows(stream).dropDuplicates(["event_id", "event_time"])


class TrendingStream(EventTimeFollowStream):
    """Finds sliding windows in which an account gained at least ``MIN_FOLLOWERS`` distinct followers.

    State holds one row per follower, account and hour. Each batch recomputes the counts for the windows
    it affects from the stored hourly rows.
    """

    SCHEMA = "id bigint, window_start timestamp, new_followers bigint"
    KEY = ("id", "window_start")
    OUTPUT_MODE = "append"
    WINDOW_HOURS = 6
    MIN_FOLLOWERS = 10

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder, max_lateness)
        schema = "id bigint, hour bigint, src bigint"
        key = ["id", "hour", "src"]
        self._hours = VersionedTable(
            spark, f"{folder}/hours", schema, key, bucket_by=["id", "hour"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        follows = self.follows(stream).filter("src <> dst")
        hourly_df = follows.select(
            "dst", "src", window("event_time", "1 hour")
        ).dropDuplicates()
        return hourly_df.selectExpr(
            "dst AS id",
            f"unix_seconds(window.start) div {SECONDS_PER_HOUR} AS hour",
            "src",
        )

    def write(self, batch_df: DataFrame, batch: str) -> None:
        max_offset = self.WINDOW_HOURS - 1
        window_starts_expr = f"explode(sequence(hour - {max_offset}, hour)) AS start"
        with Workspace(self.spark, "trending") as workspace:
            new_df, new_count = workspace.store_counted(batch_df)
            self._hours.merge(new_df, batch)
            lookup_keys = new_df.selectExpr(
                "id",
                f"explode(sequence(hour - {max_offset}, hour + {max_offset})) AS hour",
            )
            stored_df, stored_count = workspace.store_counted(
                self._hours.lookup(lookup_keys)
            )
            follows = stored_df.withColumn("is_new", lit(False)).unionByName(
                new_df.withColumn("is_new", lit(True))
            )
            counts = aggregate_evenly(
                follows.selectExpr("id", "src", "is_new", window_starts_expr),
                ["id", "start"],
                count_distinct("src").alias("new_followers"),
                bool_or("is_new").alias("is_new"),
                count=self.WINDOW_HOURS * (stored_count + new_count),
            )
            # Counts never decrease, so an emitted window never needs to be retracted.
            trending_df = counts.filter(
                f"is_new AND new_followers >= {self.MIN_FOLLOWERS}"
            )
            window_start = timestamp_seconds(col("start") * SECONDS_PER_HOUR)
            self.table.merge(
                trending_df.withColumn("window_start", window_start), batch
            )


class FollowBackStream(EventTimeFollowStream):
    """Joins each follow to its follow-backs within the next 24 hours, regardless of arrival order."""

    SCHEMA = "event_id bigint, back_event_id bigint, src bigint, dst bigint, delay_seconds bigint"
    OUTPUT_MODE = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        follows = (
            self.distinct_follows(stream)
            .filter("src <> dst")
            .withColumn("day", expr(UTC_DAY))
        )
        # A follow-back can only match a follow from the same or the previous day. Including the day in the
        # join key avoids scanning the full history of a pair with months of reciprocal follows.
        follow_backs = follows.selectExpr(
            "event_id AS back_event_id",
            "src AS back_src",
            "dst AS back_dst",
            "event_time AS back_time",
            "explode(array(day, day - 1)) AS follow_day",
        )
        join_condition = expr(
            """src = back_dst AND dst = back_src AND day = follow_day
               AND back_time > event_time AND back_time <= event_time + INTERVAL 25 HOURS"""
        )
        # An interval may gain or lose an hour to daylight saving, so enforce the exact limit in microseconds.
        delay_micros = unix_micros("back_time") - unix_micros("event_time")
        matches = follows.join(follow_backs, join_condition).withColumn(
            "delay", delay_micros
        )
        return matches.filter(f"delay <= {MICROS_PER_DAY}").selectExpr(
            "event_id",
            "back_event_id",
            "src",
            "dst",
            f"delay div {MICROS_PER_SECOND} AS delay_seconds",
        )


class FollowBurstStream(EventTimeFollowStream):
    """Finds each account's sessions with at least ``MIN_FOLLOWS`` follows and no gap over ``GAP_SECONDS``.

    Follows are pre-aggregated into tumbling windows (slots) of ``GAP_SECONDS``, so all events in a slot
    belong to the same session. Sessionization then runs over the slots, which are few even for the most
    active accounts. Late events can still extend or merge sessions.
    """

    SCHEMA = "id bigint, first_time timestamp, last_time timestamp, follow_count bigint"
    KEY = ("id",)
    GAP_SECONDS = 600
    MIN_FOLLOWS = 10

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder, max_lateness)
        schema = f"slot timestamp, {self.SCHEMA}"
        self._slots = VersionedTable(
            spark, f"{folder}/slots", schema, key=["id", "slot"], bucket_by=["id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        slots = self.distinct_follows(stream).groupBy(
            "src", window("event_time", f"{self.GAP_SECONDS} seconds")
        )
        slot_stats = slots.agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("follow_count"),
        )
        return slot_stats.selectExpr(
            "src AS id",
            "window.start AS slot",
            "first_time",
            "last_time",
            "follow_count",
        )

    def write(self, batch_df: DataFrame, batch: str) -> None:
        with Workspace(self.spark, "follow-bursts") as workspace:
            updated_slots = workspace.store(batch_df)
            self._slots.merge(updated_slots, batch)
            # Sessions never shrink, so an account's recomputed bursts always cover and replace its previous ones.
            self.table.merge(
                self._bursts(self._slots.lookup(updated_slots.select("id"))), batch
            )

    def _bursts(self, slots: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("id").orderBy("slot")
        gap_micros = unix_micros("first_time") - unix_micros(
            lag("last_time").over(window_spec)
        )
        flagged_df = slots.withColumn(
            "after_gap", gap_micros > self.GAP_SECONDS * MICROS_PER_SECOND
        )
        sessions = flagged_df.withColumn(
            "session", count_if("after_gap").over(window_spec)
        ).groupBy("id", "session")
        session_stats = sessions.agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("follow_count").alias("follow_count"),
        )
        return session_stats.filter(col("follow_count") >= self.MIN_FOLLOWS)
