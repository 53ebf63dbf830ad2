"""Readers that load a data directory's Parquet tables with the column names the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.sources.edge_files import parse_edges

# Sentinel ID that dangling pages (those with no outgoing links) point to in link files. It is not a real page.
SINK = 0

LINE_SCHEMA = "line_no bigint, line_text string"
EVENT_SCHEMA = "event_id bigint, follower_id bigint, user_id bigint, event_kind string, event_time timestamp, logged_at timestamp"
SCHEMAS = {
    "follow_edges": "follower_id bigint, user_id bigint",
    "edge_lines": LINE_SCHEMA,
    "follow_events": EVENT_SCHEMA,
    "account_labels": "user_id bigint, is_spam boolean",
    "watch_list": "user_id bigint, topic string",
    "page_links": "from_page bigint, to_page bigint",
    "start_ranks": "page_id bigint, start_rank double",
    "text_lines": LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without renaming or filtering."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def follow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all crawl rows as ``(src, dst)``, including those with null IDs."""
    return read_table(spark, data_dir, "follow_edges").selectExpr(
        "follower_id AS src", "user_id AS dst"
    )


def follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl's edges, dropping rows where either ID is null."""
    return follow_rows(spark, data_dir).filter("src IS NOT NULL AND dst IS NOT NULL")


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the later crawl as ``(line_no, line_text)``."""
    return read_table(spark, data_dir, "edge_lines")


def read_later_crawl_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the later crawl into edges, dropping malformed lines."""
    return parse_edges(edge_lines(spark, data_dir), on_error="drop")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines of post text as ``(line_no, line_text)``."""
    return read_table(spark, data_dir, "text_lines")


def follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the follow and unfollow events logged since the crawl."""
    return read_table(spark, data_dir, "follow_events")


def account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read moderation labels as ``(id, is_spam)``."""
    return read_table(spark, data_dir, "account_labels").selectExpr(
        "user_id AS id", "is_spam"
    )


def watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read watched accounts as ``(topic, id)``, dropping rows with nulls."""
    return (
        read_table(spark, data_dir, "watch_list")
        .selectExpr("topic", "user_id AS id")
        .dropna()
    )


def read_raw_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the link file as ``(src, dst)``, including those with null IDs."""
    return read_table(spark, data_dir, "page_links").selectExpr(
        "from_page AS src", "to_page AS dst"
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read page links as edges, dropping links that originate at the sink or have a null ID."""
    return read_raw_links(spark, data_dir).filter(f"src <> {SINK} AND dst IS NOT NULL")


def start_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial ranks as ``(id, rank)`` without cleaning them."""
    return read_table(spark, data_dir, "start_ranks").selectExpr(
        "page_id AS id", "start_rank AS rank"
    )
