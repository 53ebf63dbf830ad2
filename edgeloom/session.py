"""Spark session setup for the CLI, and accessors for the library's configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
HOT_KEY_ROWS = "spark.edgeloom.hotKeyRows"
BROADCAST_ROWS = "spark.edgeloom.broadcastRows"
BUCKET_ROWS = "spark.edgeloom.bucketRows"
PASS_ROWS = "spark.edgeloom.passRows"
TASK_ROWS = "spark.edgeloom.taskRows"

# Iterative jobs plan many similar queries. These settings let them reuse generated code and avoid
# collecting metadata that is only needed for the Spark UI and for call sites in error messages.
ITERATIVE_JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "edgeloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Cluster size and memory are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=ITERATIVE_JOB_SETTINGS)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count for treating a key as hot and spreading it across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "250000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that the library explicitly broadcasts."""
    return int(spark.conf.get(BROADCAST_ROWS, "2000000"))


def rows_per_bucket(spark: SparkSession) -> int:
    """Return the row threshold for bucketing a table version, which is also the approximate maximum bucket size."""
    return int(spark.conf.get(BUCKET_ROWS, "250000"))


def rows_per_pass(spark: SparkSession) -> int:
    """Return the row threshold for splitting a shuffle-heavy step into sequential passes to limit disk usage."""
    return int(spark.conf.get(PASS_ROWS, "4000000"))


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate row limit for tasks that hold all of their rows in memory."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))
