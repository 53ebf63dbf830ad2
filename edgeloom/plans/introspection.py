"""Helpers for reading DataFrame query plan metadata that PySpark does not expose."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_table_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only projects and filters a Parquet scan, so rereading it is cheap and deterministic."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def checkpoint_path(checkpointed_df: DataFrame) -> str:
    """Return the checkpoint directory of a DataFrame returned by ``DataFrame.checkpoint``."""
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
