"""Synthetic link graphs with known PageRank values, for calibrating ranking runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from edgeloom.sources.tables import SINK


def generate_chain_graph(spark: SparkSession, k: int) -> DataFrame:
    """Generate ``k`` chains of ``k`` pages, numbered from 1. The last page of each chain links to the sink."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    page = col("id")
    target = when(page % k == 0, SINK).otherwise(page + 1)
    return spark.range(1, k * k + 1).select(page.alias("src"), target.alias("dst"))
