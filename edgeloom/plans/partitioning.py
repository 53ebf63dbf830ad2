"""Partition sizing for cases that adaptive query execution cannot handle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from edgeloom.plans.introspection import estimated_bytes
from edgeloom.plans.skew import find_counted_hot_keys
from edgeloom.session import (
    SHUFFLE_PARTITIONS,
    rows_per_pass,
    shuffle_partitions,
    max_rows_per_task,
)

# Compressed bytes; below this a partition costs more to schedule than to process.
MIN_PARTITION_BYTES = 8 * 2**20
MIN_PARTITION_ROWS = 20_000


def partitions_for(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for small tables to as few as one per core."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // MIN_PARTITION_BYTES,
    )
    return min(shuffle_partitions(spark), target_partitions)


def partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that respects ``max_rows_per_task`` and uses every core, given enough rows."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_PARTITION_ROWS
    )
    return max(1, min_partitions, math.ceil(row_count / max_rows_per_task(spark)))


def aggregate_evenly(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    count: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Aggregate by high-cardinality ``keys`` in bounded-size tasks. Without ``aggregates``, return the distinct keys.

    Spark's partial aggregation would build a hash table for a whole input split, however highly compressed.
    This shuffles the raw rows instead and pre-aggregates only hot keys. ``df`` should be cheap to scan;
    it is counted unless ``count`` gives an upper bound on its row count.

    ``bucket`` is a zero-based bucket id hashed from the keys. If given, each task is assigned whole buckets.
    """

    def aggregate(subset_df: DataFrame, group_keys: Sequence[str] = keys) -> DataFrame:
        return (
            subset_df.groupBy(*group_keys).agg(*aggregates)
            if aggregates
            else subset_df.select(*group_keys).distinct()
        )

    def repartition_and_aggregate(subset_df: DataFrame) -> DataFrame:
        if bucket is None:
            return aggregate(subset_df.repartition(num_partitions, *keys))
        # Including the bucket in the grouping keys tells Spark that each group is already in one partition.
        bucketed_df = subset_df.repartitionById(
            num_partitions, bucket.cast("int")
        ).withColumn("_bucket", bucket.cast("int"))
        return aggregate(bucketed_df, ["_bucket", *keys]).drop("_bucket")

    count = df.count() if count is None else count
    num_partitions = partitions_for_rows(df.sparkSession, count)
    key_hash = xxhash64(*keys)
    hot_keys = find_counted_hot_keys(df.select(key_hash.alias("key")), "key", count)
    if not hot_keys.salts:
        return repartition_and_aggregate(df)
    is_hot = key_hash.isin(list(hot_keys.salts))
    return repartition_and_aggregate(df.filter(~is_hot)).union(
        aggregate(df.filter(is_hot))
    )


def build_pass_filters(
    spark: SparkSession, key: str, row_count: int, max_passes: int = 4
) -> list[Column]:
    """Return one filter per pass, splitting a step over ``row_count`` rows by the hash of ``key``.

    Every pass rescans the inputs, so without ``max_passes`` I/O would grow faster than the input size.
    """
    count = min(max_passes, math.ceil(row_count / rows_per_pass(spark)))
    return (
        [pmod(xxhash64(key), count) == pass_index for pass_index in range(count)]
        if count > 1
        else [lit(True)]
    )


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a session with the same config and ``num_partitions`` shuffle partitions, leaving ``spark`` unchanged."""
    if num_partitions == shuffle_partitions(spark):
        return spark
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        SHUFFLE_PARTITIONS: str(num_partitions),
    }.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session
