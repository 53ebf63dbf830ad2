"""Top-k selection and global ranking without a single-partition sort of the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, spark_partition_id

from edgeloom.plans.skew import find_hot_keys
from edgeloom.plans.workspace import materialize


def top_rows(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top ``k``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_rows_per_key(
    df: DataFrame, key: str | list[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows for each key with their ``position``.

    Spark applies the limit before the shuffle too, so a hot key sends at most ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def with_position(df: DataFrame, **rank_columns: str) -> DataFrame:
    """For each ``name=column``, add the descending rank of that bigint column as ``name``.

    The rank is 1 plus the number of rows with a higher value.
    ``df`` is scanned several times and should be materialized.
    """
    ranked_df = df
    for name, column in rank_columns.items():
        ranked_df = find_hot_keys(df, column).lookup(
            ranked_df, _rank_distinct_values(df, column, name), column
        )
    return ranked_df


def with_row_number(df: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number according to a total ordering."""
    return _with_start_position(
        df.withColumn("_rows", lit(1).cast("bigint")), name, order_by
    )


def with_preceding_sum(
    df: DataFrame, name: str, column: str, *order_by: Column | str
) -> DataFrame:
    """Add the cumulative sum of a bigint ``column``, excluding the current row."""
    return _with_start_position(
        df.withColumn("_rows", col(column)), name, order_by
    ).withColumn(name, col(name) - 1)


def _rank_distinct_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """Return each distinct value of ``column`` with its descending rank among all rows."""
    return _with_start_position(
        df.groupBy(column).agg(count("*").alias("_rows")), name, [desc(column)]
    )


def _with_start_position(
    counts_df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Replace ``_rows`` with a column ``name`` holding 1 plus its sum over the preceding rows.

    The input is range-partitioned. Each partition computes a local cumulative sum and adds the
    total of the preceding partitions, taken from an offset table with one row per partition.
    """
    partitioned_df = materialize(
        counts_df.repartitionByRange(*order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )

    def preceding_sum(window: WindowSpec) -> Column:
        return F.sum("_rows").over(window) - col("_rows")

    totals_df = partitioned_df.groupBy("_range").agg(F.sum("_rows").alias("_rows"))
    offsets_df = totals_df.select(
        "_range", preceding_sum(Window.orderBy("_range")).alias("_offset")
    )
    position = (
        col("_offset")
        + preceding_sum(Window.partitionBy("_range").orderBy(*order_by))
        + 1
    )
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumn(name, position)
        .drop("_range", "_rows", "_offset")
    )
