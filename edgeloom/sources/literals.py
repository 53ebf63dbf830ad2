"""Helpers for building small DataFrames from driver-side values, such as job metrics."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a small, fixed-size summary on the driver so it no longer depends on its source files."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )
