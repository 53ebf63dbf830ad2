"""Replay a table as a file stream to backfill a streaming job or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64
from pyspark.sql.types import StructType

from edgeloom.plans.partitioning import partitions_for, with_shuffle_partitions
from edgeloom.sources.edge_files import STRICT_READ_OPTIONS
from edgeloom.sources.filesystem import Folder, write_folder
from edgeloom.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def assign_batch_by_arrival(
    df: DataFrame, arrival_col: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a zero-based batch ID that splits rows into similarly sized batches in numeric ``arrival_col`` order."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = df.select(percentile_approx(arrival_col, quantiles, 100)).first()[0] or []
    return sum(((arrival_col > bound).cast("int") for bound in bounds), lit(0))


def assign_batch_by_hash(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a hash-based batch ID for rows that have no arrival order."""
    return pmod(xxhash64(*df.columns), lit(num_batches))


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream ``line_text`` rows from the text files in ``path`` and its subdirectories."""
    return (
        spark.readStream.options(**STRICT_READ_OPTIONS)
        .text(path, recursiveFileLookup=True)
        .toDF("line_text")
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from the Parquet files in ``path`` and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(**STRICT_READ_OPTIONS)
        .parquet(path, recursiveFileLookup=True)
    )


def replay(
    job: StreamJob,
    df: DataFrame,
    parse_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replay ``df`` through a new job in batches ordered by the ``delivery`` column, and return the job's result.

    Rows are staged as Parquet files, or as text files if ``parse_lines`` is given. Each batch has one
    file per task that wrote it. The job stops after each batch and resumes from its checkpoint, as it would
    when run on a schedule.
    """
    staging_dir = Folder(job.spark, job.folder) / "staging"
    input_dir = Folder(job.spark, job.folder) / "inbox"
    write_folder(
        df,
        staging_dir.path,
        "parquet" if parse_lines is None else "text",
        partition_by=["delivery"],
    )
    # Size the shuffle to the input: each shuffle partition has a state store that is written in every batch.
    session = with_shuffle_partitions(job.spark, partitions_for(df))
    for batch_id in sorted(
        int(name.removeprefix("delivery="))
        for name in staging_dir.children("delivery=*")
    ):
        (staging_dir / f"delivery={batch_id}").move_to(
            input_dir / f"delivery-{batch_id}"
        )
        if parse_lines is None:
            job.drain(
                read_parquet_stream(session, input_dir.path, df.drop("delivery").schema)
            )
        else:
            job.drain(parse_lines(read_text_stream(session, input_dir.path)))
    return job.result()
