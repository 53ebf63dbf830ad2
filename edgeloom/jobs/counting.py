"""Counting jobs that read a folder of text files and write results to a new folder.

Each job fails if the output folder already exists, and returns its result as read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators.paths import two_hop_count
from edgeloom.operators.text import last_token_count, raw_follower_count
from edgeloom.sources.count_files import read_counts, write_counts, write_total
from edgeloom.sources.edge_files import read_edges, read_lines


def follower_count_tsv(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Count followers by each line's even fields and write TSV files sorted by account."""
    counts = raw_follower_count(read_lines(spark, input_dir), "even_tokens")
    write_counts(counts, output_dir, "tsv", sort=True)
    return read_counts(spark, output_dir, "tsv").toDF(*counts.columns)


def follower_count_tuples(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Count followers by each line's last field and write '(id,followers)' lines."""
    counts = raw_follower_count(read_lines(spark, input_dir), "last_field")
    write_counts(counts, output_dir, "tuple")
    return read_counts(spark, output_dir, "tuple").toDF(*counts.columns)


def follower_count_csv(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Count followers by each line's last field and write a single CSV file."""
    counts = raw_follower_count(read_lines(spark, input_dir), "last_field")
    write_counts(counts, output_dir, "csv", single_file=True)
    return read_counts(spark, output_dir, "csv").toDF(*counts.columns)


def last_word_count(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count how often each word ends a line and write '(token,n)' lines."""
    counts = last_token_count(read_lines(spark, input_dir))
    write_counts(counts, output_dir, "tuple")
    return read_counts(spark, output_dir, "tuple").toDF(*counts.columns)


def path_count(
    spark: SparkSession, input_dir: str, output_dir: str, on_error: str = "fail"
) -> DataFrame:
    """Count all two-hop paths in raw edge files and write one TSV line with 'Total' and the count."""
    write_total(
        two_hop_count(read_edges(spark, input_dir, on_error)), output_dir, "tsv"
    )
    return read_counts(spark, output_dir, "tsv").selectExpr("n AS paths")
