"""Scratch folders on shared storage for queries that run file jobs or persist tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.ranking import LINK_FILE, RANK_FILE
from edgeloom.plans.workspace import scratch_folder
from edgeloom.sources import tables
from edgeloom.sources.edge_files import write_edges, write_lines, write_ranks


def output_folder(spark: SparkSession) -> str:
    """Return a unique output path without creating it."""
    return scratch_folder(spark, "output").path


def export_lines(lines_df: DataFrame) -> str:
    """Write the ``line_text`` column unchanged to text files and return the folder path."""
    folder = scratch_folder(lines_df.sparkSession, "lines").path
    write_lines(lines_df, folder)
    return folder


def export_rank_input(spark: SparkSession, data_dir: str) -> str:
    """Export the unfiltered link and initial rank tables as ranking job input files and return the folder path."""
    folder = scratch_folder(spark, "rank-input").path
    write_edges(tables.read_raw_links(spark, data_dir), f"{folder}/{LINK_FILE}")
    write_ranks(tables.start_ranks(spark, data_dir), f"{folder}/{RANK_FILE}")
    return folder
