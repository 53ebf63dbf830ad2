"""Readers and writers for result files with a string key and a count per line, in TSV, tuple or CSV layout."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, regexp_extract

from edgeloom.sources.edge_files import STRICT_READ_OPTIONS, read_lines
from edgeloom.sources.filesystem import Folder, write_folder


@dataclass(frozen=True)
class PlainLayout:
    """Text layout for a key and count with a fixed prefix, separator and suffix, and no escaping.

    The count comes last, so a key that contains the separator can still be parsed.
    """

    opening: str
    separator: str
    closing: str

    def write(self, counts: DataFrame, path: str) -> None:
        parts = lit(self.opening), "key", lit(self.separator), "n", lit(self.closing)
        write_folder(counts.select(concat(*parts)), path, "text")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        prefix, separator, suffix = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        pattern = rf"(?s)\A{prefix}(.*){separator}([0-9]+){suffix}\z"
        return read_lines(spark, path).select(
            regexp_extract("line_text", pattern, 1).alias("key"),
            regexp_extract("line_text", pattern, 2).cast("bigint").alias("n"),
        )


class CsvLayout:
    """Standard CSV layout that preserves whitespace, quotes and empty keys."""

    OPTIONS = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }

    def write(self, counts: DataFrame, path: str) -> None:
        write_folder(counts, path, "csv", **self.OPTIONS)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        df = spark.read.options(**self.OPTIONS, **STRICT_READ_OPTIONS).csv(
            path, schema="key string, n bigint"
        )
        return df.fillna({"key": ""})


LAYOUTS = {
    "tsv": PlainLayout("", "\t", ""),
    "tuple": PlainLayout("(", ",", ")"),
    "csv": CsvLayout(),
}


def write_counts(
    counts: DataFrame,
    path: str,
    layout: str,
    *,
    sort: bool = False,
    single_file: bool = False,
) -> None:
    """Write a two-column DataFrame of keys and counts to a new directory.

    ``sort`` orders each file by the UTF-8 bytes of the key. ``single_file`` writes the final counts
    from one partition, for consumers that cannot read a directory; the aggregation still runs in parallel.
    """
    Folder(counts.sparkSession, path).require_absent()
    df = counts.toDF("key", "n").selectExpr("string(key) AS key", "n")
    if single_file:
        df = df.repartition(1)
    if sort:
        df = df.sortWithinPartitions("key")
    LAYOUTS[layout].write(df, path)


def read_counts(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read the ``(key, n)`` rows written by ``write_counts``."""
    return LAYOUTS[layout].read(spark, path)


def write_total(total: DataFrame, path: str, layout: str) -> None:
    """Write a single-value DataFrame as one line with the key ``Total``."""
    write_counts(total.select(lit("Total"), "*"), path, layout)
