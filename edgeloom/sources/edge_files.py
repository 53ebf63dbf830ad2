"""Readers and writers for headerless text, edge and rank files with one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    stack,
)

from edgeloom.functions.fields import first_field, parse_id, second_field, strip_quotes
from edgeloom.sources.filesystem import write_folder

EDGE_SCHEMA = "src bigint, dst bigint"
RANK_SCHEMA = "id bigint, rank double"
ERROR_POLICIES = ("fail", "drop")
MALFORMED_LINE_MESSAGE = "Unreadable edge line"

# Fail on missing or corrupt files regardless of the session config, since skipping them would undercount.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# By default, the CSV parser accepts numbers with unclosed or padded quotes or non-ASCII digits, and fails
# on very wide rows. Restrict it to plain ASCII ids and capture other lines in the corrupt record column.
# The parser requires a quote character, so use one that cannot occur in ASCII text.
STRICT_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
    "quote": "«",
    "encoding": "US-ASCII",
    "maxColumns": "1000000",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, or a directory of them, into a ``line_text`` column.

    A byte-order mark is stripped at the start of a file and preserved anywhere else.
    """
    return _strict_reader(spark).text(path).toDF("line_text")


def write_lines(lines: DataFrame, path: str, **options: str) -> None:
    """Write ``line_text`` as text files to a new directory, passing ``options`` to Spark's text writer."""
    write_folder(lines.select("line_text"), path, "text", **options)


def parse_edges(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Parse edges from lines whose first two comma-separated fields are ids, ignoring extra fields.

    ``on_error`` controls whether a malformed line fails the job or is dropped. Supports streaming DataFrames.
    """
    line = col("line_text")
    return _validate_edges(
        lines,
        [parse_id(first_field(line)), parse_id(second_field(line))],
        line,
        on_error,
    )


def read_edges(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read edges from raw text files; see ``parse_edges``."""
    return parse_edges(read_lines(spark, path), on_error)


def read_edges_csv(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read edges from CSV files with an explicit schema of two 64-bit ids, which may be quoted.

    ``on_error`` controls whether a row with a malformed id fails the job or is dropped. Extra fields
    are ignored, and blank lines are skipped.
    """
    df = (
        _strict_reader(spark)
        .options(**STRICT_CSV_OPTIONS)
        .csv(path, schema=f"{EDGE_SCHEMA}, unparsed string")
    )
    line = col("unparsed")
    src = coalesce("src", parse_id(strip_quotes(first_field(line))))
    dst = coalesce("dst", parse_id(strip_quotes(second_field(line))))
    return _validate_edges(
        df, [src, dst], coalesce(line, _format_edge_line()), on_error
    )


def format_edge_lines(edges: DataFrame) -> DataFrame:
    """Format edges as ``line_text`` in canonical ``src,dst`` form. A null id becomes an empty field."""
    return edges.select(_format_edge_line().alias("line_text"))


def write_edges(edges: DataFrame, path: str, **options: str) -> None:
    """Write ``src,dst`` lines to a new directory."""
    write_lines(format_edge_lines(edges), path, **options)


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id,rank`` lines in decimal or scientific notation. Malformed fields become null."""
    return _strict_reader(spark).csv(path, schema=RANK_SCHEMA, mode="PERMISSIVE")


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ``id,rank`` lines to a new directory, with enough precision for ranks to round-trip exactly."""
    write_folder(ranks.select("id", "rank"), path, "csv")


def _format_edge_line() -> Column:
    return concat_ws("", "src", lit(","), "dst")


def _validate_edges(
    df: DataFrame, id_cols: list[Column], line: Column, on_error: str
) -> DataFrame:
    if on_error not in ERROR_POLICIES:
        raise ValueError(f"on_error must be one of {ERROR_POLICIES}, not {on_error!r}")
    if on_error == "fail":
        error_expr = raise_error(concat(lit(f"{MALFORMED_LINE_MESSAGE}: "), line))
        id_cols = [coalesce(id_col, error_expr) for id_col in id_cols]
    # The generator blocks predicate pushdown and column pruning, so every line is validated, and parsed only once.
    return df.select(stack(lit(1), *id_cols).alias("src", "dst")).dropna()


def _strict_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**STRICT_READ_OPTIONS)
