"""Ingestion of raw ``(line_no, line_text)`` edge lines into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.errors import ValidationError
from edgeloom.operators.validation import audit_edge_lines, classify_lines
from edgeloom.sources.stored_table import VersionedTable


class EdgeLoader:
    """Maintains three tables in a folder: valid ``edges``, a ``quarantine`` and the latest audit ``report``.

    Each batch of lines is identified by its ``delivery`` label. Loads are atomic per table and
    idempotent, so an interrupted load can simply be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.edges = VersionedTable(
            spark, f"{folder}/edges", "line_no bigint, src bigint, dst bigint"
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            "line_no bigint, line_text string, reject_reason string",
        )
        self.report = VersionedTable(
            spark,
            f"{folder}/report",
            "finding string, line_count bigint, first_line_no bigint, fatal boolean",
        )

    def load(self, lines: DataFrame, delivery: str) -> None:
        """Load valid lines into the edge table and quarantine the rest, unchanged, with a reject reason."""
        classified = classify_lines(lines)
        self.quarantine.merge(classified.filter("reject_reason IS NOT NULL"), delivery)
        self.edges.merge(classified.filter("reject_reason IS NULL"), delivery)

    def load_strictly(self, lines: DataFrame, delivery: str) -> None:
        """Write the audit report, and load the lines only if none is malformed."""
        self.report.replace(audit_edge_lines(lines))
        report = self.report.read()
        fatal_counts = {
            row.finding: row.line_count for row in report.filter("fatal").collect()
        }
        if fatal_counts:
            raise ValidationError(
                f"Delivery {delivery} was not loaded; unreadable lines: {fatal_counts}",
                report,
            )
        self.load(lines, delivery)

    def outcomes(self) -> DataFrame:
        """Return ``(line_no, src, dst, reject_reason)`` for every loaded line."""
        return self.edges.read().unionByName(
            self.quarantine.read().drop("line_text"), allowMissingColumns=True
        )
