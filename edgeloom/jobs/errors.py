"""Custom exceptions raised by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ValidationError(ValueError):
    """Raised when a strict job's input fails validation. ``report`` lists the problems."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report


class RunMismatchError(ValueError):
    """Raised when a job tries to resume from files written with different input or settings."""
