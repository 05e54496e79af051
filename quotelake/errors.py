"""Exceptions raised when a job fails a data quality check."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataQualityError(Exception):
    """A data quality check failed. The message shows sample violations; ``findings`` holds all of them.

    ``retryable`` indicates whether rerunning the job may succeed.
    """

    def __init__(
        self,
        message: str,
        findings: DataFrame | None = None,
        *,
        retryable: bool = False,
    ):
        super().__init__(message)
        self.findings = findings
        self.retryable = retryable


class PaginationError(DataQualityError):
    """A run's pages are inconsistent, so collecting the date again may succeed."""


class SourceError(DataQualityError):
    """The source returned no usable response for a page."""
