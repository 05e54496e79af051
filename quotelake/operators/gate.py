"""Data quality gate: raise audit findings as an error or log them as a warning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import DataQualityError, PaginationError, SourceError

logger = logging.getLogger(__name__)

_MAX_EXAMPLES = 5
_ERROR_CLASSES = {"pagination": PaginationError, "source": SourceError}


def build_quality_error(findings: DataFrame, message: str) -> DataQualityError | None:
    """Build an error summarizing the findings, or return None if there are none.

    Findings may have ``error_class`` and ``retryable`` columns; by default, only pagination findings
    are retryable. A non-retryable finding, if there is one, determines the error that is returned.
    """
    default_retryable = (
        "error_class <=> 'pagination'" if "error_class" in findings.columns else "false"
    )
    classified = findings.withColumn(
        "retryable",
        F.expr("retryable" if "retryable" in findings.columns else default_retryable),
    )
    examples = [
        row.asDict() for row in classified.orderBy("retryable").take(_MAX_EXAMPLES)
    ]
    if not examples:
        return None
    details = "; ".join(
        ", ".join(
            f"{name}={row[name]}" for name in findings.columns if row[name] is not None
        )
        for row in examples
    )
    count = len(examples) if len(examples) < _MAX_EXAMPLES else findings.count()
    error_class = _ERROR_CLASSES.get(examples[0].get("error_class"), DataQualityError)
    return error_class(
        f"{message} ({count} in all): {details}",
        findings,
        retryable=examples[0]["retryable"],
    )


def raise_on_findings(findings: DataFrame, message: str) -> None:
    """Raise a data quality error if there are any findings."""
    error = build_quality_error(findings, message)
    if error:
        raise error


def warn_on_findings(findings: DataFrame, message: str) -> None:
    """Log any findings as a warning, for jobs that report failures and continue."""
    error = build_quality_error(findings, message)
    if error:
        logger.warning("%s: %s", type(error).__name__, error)
