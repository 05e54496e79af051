"""Column expression builders.

Expressions are Spark SQL strings: they read like the table constraints they enforce, work in
``selectExpr``, ``where`` and ``spark.sql``, and need only one JVM call regardless of size.
None depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``select`` or ``agg``, aliased by keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def first_matching_label(
    cases: Iterable[tuple[str, str]], otherwise: str | None = None
) -> str:
    """Return the label of the first matching ``(label, condition)``. Null conditions count as false."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in cases
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return f"CASE {branches} ELSE {fallback} END"


def all_matching_labels(cases: Iterable[tuple[str, str]]) -> str:
    """Return the comma-separated labels of all matching ``(label, condition)`` pairs; empty if none match."""
    labels = ", ".join(
        f"IF({condition}, '{label}', NULL)" for label, condition in cases
    )
    return f"concat_ws(',', {labels})"
