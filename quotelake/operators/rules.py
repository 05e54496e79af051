"""Row-level validation rules, evaluated in a single pass with every violation reported."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotelake.functions import all_matching_labels, named_columns
from quotelake.operators.skew import skew_semi_join


class Rule(NamedTuple):
    """A validation rule on ``column``, violated when ``broken_if`` is true; a null result passes."""

    name: str
    broken_if: str
    column: str = ""


def violations_expr(rules: Iterable[Rule]) -> str:
    """Build SQL that lists a row's violations as ``rule:column,...``; empty for a valid row.

    Most rows are valid, and an empty string is very cheap to process and store.
    """
    return all_matching_labels(
        (f"{rule.name}:{rule.column}", rule.broken_if) for rule in rules
    )


def findings(df: DataFrame, violations: str, keep_cols: Sequence[str]) -> DataFrame:
    """Explode a ``violations_expr`` into one row per violation: ``keep_cols``, ``rule`` and ``column_name``."""
    flagged = df.selectExpr(*keep_cols, f"{violations} AS _faults")
    exploded = flagged.selectExpr(
        *keep_cols, "explode(IF(_faults = '', NULL, split(_faults, ','))) AS _fault"
    )
    return exploded.select(
        *keep_cols,
        *named_columns(
            rule="substring_index(_fault, ':', 1)",
            column_name="substring_index(_fault, ':', -1)",
        ),
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``."""
    return (
        df.groupBy(*key_cols)
        .agg(*named_columns(copies="count(*)"))
        .filter("copies > 1")
    )


def find_duplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return every row whose non-null key is duplicated.

    Aggregating and joining back, unlike a window, scales to heavily skewed keys.
    """
    return skew_semi_join(df, find_duplicate_keys(df, key_cols), key_cols)
