"""Data quality audits for typed quote batches before they are loaded into Staging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.rules import (
    violations_expr,
    findings,
    find_duplicate_keys,
    find_duplicate_rows,
)
from quotelake.quality.quote_rules import BATCH_RULES, HAS_KEY
from quotelake.schemas import QUOTE, RUN_KEY

_RUN_QUOTE_KEY = [*RUN_KEY, "base_date", "isin_code"]


def check_batches(batches: DataFrame, known_pages: DataFrame) -> DataFrame:
    """Count the rows that violate Staging's constraints, by run, rule and column."""
    rule_violations = findings(
        batches, violations_expr(BATCH_RULES), RUN_KEY
    ).selectExpr("*", "1L AS row_count")
    duplicate_keys = find_duplicate_keys(
        batches.filter(HAS_KEY), _RUN_QUOTE_KEY
    ).select(
        *RUN_KEY,
        *named_columns(
            rule="'duplicate_key'", column_name="'isin_code'", row_count="copies"
        ),
    )
    unknown_sources = (
        batches.filter("source_response_id IS NOT NULL")
        .groupBy(*RUN_KEY, "source_response_id")
        .agg(*named_columns(row_count="count(*)"))
        .join(
            known_pages.selectExpr("response_id AS source_response_id"),
            "source_response_id",
            "left_anti",
        )
        .select(
            *RUN_KEY,
            *named_columns(rule="'unknown_source'", column_name="'source_response_id'"),
            "row_count",
        )
    )
    violations = rule_violations.unionByName(duplicate_keys).unionByName(
        unknown_sources
    )
    return violations.groupBy(*RUN_KEY, "rule", "column_name").agg(
        *named_columns(row_count="sum(row_count)")
    )


def find_duplicate_quotes(batches: DataFrame) -> DataFrame:
    """Return each run's duplicate keys, how many pages they span, and whether their values conflict.

    Keys are counted first, so only the few duplicate rows are shuffled with all their columns.
    """
    value_columns = ", ".join(
        column for column in QUOTE if column not in _RUN_QUOTE_KEY
    )
    duplicates = find_duplicate_rows(batches.filter(HAS_KEY), _RUN_QUOTE_KEY)
    return duplicates.groupBy(*_RUN_QUOTE_KEY).agg(
        *named_columns(
            copies="count(*)",
            page_count="count(DISTINCT source_response_id)",
            conflicting=f"count(DISTINCT struct({value_columns})) > 1",
        )
    )


def profile_keys(quotes: DataFrame) -> DataFrame:
    """Return exact counts of rows, distinct quote keys and source pages per date. A null ISIN counts as a value."""
    return (
        quotes.filter("base_date IS NOT NULL")
        .groupBy("base_date")
        .agg(
            *named_columns(
                row_count="count(*)",
                unique_key_count="count(DISTINCT feed_id, isin_code IS NULL, coalesce(isin_code, ''))",
                source_page_count="count(DISTINCT source_response_id)",
            )
        )
    )
