"""Explode Raw pages into items and convert the items to typed quotes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotelake.functions import all_matching_labels, first_matching_label, named_columns
from quotelake.functions.text import is_blank, to_compact_date, to_decimal, to_integer
from quotelake.ingest.pages import HAS_SUCCESS_CODE, decode_pages
from quotelake.operators.skew import skew_join, skew_semi_join
from quotelake.schemas import ITEM_KEY, QUOTE, QUOTE_FIELDS, RUN_KEY
from quotelake.storage.scratch import materialize

_CONVERSIONS = {
    "date": to_compact_date,
    "bigint": to_integer,
    "decimal(38,18)": to_decimal,
}


class ReplayResult(NamedTuple):
    """Quotes from successfully replayed runs, and the failed runs with their ``reason``."""

    quotes: DataFrame
    failures: DataFrame


def unnest_items(
    pages: DataFrame, keep_columns: Sequence[str], *, keep_empty_pages: bool = False
) -> DataFrame:
    """Explode decoded pages into one row per item, with ``keep_columns``, the item key and the ``item`` struct."""
    generator = "posexplode_outer" if keep_empty_pages else "posexplode"
    items = pages.selectExpr(
        *keep_columns, "response_id", f"{generator}(page.items) AS (item_index, item)"
    )
    return items.selectExpr(
        *keep_columns,
        "response_id AS source_response_id",
        "item_index + 1 AS item_pos",
        "item",
    )


def extract_page_items(
    raw_pages: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per item of each successful Raw page, whether or not its run is valid."""
    return unnest_items(
        decode_pages(raw_pages.filter(HAS_SUCCESS_CODE), "payload", with_items=True),
        keep_columns,
    )


def select_item_fields(items: DataFrame) -> DataFrame:
    """Select the item key and each source field as an unmodified string column named in snake case."""
    columns = [
        f"item.{field.source} AS {re.sub('(?=[A-Z])', '_', field.source).lower()}"
        for field in QUOTE_FIELDS
    ]
    return items.selectExpr(*ITEM_KEY, *columns)


def standardize(items: DataFrame) -> DataFrame:
    """Replace ``item`` with the typed quote columns and ``unparsable_columns``.

    String fields are left unchanged. In other fields, blank and unparsable values both become
    null, and ``unparsable_columns`` distinguishes them. No rows are dropped.
    """
    keep_columns = [name for name in items.columns if name != "item"]
    cast_exprs = {
        column: (
            _CONVERSIONS[data_type](f"item.{source}", padded=True)
            if data_type in _CONVERSIONS
            else f"item.{source}"
        )
        for source, column, data_type in QUOTE_FIELDS
    }
    unparsable_checks = sorted(
        (column, f"{column} IS NULL AND NOT {is_blank(f'item.{source}')}")
        for source, column, data_type in QUOTE_FIELDS
        if data_type in _CONVERSIONS
    )
    quotes = items.select("*", *named_columns(**cast_exprs))
    return quotes.selectExpr(
        *keep_columns,
        *QUOTE,
        f"{all_matching_labels(unparsable_checks)} AS unparsable_columns",
    )


def replay_runs(raw_pages: DataFrame, runs: DataFrame | None = None) -> ReplayResult:
    """Replay stored runs into typed quotes with lineage, without calling the source.

    ``runs`` holds the keys of the runs to replay and defaults to all runs. An entire run fails if
    it has no pages, contains an unparsable value, or has an item count that differs from the total
    reported by its first page. Quote validation rules are not applied here.
    """
    if runs is None:
        runs = raw_pages.select(*RUN_KEY)
    else:
        raw_pages = skew_semi_join(raw_pages, runs, RUN_KEY)
    quotes = materialize(standardize(extract_page_items(raw_pages, RUN_KEY)), "quotes")
    first_page = (
        "min(struct(page_no IS NULL, page_no, response_id, response_total_count))"
    )
    expected_counts = (
        raw_pages.filter(HAS_SUCCESS_CODE)
        .groupBy(*RUN_KEY)
        .agg(*named_columns(first_page=first_page))
    )
    actual_counts = quotes.groupBy(*RUN_KEY).agg(
        *named_columns(
            item_count="count(*)", has_unparsable="bool_or(unparsable_columns != '')"
        )
    )
    reason = first_matching_label(
        [
            ("no_pages", "first_page IS NULL"),
            ("unparsable", "has_unparsable"),
            (
                "item_count",
                "NOT coalesce(item_count, 0) <=> first_page.response_total_count",
            ),
        ]
    )
    failures = materialize(
        runs.select(*RUN_KEY)
        .distinct()
        .join(expected_counts, RUN_KEY, "left")
        .join(actual_counts, RUN_KEY, "left")
        .select(*RUN_KEY, *named_columns(reason=reason))
        .filter("reason IS NOT NULL")
        .select(
            "*",
            *named_columns(
                error_class="IF(reason = 'item_count', 'pagination', 'quality')"
            ),
        ),
        "failures",
    )
    replayed_quotes = skew_join(quotes, failures, RUN_KEY, "left_anti")
    return ReplayResult(
        replayed_quotes.selectExpr(*RUN_KEY, *ITEM_KEY, *QUOTE), failures
    )
