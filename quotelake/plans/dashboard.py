"""Dashboard serving layer: persistent SQL views of the Mart and its reports, and materialized reports."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from quotelake.functions.prices import BREADTH_AGGREGATES
from quotelake.reports.market import RECENT_DAYS, compute_market_overview, recent_trend
from quotelake.reports.top_lists import (
    LEADERBOARD_COLUMNS,
    LEADERBOARDS,
    TOP_N,
    build_leaderboards,
)
from quotelake.session import run_concurrently
from quotelake.storage.tables import Lake, Table


def register_mart_views(lake: Lake, namespace: str) -> None:
    """Register the Mart and its reports as views, visible to every session that shares the catalog.

    The views are ``rankings``, ``gainers``, ``losers``, ``volume``, ``value``, ``daily_overview`` and
    ``recent_trend``. Each query re-lists the Mart's files, so it sees the latest publish without a
    refresh. This function is idempotent.
    """
    if not lake.mart.exists():
        # A view needs a file for schema inference, and writing an empty partition creates one.
        lake.mart.replace(lake.mart.read(), [date(1970, 1, 1)])
    rankings_view = f"`{namespace}`.rankings"
    breadth_aggs = ", ".join(
        f"{agg_expr} AS {name}" for name, agg_expr in BREADTH_AGGREGATES.items()
    )
    recency_window = "OVER (ORDER BY base_date DESC)"
    views = {
        "rankings": lake.mart.as_sql(),
        **{
            name: f"SELECT {rank_expr} AS board_rank, {', '.join(LEADERBOARD_COLUMNS)} FROM {rankings_view} WHERE {rank_expr} <= {TOP_N}"
            for name, rank_expr in LEADERBOARDS.items()
        },
        "daily_overview": f"""
            SELECT base_date, {breadth_aggs}, coalesce(market_category, 'ALL') AS market_category,
                grouping(market_category) = 1 AS is_total
            FROM {rankings_view} GROUP BY base_date, ROLLUP (market_category)""",
        "recent_trend": f"""
            SELECT *, row_number() {recency_window} AS recency,
                total_value - lead(total_value) {recency_window} AS value_change
            FROM (SELECT base_date, {breadth_aggs} FROM {rankings_view} GROUP BY base_date)
            ORDER BY recency LIMIT {RECENT_DAYS}""",
    }
    _create_views(lake, namespace, views)


def refresh_dashboard(lake: Lake, namespace: str | None = None) -> dict[str, DataFrame]:
    """Rebuild the materialized reports, which let dashboards avoid scanning the Mart.

    With a ``namespace``, also register the Mart views there, and each report as ``stored_<name>``.
    """
    mart = lake.mart.read()
    reports = {
        "daily_overview": compute_market_overview(mart),
        "recent_trend": recent_trend(mart),
        "top_lists": build_leaderboards(mart),
    }
    tables = dict(
        zip(
            reports,
            run_concurrently(
                lake.spark,
                *(partial(_write_report, lake, *item) for item in reports.items()),
            ),
        )
    )
    if namespace:
        register_mart_views(lake, namespace)
        _create_views(
            lake,
            namespace,
            {f"stored_{name}": table.as_sql() for name, table in tables.items()},
        )
    return {name: table.read() for name, table in tables.items()}


def _write_report(lake: Lake, name: str, rows: DataFrame) -> Table:
    """Write a report as a single partition, so the old version stays readable until the write completes."""
    table = Table(
        lake.spark,
        f"{lake.root}/dashboard/{name}",
        dict(rows.dtypes),
        "part",
        derived_from="0",
    )
    table.replace(rows.hint("rebalance"), [0], clustered=True)
    return table


def _create_views(lake: Lake, namespace: str, views: dict[str, str]) -> None:
    if not re.fullmatch(r"\w+", namespace, re.ASCII):
        raise ValueError(
            f"a namespace consists of letters, digits and underscores, unlike {namespace!r}"
        )
    lake.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION :folder",
        {"folder": f"{lake.root}/catalog"},
    )
    for name, query in views.items():
        lake.spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {query}")
