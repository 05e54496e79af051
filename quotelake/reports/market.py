"""Daily market-wide reports.

Quotes are aggregated to one row per date and market before windowing, so window sizes are
bounded by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.functions.dates import is_in_dates
from quotelake.functions.prices import BREADTH_AGGREGATES, exact_sum
from quotelake.operators.bands import magnitude_bucket
from quotelake.operators.calendar import get_trading_days
from quotelake.operators.series import lag_expr, with_returns

RECENT_DAYS = 20

_CONCENTRATION_TOP_N = 10
_SHARE_THRESHOLDS_IN_TENTHS = {"count_for_half": 5, "count_for_90pct": 9}


def compute_market_overview(quotes: DataFrame) -> DataFrame:
    """Compute advancing, declining and unchanged counts and turnover per date and market, plus daily totals."""
    per_market = quotes.groupBy("base_date", "market_category").agg(
        *named_columns(**BREADTH_AGGREGATES)
    )
    rollup_expr = (
        "stack(2, market_category, false, 'ALL', true) AS (market_category, is_total)"
    )
    return (
        per_market.selectExpr("base_date", *BREADTH_AGGREGATES, rollup_expr)
        .groupBy("base_date", "market_category", "is_total")
        .agg(
            *named_columns(
                **{measure: f"sum({measure})" for measure in BREADTH_AGGREGATES}
            )
        )
        .selectExpr("base_date", *BREADTH_AGGREGATES, "market_category", "is_total")
    )


def recent_trend(quotes: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Compute market breadth, turnover and day-over-day turnover change for the latest trading days.

    Only those days and the preceding trading day are read in full.
    """
    date_desc_window = "OVER (ORDER BY base_date DESC)"
    value_change = f"total_value - lead(total_value) {date_desc_window}"
    return (
        quotes.filter(is_in_dates("base_date", get_trading_days(quotes)[-days - 1 :]))
        .groupBy("base_date")
        .agg(*named_columns(**BREADTH_AGGREGATES))
        .select(
            "*",
            *named_columns(
                recency=f"row_number() {date_desc_window}", value_change=value_change
            ),
        )
        .filter(f"recency <= {days}")
    )


def compute_value_concentration(quotes: DataFrame) -> DataFrame:
    """Compute the minimum number of instruments covering 50% and 90% of daily turnover, and the top-ten share.

    The result is exact without a full sort of each day. A histogram of trading values identifies the
    bucket where each threshold is reached, and only values in those buckets (at most three per date)
    are sorted.
    """
    traded_quotes = quotes.filter("trading_value > 0").select(
        "base_date",
        *named_columns(value="trading_value", band=magnitude_bucket("trading_value")),
    )
    total_aggs = named_columns(quotes="count(*)", money=exact_sum("value"))
    bucket_desc_window = "OVER (PARTITION BY base_date ORDER BY band DESC)"
    overlaps_top_n = f"quotes_before < least({_CONCENTRATION_TOP_N}, traded_count)"
    contains_top_n_cutoff = f"{overlaps_top_n} AND quotes_before + quotes >= least({_CONCENTRATION_TOP_N}, traded_count)"
    crosses_threshold = {
        name: f"money_before * 10 < total_value * {tenths} AND (money_before + money) * 10 >= total_value * {tenths}"
        for name, tenths in _SHARE_THRESHOLDS_IN_TENTHS.items()
    }
    boundary_buckets = (
        traded_quotes.groupBy("base_date", "band")
        .agg(*total_aggs)
        .select(
            "*",
            *named_columns(
                traded_count="sum(quotes) OVER (PARTITION BY base_date)",
                total_value="sum(money) OVER (PARTITION BY base_date)",
                quotes_before=f"sum(quotes) {bucket_desc_window} - quotes",
                money_before=f"sum(money) {bucket_desc_window} - money",
            ),
        )
        .filter(" OR ".join([contains_top_n_cutoff, *crosses_threshold.values()]))
        .selectExpr(
            "base_date",
            "band",
            "traded_count",
            "total_value",
            "quotes_before AS above",
            "money_before AS money_above",
        )
    )
    value_desc_window = "OVER (PARTITION BY base_date, band ORDER BY value DESC)"
    boundary_values = (
        traded_quotes.join(F.broadcast(boundary_buckets), ["base_date", "band"])
        .groupBy(*boundary_buckets.columns, "value")
        .agg(*total_aggs)
        .select(
            "*",
            *named_columns(
                quotes_before=f"above + sum(quotes) {value_desc_window} - quotes",
                money_before=f"money_above + sum(money) {value_desc_window} - money",
                each="CAST(value AS decimal(19,0))",
            ),
        )
    )
    threshold_count_aggs = {
        name: f"max(quotes_before + 1 + (total_value * {tenths} - money_before * 10 - 1) DIV (each * 10))"
        f" FILTER (WHERE {crosses_threshold[name]})"
        for name, tenths in _SHARE_THRESHOLDS_IN_TENTHS.items()
    }
    top_n_turnover = f"max(money_before + each * least(quotes, {_CONCENTRATION_TOP_N} - quotes_before)) FILTER (WHERE {overlaps_top_n})"
    return boundary_values.groupBy("base_date", "traded_count", "total_value").agg(
        *named_columns(
            **threshold_count_aggs,
            top_ten_share=f"CAST({top_n_turnover} AS double) / CAST(total_value AS double)",
        )
    )


def compute_market_cap_index(quotes: DataFrame) -> DataFrame:
    """Compute a base-100 index per market by compounding daily returns weighted by previous market cap."""
    returns_with_weights = with_returns(quotes).select(
        "*", *named_columns(weight=f"CAST({lag_expr('market_cap')} AS double)")
    )
    constituent_filter = "FILTER (WHERE daily_return IS NOT NULL AND weight > 0)"
    daily_factors = returns_with_weights.groupBy("market_category", "base_date").agg(
        *named_columns(
            member_count=f"count(*) {constituent_filter}",
            daily_factor=f"1 + coalesce(sum(weight * daily_return) {constituent_filter} / sum(weight) {constituent_filter}, 0)",
        )
    )
    cumulative_window = Window.partitionBy("market_category").orderBy("base_date")
    return daily_factors.withColumn(
        "index_level", 100 * F.product("daily_factor").over(cumulative_window)
    )
