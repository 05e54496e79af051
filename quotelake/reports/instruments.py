"""Instrument time series reports: versions, listings, streaks, halts, moving averages and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.functions.dates import LOOKBACK_DAYS
from quotelake.functions.prices import direction, exact_sum
from quotelake.operators.as_of import forward_fill
from quotelake.operators.series import (
    lead_expr,
    rolling_expr,
    lag_expr,
    cumulative_expr,
    with_returns,
    with_island_number,
)
from quotelake.schemas import FEED_DAY_KEY, INSTRUMENT_KEY, QUOTE_KEY

MIN_STREAK_LENGTH = 3
SPIKE_FACTOR = 5
MIN_RETURN_COUNT = 20

_DATE_RANGE_AGGS = {"start_date": "min(base_date)", "end_date": "max(base_date)"}


def adjust_prices_for_splits(quotes: DataFrame) -> DataFrame:
    """Back-adjust each quote's prices and volume for later splits and similar corporate actions.

    An event is detected when the share count changes and the source restates the previous close.
    Earlier prices are multiplied by the ratio of the restated close to the stored close, and earlier
    volumes are divided by it. An instrument's latest quote is never adjusted.
    """
    base_price = "(CAST(close_price AS decimal(20,0)) - price_change)"
    previous_close = lag_expr("close_price")
    is_restated = f"{base_price} > 0 AND {previous_close} > 0 AND {base_price} != {previous_close}"
    events = quotes.select(
        "*",
        *named_columns(
            is_event=f"(listed_share_count != {lag_expr('listed_share_count')} AND {is_restated}) IS TRUE",
            ratio=f"try_divide(CAST({base_price} AS double), {previous_close})",
        ),
    )
    later_quotes_window = (
        Window.partitionBy(*INSTRUMENT_KEY)
        .orderBy(F.desc("base_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.coalesce(
        F.product(F.expr("IF(is_event, ratio, NULL)")).over(later_quotes_window),
        F.lit(1.0),
    )
    adjusted_prices = {
        f"adjusted_{name}": f"{name}_price * adjustment_factor"
        for name in ("open", "high", "low", "close")
    }
    return events.withColumn("adjustment_factor", factor).select(
        *QUOTE_KEY,
        "is_event",
        "adjustment_factor",
        *named_columns(
            **adjusted_prices,
            adjusted_volume="try_divide(trading_volume, adjustment_factor)",
        ),
    )


def build_instrument_versions(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each instrument's short code, name and market."""
    tracked_columns = ["short_code", "item_name", "market_category"]
    return (
        with_island_number(quotes, f"struct({', '.join(tracked_columns)})")
        .select("*", *named_columns(next_date=lead_expr("base_date")))
        .groupBy(
            *INSTRUMENT_KEY,
            *named_columns(version_no="CAST(stretch_no AS int)"),
            *tracked_columns,
        )
        .agg(
            *named_columns(
                valid_from="min(base_date)",
                valid_to="max_by(next_date, base_date)",
                last_seen="max(base_date)",
                quote_count="count(*)",
            )
        )
    )


def find_listing_changes(quotes: DataFrame) -> DataFrame:
    """Return the instruments that appear or disappear between consecutive snapshots of a feed.

    Each instrument's previous and next quote dates are compared with those of its feed, which
    avoids a self-join between snapshots.
    """
    feed_window = "OVER (PARTITION BY feed_id ORDER BY base_date)"
    feed_days = (
        quotes.select(*FEED_DAY_KEY)
        .distinct()
        .select(
            "*",
            *named_columns(
                feed_before=f"lag(base_date) {feed_window}",
                feed_after=f"lead(base_date) {feed_window}",
            ),
        )
    )
    changes_expr = """stack(2,
        'appeared', feed_before, base_date, NOT own_before <=> feed_before,
        'disappeared', base_date, feed_after, NOT own_after <=> feed_after
    ) AS (change_kind, previous_date, changed_on, happened)"""
    return (
        quotes.select(
            "*",
            *named_columns(
                own_before=lag_expr("base_date"), own_after=lead_expr("base_date")
            ),
        )
        .filter("NOT datediff(own_after, own_before) <=> 2")
        .join(feed_days, FEED_DAY_KEY)
        .selectExpr("*", changes_expr)
        .filter("happened")
        .selectExpr(
            "feed_id",
            "changed_on AS base_date",
            "isin_code",
            "previous_date",
            "change_kind",
            "item_name",
            "market_category",
        )
    )


def find_misreported_changes(quotes: DataFrame) -> DataFrame:
    """Return the quotes whose reported price change differs from the stored close-to-close change."""
    return quotes.select(
        *QUOTE_KEY,
        *named_columns(
            previous_date=lag_expr("base_date"), previous_close=lag_expr("close_price")
        ),
        "close_price",
        "price_change",
        *named_columns(
            computed_change=f"close_price - {lag_expr('close_price')}",
            shares_changed=f"listed_share_count != {lag_expr('listed_share_count')}",
        ),
    ).filter("price_change != computed_change")


def get_closes_as_of(
    quotes: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each instrument's latest prior close per calendar day, through the day after the latest quote date."""
    latest_date = quotes.select(F.max("base_date")).scalar()
    return (
        forward_fill(
            quotes.select(*QUOTE_KEY, "close_price"), INSTRUMENT_KEY, lookback_days
        )
        .filter(F.col("reference_date") <= F.date_add(latest_date, 1))
        .select(
            *INSTRUMENT_KEY, "reference_date", "base_date", "close_price", "age_days"
        )
    )


def find_streaks(quotes: DataFrame, min_length: int = MIN_STREAK_LENGTH) -> DataFrame:
    """Return streaks of consecutive quotes that all rose, or all fell, from open to close."""
    moves = quotes.select(
        "*", *named_columns(move=f"IF(open_price > 0, {direction()}, 'FLAT')")
    )
    return (
        with_island_number(moves, "move")
        .filter("move != 'FLAT'")
        .groupBy(*INSTRUMENT_KEY, "stretch_no", "move")
        .agg(
            *named_columns(
                **_DATE_RANGE_AGGS,
                movement_direction="move",
                quote_count="count(*)",
                first_open="min_by(open_price, base_date)",
                last_close="max_by(close_price, base_date)",
            )
        )
        .filter(f"quote_count >= {min_length}")
        .drop("stretch_no", "move")
    )


def find_trading_halts(quotes: DataFrame) -> DataFrame:
    """Return the periods when an instrument was quoted but not traded, with the resumption date and open."""
    flagged_quotes = quotes.select(
        "*",
        *named_columns(
            is_halted="open_price = 0 AND trading_volume = 0",
            next_date=lead_expr("base_date"),
            next_open=lead_expr("open_price"),
        ),
    )
    return (
        with_island_number(flagged_quotes, "is_halted")
        .filter("is_halted")
        .groupBy(*INSTRUMENT_KEY, "stretch_no")
        .agg(
            *named_columns(
                **_DATE_RANGE_AGGS,
                quote_count="count(*)",
                last_close="max_by(close_price, base_date)",
                resume_date="max_by(next_date, base_date)",
                resume_open="max_by(next_open, base_date)",
            )
        )
        .drop("stretch_no")
    )


def compute_rolling_stats(quotes: DataFrame) -> DataFrame:
    """Compute moving averages and the rolling min and max of the close, and flag volume spikes.

    Rolling values are null until their window is full. The exact volume of the 20 prior quotes is
    a difference of running totals, which avoids summing 20 decimals for every row.
    """
    running_totals = quotes.select(
        "*",
        *named_columns(
            seen=cumulative_expr("count(*)"),
            volume_before=f"{cumulative_expr(exact_sum('trading_volume'))} - trading_volume",
        ),
    )
    rolling_stats = running_totals.select(
        *QUOTE_KEY,
        "trading_volume",
        *named_columns(
            avg_close_5=f"IF(seen >= 5, {rolling_expr('avg(close_price)', 5)}, NULL)",
            avg_close_20=f"IF(seen >= 20, {rolling_expr('avg(close_price)', 20)}, NULL)",
            max_close_20=f"IF(seen >= 20, {rolling_expr('max(close_price)', 20)}, NULL)",
            min_close_20=f"IF(seen >= 20, {rolling_expr('min(close_price)', 20)}, NULL)",
            prior_volume=f"volume_before - {lag_expr('volume_before', 20)}",
        ),
    )
    is_spike = f"prior_volume > 0 AND CAST(trading_volume AS decimal(19,0)) * 20 >= prior_volume * {SPIKE_FACTOR}"
    return rolling_stats.select(
        "*",
        *named_columns(
            prior_avg_volume_20="CAST(prior_volume AS double) / 20",
            volume_spike=f"({is_spike}) IS TRUE",
        ),
    ).drop("trading_volume", "prior_volume")


def compute_risk_profiles(
    quotes: DataFrame, min_return_count: int = MIN_RETURN_COUNT
) -> DataFrame:
    """Compute each instrument's volatility, beta to the equal-weighted market return, and maximum drawdown."""
    drawdown = f"IF(close_price > 0, 1 - close_price / {cumulative_expr('max(close_price)')}, NULL)"
    returns = with_returns(quotes.select(*QUOTE_KEY, "close_price"))
    market_returns = returns.groupBy("base_date").agg(
        *named_columns(market_return="avg(daily_return)")
    )
    has_return_filter = "FILTER (WHERE daily_return IS NOT NULL)"
    has_market_variance = f"min(market_return) {has_return_filter} < max(market_return) {has_return_filter}"
    return (
        returns.select("*", *named_columns(drawdown=drawdown))
        # Safe to broadcast: there is only one row per date.
        .join(F.broadcast(market_returns), "base_date", "left")
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            *named_columns(
                return_count="count(daily_return)",
                volatility="stddev_samp(daily_return)",
                beta=f"IF({has_market_variance}, regr_slope(daily_return, market_return), NULL)",
                max_drawdown="max(drawdown)",
            )
        )
        .filter(f"return_count >= {min_return_count}")
    )
