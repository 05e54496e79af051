"""Leaderboard and rank-change reports. A top ten includes every row ranked ten or better, including ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.functions.dates import date_array
from quotelake.functions.prices import change_rate, direction, exact_sum
from quotelake.operators.calendar import get_trading_days, with_day_number
from quotelake.operators.daily_rankings import MOVEMENT, VALUE, VOLUME, with_metrics
from quotelake.operators.ranking import RankingSpec, get_top_ranked, with_dense_ranks
from quotelake.operators.series import lag_expr
from quotelake.reports.instruments import adjust_prices_for_splits
from quotelake.schemas import INSTRUMENT_KEY, QUOTE_KEY
from quotelake.storage.scratch import materialize

TOP_N = 10
HORIZONS = (1, 5, 20)

# Maps each daily leaderboard to the Mart rank expression that determines membership.
LEADERBOARDS = {
    "gainers": "IF(movement_direction = 'UP', movement_rank, NULL)",
    "losers": "IF(movement_direction = 'DOWN', movement_rank, NULL)",
    "volume": "trading_volume_rank",
    "value": "trading_value_rank",
}

_DISPLAY_COLUMNS = [
    "item_name",
    "market_category",
    "close_price",
    "intraday_change_rate",
    "trading_volume",
    "trading_value",
]
LEADERBOARD_COLUMNS = [*QUOTE_KEY, *_DISPLAY_COLUMNS]


def get_top_movers(quotes: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each day's top intraday gainers and losers, ranked separately."""
    return get_top_ranked(
        with_metrics(quotes), "base_date", MOVEMENT, limit
    ).selectExpr(
        *QUOTE_KEY,
        "item_name",
        "open_price",
        "close_price",
        "movement_direction",
        "intraday_change_rate",
        "movement_rank",
    )


def get_most_traded(
    quotes: DataFrame, ranking: RankingSpec, limit: int = TOP_N
) -> DataFrame:
    """Return each day's most traded instruments, ranked by ``VOLUME`` or ``VALUE``."""
    top_quotes = get_top_ranked(quotes, "base_date", ranking, limit)
    return top_quotes.selectExpr(
        *QUOTE_KEY, "item_name", "market_category", ranking.value, ranking.name
    )


def build_leaderboards(mart: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Unpivot the Mart's stored ranks into one row per quote and daily leaderboard it appears on."""
    stack_args = ", ".join(
        f"'{board}', {rank_expr}" for board, rank_expr in LEADERBOARDS.items()
    )
    return (
        mart.filter(
            " OR ".join(
                f"{ranking.name} <= {limit}" for ranking in (MOVEMENT, VOLUME, VALUE)
            )
        )
        .selectExpr(
            "*", f"stack({len(LEADERBOARDS)}, {stack_args}) AS (board, board_rank)"
        )
        .filter(f"board_rank <= {limit}")
        .selectExpr("board", *QUOTE_KEY, "board_rank", *_DISPLAY_COLUMNS)
    )


def get_leaderboard_members(quotes: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the quote key and ``board`` of each daily leaderboard entry, without ranking the other quotes."""
    return (
        get_top_movers(quotes, limit)
        .selectExpr(
            *QUOTE_KEY, "IF(movement_direction = 'UP', 'gainers', 'losers') AS board"
        )
        .union(
            get_most_traded(quotes, VOLUME, limit).selectExpr(*QUOTE_KEY, "'volume'")
        )
        .union(get_most_traded(quotes, VALUE, limit).selectExpr(*QUOTE_KEY, "'value'"))
    )


def backtest_leaderboards(
    quotes: DataFrame, horizons: Sequence[int] = HORIZONS, limit: int = TOP_N
) -> DataFrame:
    """Compare each leaderboard's mean forward growth in adjusted close with the market average.

    Horizons are in trading days. Growth is defined only if the instrument is quoted on the exact end date
    of the horizon and both closes are positive. All horizons share a single shuffle by instrument.
    """
    trading_days = get_trading_days(quotes)
    growth_entries = []
    for horizon in horizons:
        end_date_frame = (
            f"ORDER BY day_no RANGE BETWEEN {horizon} FOLLOWING AND {horizon} FOLLOWING"
        )
        growth_entries.append(
            f"{horizon}, max(close) OVER (PARTITION BY feed_id, isin_code {end_date_frame}) / close"
        )
    closes = (
        adjust_prices_for_splits(quotes)
        .selectExpr(*QUOTE_KEY, "adjusted_close AS close")
        .filter("close > 0")
    )
    forward_growth = with_day_number(closes, trading_days).select(
        *QUOTE_KEY, *named_columns(growths=f"map({', '.join(growth_entries)})")
    )
    forward_growth = materialize(forward_growth, "growths")

    growth_by_horizon = forward_growth.selectExpr(
        "base_date", "explode(growths) AS (horizon, growth)"
    )
    benchmark = growth_by_horizon.groupBy("base_date", "horizon").agg(
        *named_columns(market_growth="avg(growth)")
    )
    growth_expr = "growths[horizon]"
    measures = {
        "member_count": "count(*)",
        "priced_count": f"count({growth_expr})",
        "mean_growth": f"avg({growth_expr})",
    }
    return (
        with_day_number(get_leaderboard_members(quotes, limit), trading_days)
        .join(forward_growth, QUOTE_KEY, "left")
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .groupBy(
            "base_date",
            "board",
            "horizon",
            *named_columns(
                end_date=f"get({date_array(trading_days)}, day_no + horizon)"
            ),
        )
        .agg(*named_columns(**measures))
        .filter("end_date IS NOT NULL")
        .join(F.broadcast(benchmark), ["base_date", "horizon"], "left")
        .select("base_date", "board", "horizon", "end_date", *measures, "market_growth")
    )


def count_monthly_appearances(quotes: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Count the days per month an instrument appeared on each of the four leaderboards, and on any of them."""
    return (
        get_leaderboard_members(quotes, limit)
        .groupBy(
            *INSTRUMENT_KEY, *named_columns(month_start="trunc(base_date, 'month')")
        )
        .agg(
            *named_columns(
                gainer_days="count_if(board = 'gainers')",
                loser_days="count_if(board = 'losers')",
                volume_days="count_if(board = 'volume')",
                value_days="count_if(board = 'value')",
                listed_days="CAST(bit_count(bit_or(shiftleft(1L, day(base_date)))) AS bigint)",
            )
        )
    )


def compute_value_rank_changes(quotes: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Compare each quote's traded-value rank with the instrument's rank on the previous trading day."""
    ranked_quotes = with_dense_ranks(
        quotes.select(*QUOTE_KEY, "trading_value"), "base_date", [VALUE]
    )
    previous_rank_expr = (
        f"IF({lag_expr('day_no')} = day_no - 1, {lag_expr('trading_value_rank')}, NULL)"
    )
    return (
        with_day_number(ranked_quotes, get_trading_days(quotes))
        .select(
            *QUOTE_KEY,
            "trading_value_rank",
            *named_columns(previous_rank=previous_rank_expr),
        )
        .select(
            "*",
            *named_columns(
                rank_gain="previous_rank - trading_value_rank",
                entered_top_ten=f"trading_value_rank <= {limit} AND (previous_rank <= {limit}) IS NOT TRUE",
            ),
        )
    )


def rank_period_bars(quotes: DataFrame) -> DataFrame:
    """Build weekly and monthly OHLC bars from quotes with a positive open, ranked like the daily Mart rows."""
    periods_expr = """stack(2,
        'week', trunc(base_date, 'week'),
        'month', trunc(base_date, 'month')
    ) AS (period_kind, period_start)"""
    bars = (
        quotes.filter("open_price > 0")
        .selectExpr("*", periods_expr)
        .groupBy(*INSTRUMENT_KEY, "period_kind", "period_start")
        .agg(
            *named_columns(
                open_price="min_by(open_price, base_date)",
                high_price="max(high_price)",
                low_price="min(low_price)",
                close_price="max_by(close_price, base_date)",
                quote_count="count(*)",
                total_volume=exact_sum("trading_volume"),
                total_value=exact_sum("trading_value"),
            )
        )
        .select(
            "*",
            *named_columns(
                period_change_rate=change_rate(), movement_direction=direction()
            ),
        )
    )
    movement_expr = "IF(movement_direction = 'FLAT', NULL, abs(period_change_rate))"
    rankings = [
        RankingSpec(
            "movement_rank", movement_expr, ("period_kind", "movement_direction")
        ),
        RankingSpec("value_rank", "total_value", ("period_kind",)),
    ]
    ranked_bars = with_dense_ranks(materialize(bars, "bars"), "period_start", rankings)
    return ranked_bars.selectExpr(*bars.columns, "movement_rank", "value_rank")
