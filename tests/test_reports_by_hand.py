"""Tests for reports on small inputs against hand-calculated results."""

from datetime import date

import pytest

from quotelake.operators.daily_rankings import VALUE, VOLUME
from quotelake.reports import instruments, market, top_lists
from quotelake.schemas import PAGE_METADATA, PUBLISH_LOG, RAW, STAGING
from tests.support import DAY, day, make_df, isin, make_quote, values

MARCH_START = date(2024, 3, 1)


def make_quote_history(instrument_id, days, **columns):
    """Build one instrument's quotes for the given day offsets, overriding each given column with one value per day."""
    return [
        make_quote(instrument_id, day(offset), **dict(zip(columns, row)))
        for offset, *row in zip(days, *columns.values())
    ]


def test_close_is_forward_filled_for_two_weeks(spark):
    closes_df = instruments.get_closes_as_of(
        make_df(spark, STAGING, make_quote_history(1, [0, 20], close_price=[5, 6]))
    )
    expected = [(day(age), 5, age) for age in range(1, 15)] + [(day(21), 6, 1)]
    assert values(closes_df, "reference_date", "close_price", "age_days") == expected


def test_index_weights_returns_by_previous_market_cap(spark):
    rows = make_quote_history(
        1, [0, 1, 2], close_price=[100, 110, 0], market_cap=[300, 900, 0]
    )
    rows += make_quote_history(
        2, [0, 1, 2], close_price=[100, 90, 180], market_cap=[100, 50, 100]
    )
    index_rows = values(
        market.compute_market_cap_index(make_df(spark, STAGING, rows)),
        "base_date",
        "member_count",
        "index_level",
    )
    assert [row[1] for row in index_rows] == [0, 2, 1] and [
        row[2] for row in index_rows
    ] == pytest.approx([100, 105, 210])


def test_streak_spans_date_gaps_but_not_flat_or_zero_open_days(spark):
    opens = [10, 10, 10, 0, 10, 10, 10, 10, 10, 10]
    closes = [11, 12, 13, 14, 11, 11, 10, 9, 8, 7]
    quotes_df = make_df(
        spark,
        STAGING,
        make_quote_history(
            1, [0, 1, *range(5, 13)], open_price=opens, close_price=closes
        ),
    )
    actual = [row[2:] for row in values(instruments.find_streaks(quotes_df))]
    assert actual == [
        (DAY, day(5), "UP", 3, 10, 13),
        (day(10), day(12), "DOWN", 3, 10, 7),
    ]


def test_trading_halt_requires_zero_open_and_zero_volume(spark):
    rows = make_quote_history(
        1,
        [0, 3, 4, 5, 6],
        open_price=[0, 0, 9, 0, 0],
        trading_volume=[0, 0, 0, 5, 0],
        close_price=range(5),
    )
    actual = [
        row[2:]
        for row in values(instruments.find_trading_halts(make_df(spark, STAGING, rows)))
    ]
    assert actual == [
        (DAY, day(3), 2, 1, day(4), 9),
        (day(6), day(6), 1, 4, None, None),
    ]


def test_reported_change_is_checked_against_previous_stored_close(spark):
    columns = {
        "close_price": [100, 104, 53, 60],
        "price_change": [9, 4, 1, None],
        "listed_share_count": [1, 1, 2, 2],
    }
    mismatches_df = instruments.find_misreported_changes(
        make_df(spark, STAGING, make_quote_history(1, [0, 1, 4, 5], **columns))
    )
    assert values(mismatches_df) == [
        (1, day(4), isin(1), day(1), 104, 53, 1, -51, True)
    ]


def test_period_bars_use_first_open_and_last_close(spark):
    rows = make_quote_history(
        1, [0, 1, 6, 7], open_price=[0, 100, 105, 120], close_price=[1, 105, 120, 90]
    )
    rows += make_quote_history(2, [2], open_price=[100], close_price=[150])
    bars_df = top_lists.rank_period_bars(make_df(spark, STAGING, rows))
    columns = [
        "period_start",
        "isin_code",
        "quote_count",
        "period_change_rate",
        "movement_rank",
        "value_rank",
    ]
    assert values(bars_df, *columns) == [
        (MARCH_START, isin(1), 3, -10, 1, 1),
        (MARCH_START, isin(2), 1, 50, 1, 2),
        (DAY, isin(1), 2, 20, 2, 1),
        (DAY, isin(2), 1, 50, 1, 1),
        (day(7), isin(1), 1, -25, 1, 1),
    ]


def test_top_lists_keep_ties_and_count_distinct_days(spark):
    rows = make_quote_history(
        1, [0, 1], close_price=[1100, 900], trading_volume=[7, 1], trading_value=[1, 1]
    )
    rows += make_quote_history(
        2, [0, 1], close_price=[1050, 1000], trading_volume=[7, 2], trading_value=[2, 0]
    )
    quotes_df = make_df(spark, STAGING, rows)
    movers = values(
        top_lists.get_top_movers(quotes_df, 1),
        "base_date",
        "isin_code",
        "intraday_change_rate",
    )
    assert movers == [(DAY, isin(1), 10), (day(1), isin(1), -10)]
    assert values(top_lists.get_most_traded(quotes_df, VOLUME, 1), "isin_code") == [
        isin(1),
        isin(2),
        isin(2),
    ]
    assert values(
        top_lists.get_most_traded(quotes_df, VALUE, 1), "base_date", "trading_value"
    ) == [(DAY, 2), (day(1), 1)]
    appearances = values(top_lists.count_monthly_appearances(quotes_df, 1))
    assert appearances == [
        (1, isin(1), MARCH_START, 1, 1, 1, 1, 2),
        (1, isin(2), MARCH_START, 0, 0, 2, 1, 2),
    ]


STOCK_SPLIT_QUOTES = make_quote_history(
    1,
    range(5),
    close_price=[1000, 510, 520, 130, 140],
    price_change=[None, 10, 10, 0, None],
    listed_share_count=[1, 2, 3, 12, 24],
)


def test_prices_are_adjusted_for_all_later_splits(spark):
    adjusted_df = instruments.adjust_prices_for_splits(
        make_df(spark, STAGING, STOCK_SPLIT_QUOTES)
    )
    assert [
        row[1:]
        for row in values(
            adjusted_df, "base_date", "is_event", "adjusted_close", "adjusted_volume"
        )
    ] == [
        (False, 125, 80),
        (True, 127.5, 40),
        (False, 130, 40),
        (True, 130, 10),
        (False, 140, 10),
    ]


def test_backtest_uses_adjusted_closes_and_requires_quote_on_end_date(spark):
    rows = (
        STOCK_SPLIT_QUOTES
        + make_quote_history(2, [0, 2], close_price=[2000, 3000])
        + make_quote_history(3, [0, 1], close_price=[500, 250])
    )
    backtest_df = top_lists.backtest_leaderboards(
        make_df(spark, STAGING, rows), [1, 2, 5], limit=1
    )
    first_day_df = backtest_df.filter(
        f"base_date = '{DAY}' AND board IN ('gainers', 'losers')"
    ).drop("base_date")
    assert values(first_day_df) == [
        ("gainers", 1, day(1), 1, 0, None, pytest.approx(0.76)),
        ("gainers", 2, day(2), 1, 1, 1.5, pytest.approx(1.27)),
        ("losers", 1, day(1), 1, 1, 0.5, pytest.approx(0.76)),
        ("losers", 2, day(2), 1, 0, None, pytest.approx(1.27)),
    ]
