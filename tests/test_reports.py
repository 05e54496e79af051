"""Corner cases of the reports that the sample datasets do not hold."""

import random
from itertools import accumulate

import pytest

from quotelake.reports import instruments, market, top_lists
from quotelake.schemas import MART_ENTRY, PUBLISH_LOG, STAGING
from tests.support import DAY, day, make_df, isin, make_quote, values

MAX_BIGINT = 2**63 - 1


def test_concentration_is_exact_with_ties_near_ties_and_large_sums(spark):
    rng = random.Random(2)
    daily_amounts = [
        [5],
        [1] * 10,
        [7] * 1000 + [0, 1],
        [MAX_BIGINT - delta for delta in range(30)],
        [10**12 + rng.randrange(50) for _ in range(400)],
        [int(rng.lognormvariate(10, 3)) for _ in range(400)],
    ]
    expected = []
    for offset, amounts in enumerate(daily_amounts):
        running_totals = list(accumulate(sorted(filter(None, amounts), reverse=True)))
        counts_to_threshold = [
            1
            + sum(
                10 * subtotal < tenths * running_totals[-1]
                for subtotal in running_totals
            )
            for tenths in (5, 9)
        ]
        expected.append(
            (
                day(offset),
                len(running_totals),
                running_totals[-1],
                *counts_to_threshold,
                pytest.approx(running_totals[:10][-1] / running_totals[-1]),
            )
        )
    rows = [
        make_quote(instrument_id, day(offset), trading_value=amount)
        for offset in range(6)
        for instrument_id, amount in enumerate(daily_amounts[offset])
    ]
    assert (
        values(
            market.compute_value_concentration(
                make_df(spark, STAGING, [*rows, make_quote(0, day(9))])
            )
        )
        == expected
    )


def test_market_named_all_is_distinct_from_total_row(spark):
    rows = [
        make_quote(1, market_category="ALL", trading_value=MAX_BIGINT),
        make_quote(0, trading_value=MAX_BIGINT),
    ]
    overview_df = market.compute_market_overview(make_df(spark, STAGING, rows))
    assert values(
        overview_df,
        "market_category",
        "is_total",
        "up_count",
        "flat_count",
        "total_value",
    ) == [
        ("ALL", False, 1, 0, MAX_BIGINT),
        ("ALL", True, 1, 1, 2 * MAX_BIGINT),
        ("PRIME", False, 0, 1, MAX_BIGINT),
    ]


def test_trend_compares_oldest_day_with_previous_day_outside_window(spark):
    quotes_df = make_df(
        spark, STAGING, [make_quote(i * i, day(3 * i)) for i in range(5)]
    )
    assert values(
        market.recent_trend(quotes_df, days=2), "recency", "value_change"
    ) == [(1, 70_000), (2, 50_000)]
    assert values(
        market.recent_trend(quotes_df).filter("value_change IS NULL"), "base_date"
    ) == [DAY]


def test_volume_spike_threshold_is_exact(spark):
    baseline_volume = MAX_BIGINT // 5
    rows = [
        make_quote(instrument_id, day(offset), trading_volume=baseline_volume)
        for instrument_id in (1, 2)
        for offset in range(20)
    ]
    rows += [
        make_quote(1, day(20), trading_volume=5 * baseline_volume),
        make_quote(2, day(20), trading_volume=5 * baseline_volume - 1),
    ]
    stats_df = instruments.compute_rolling_stats(make_df(spark, STAGING, rows))
    assert values(stats_df.filter("volume_spike"), "isin_code", "base_date") == [
        (isin(1), day(20))
    ]


def test_reports_handle_delisted_and_relisted_instrument(spark):
    listings_by_day = {0: [1, 2], 1: [1], 2: [1, 2], 9: [2, 3]}
    quotes_df = make_df(
        spark,
        STAGING,
        [
            make_quote(instrument_id, day(offset))
            for offset, instrument_ids in listings_by_day.items()
            for instrument_id in instrument_ids
        ],
    )
    changes_df = instruments.find_listing_changes(quotes_df)
    assert values(
        changes_df, "base_date", "isin_code", "previous_date", "change_kind"
    ) == [
        (day(1), isin(2), day(0), "disappeared"),
        (day(2), isin(2), day(1), "appeared"),
        (day(9), isin(1), day(2), "disappeared"),
        (day(9), isin(3), day(2), "appeared"),
    ]
    relisted_df = top_lists.compute_value_rank_changes(quotes_df).filter(
        f"isin_code = '{isin(2)}'"
    )
    assert values(relisted_df, "base_date", "previous_rank", "entered_top_ten") == [
        (day(0), None, True),
        (day(2), None, True),
        (day(9), 1, False),
    ]


def test_reverting_to_previous_name_creates_new_version(spark):
    names = ["A", "A", "A ", "A"]
    quotes_df = make_df(
        spark,
        STAGING,
        [make_quote(1, day(2 * i), item_name=name) for i, name in enumerate(names)],
    )
    assert values(
        instruments.build_instrument_versions(quotes_df),
        "version_no",
        "valid_from",
        "valid_to",
        "quote_count",
    ) == [
        (1, day(0), day(4), 2),
        (2, day(4), day(6), 1),
        (3, day(6), None, 1),
    ]


def test_beta_is_null_when_market_variance_is_zero(spark):
    closes = [0] + [100] * 21
    quotes_df = make_df(
        spark,
        STAGING,
        [
            make_quote(1, day(offset), close_price=close)
            for offset, close in enumerate(closes)
        ],
    )
    assert values(instruments.compute_risk_profiles(quotes_df)) == [
        (1, isin(1), 20, 0.0, None, 0.0)
    ]
