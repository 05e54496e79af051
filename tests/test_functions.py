import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException

from quotelake.functions.dates import (
    explode_date_range,
    is_in_dates,
    market_date,
    refresh_timestamp,
)
from quotelake.functions.prices import change_rate
from quotelake.functions.text import (
    is_blank,
    matches,
    preview,
    to_compact_date,
    to_decimal,
    to_integer,
)
from tests.support import DAY, day, make_df, values


def evaluate(spark, expression, texts):
    return dict(
        make_df(spark, "text string", [(text,) for text in texts])
        .selectExpr("text", expression)
        .collect()
    )


def test_is_blank_detects_null_empty_and_whitespace(spark):
    expected = {None: True, "": True, " \t\r\n": True, "\u3000\u00a0\u0085": True}
    expected |= {"0": False, " x": False, "\u200b": False}
    assert evaluate(spark, is_blank("text"), expected) == expected


def test_matches_requires_full_match(spark):
    expected = {
        "AB": True,
        "AB\n": False,
        " AB": False,
        "ABC": False,
        "ab": False,
        None: None,
    }
    assert evaluate(spark, matches("text", "[A-Z]{2}"), expected) == expected


def test_to_integer_accepts_only_signed_ascii_digits_within_64_bits(spark):
    accepted = {
        "15080": 15080,
        " -150 ": -150,
        "\t+7\u3000": 7,
        "007": 7,
        "0": 0,
        str(-(2**63)): -(2**63),
    }
    rejected = [
        None,
        "",
        "-",
        "1.0",
        "1e3",
        "1,000",
        "1_000",
        "1 0",
        "\uff11",
        "\x011",
        "1L",
        str(2**63),
    ]
    expected = accepted | dict.fromkeys(rejected)
    assert evaluate(spark, to_integer("text", padded=True), expected) == expected


def test_to_decimal_is_exact_and_rounds_half_away_from_zero(spark):
    accepted = {
        "-0.98": "-0.98",
        "-.5": "-0.5",
        "5.": "5",
        "\u00a0+1e2\n": "100",
        "0.1234567890123456785": "0.123456789012345679",
        "-0.0000000000000000005": "-1e-18",
        "99999999999999999999.5": "99999999999999999999.5",
        "0e99": "0",
        "1e-999999999": "0",
    }
    rejected = [
        None,
        " ",
        ".",
        "--",
        "1.5%",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "1e20",
        "1e999999999",
    ]
    expected = {
        text: Decimal(value) for text, value in accepted.items()
    } | dict.fromkeys(rejected)
    assert evaluate(spark, to_decimal("text", padded=True), expected) == expected


def test_to_compact_date_accepts_only_valid_yyyymmdd(spark):
    rejected = [
        None,
        "",
        "20230229",
        "20241301",
        "2024-02-29",
        "202431",
        "00000101",
        " 20240229",
        "202402290",
    ]
    expected = {
        "20240229": date(2024, 2, 29),
        "99991231": date(9999, 12, 31),
    } | dict.fromkeys(rejected)
    assert evaluate(spark, to_compact_date("text"), expected) == expected


def test_preview_collapses_whitespace_and_truncates_to_200_code_points(spark):
    expected = {
        None: "",
        "\n a \t\u3000 b\u00a0": "a b",
        "x" * 200: "x" * 200,
        "x" * 200 + " ": "x" * 200,
        "\U0001f6a7" * 201: "\U0001f6a7" * 200 + "...",
        "$1 \\" * 100: "$1 \\" * 50 + "...",
    }
    assert evaluate(spark, preview("text"), expected) == expected


def test_change_rate_avoids_double_rounding_at_any_price(spark):
    rng = random.Random(1)
    prices = [
        (512, 511),
        (15240, 15080),
        (300_000_000, 300_000_001),
        (1, 10**10),
        (2**63 - 1, 0),
    ]
    prices += [
        (2 * 10**18 + delta, 2 * 10**18 + delta + 10**10) for delta in (-1, 0, 1)
    ]
    prices += [
        (rng.randint(1, 2**bits), rng.randint(0, 2**bits))
        for bits in range(1, 63)
        for _ in range(10)
    ]
    with localcontext(prec=60):
        expected = {
            (a, b): (Decimal(b - a) * 100 / a).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for a, b in prices
        }
    expected |= {(0, 5): None, (0, 0): None, (None, 5): None, (2**62, None): None}
    rates = make_df(
        spark, "open_price bigint, close_price bigint", expected
    ).selectExpr("*", change_rate())
    assert {(a, b): rate for a, b, rate in rates.collect()} == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("close_price", [10**10 + 1, 2**63 - 1])
def test_change_rate_raises_on_overflow(spark, configure, ansi, close_price):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="overflows"):
        make_df(
            spark, "open_price bigint, close_price bigint", [(1, close_price)]
        ).selectExpr(change_rate()).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Seoul"])
def test_market_time_ignores_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    around_midnight = [
        (datetime(2024, 3, 4, 14, 59, 59, 999_999, timezone.utc),),
        (datetime(2024, 3, 4, 15, 0, 0, 0, timezone.utc),),
    ]
    assert values(
        make_df(spark, "at timestamp", around_midnight), market_date("at")
    ) == [DAY, day(1)]
    scheduled = values(
        make_df(spark, "day date", [(DAY,)]),
        f"unix_seconds({refresh_timestamp('day')})",
    )
    assert scheduled == [datetime(2024, 3, 4, 10, tzinfo=timezone.utc).timestamp()]


def test_date_range_is_inclusive_and_empty_when_reversed(spark):
    ranges = make_df(
        spark,
        "first date, last date",
        [(DAY, day(2)), (day(9), day(8)), (day(5), day(5)), (DAY, None)],
    )
    days = ranges.selectExpr(f"{explode_date_range('first', 'last')} AS day")
    assert values(days, "day") == [DAY, day(1), day(2), day(5)]
    assert values(days.filter(is_in_dates("day", [day(1), day(7)])), "day") == [day(1)]
    assert days.filter(is_in_dates("day", [])).isEmpty()
