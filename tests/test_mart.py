"""Tests for building, auditing, upserting, repairing and reading the Mart."""

from decimal import Decimal

import pytest

from quotelake.errors import DataQualityError
from quotelake.operators.daily_rankings import build_mart_rows, with_rankings
from quotelake.plans.dashboard import refresh_dashboard, register_mart_views
from quotelake.plans.mart import build_mart, read_date, repair_mart, upsert_rankings
from quotelake.quality.mart import audit_mart, check_mart_table
from quotelake.schemas import MART, STAGING
from quotelake.storage.tables import Table
from tests.support import DAY, day, make_df, isin, make_quote, list_data_files, values

# Inputs: open, close, volume, value. Expected: rate, direction, movement rank, volume rank, value rank.
RANKED_ROWS = [
    (100, 110, 500, 9000, "10", "UP", 1, 1, 1),
    (200, 220, 500, 8000, "10", "UP", 1, 1, 2),
    (100, 105, 300, 8000, "5", "UP", 2, 2, 2),
    (512, 511, 200, 7000, "-0.195313", "DOWN", 2, 3, 3),
    (100, 90, 100, 6000, "-10", "DOWN", 1, 4, 4),
    (100, 100, 100, 5000, "0", "FLAT", None, 4, 5),
    (0, 50, 0, 0, None, "UP", None, 7, 8),
    (0, 0, 0, 0, None, "FLAT", None, 7, 8),
    (300_000_000, 300_000_001, 50, 4000, "0", "UP", 3, 5, 6),
    (400_000_000, 400_000_001, 40, 3000, "0", "UP", 3, 6, 7),
]


@pytest.fixture
def staging(spark):
    input_columns = ("open_price", "close_price", "trading_volume", "trading_value")
    rows = [
        make_quote(number, feed_id=number % 2, **dict(zip(input_columns, row)))
        for number, row in enumerate(RANKED_ROWS)
    ]
    return make_df(spark, STAGING, [*rows, make_quote(1, day(1))])


@pytest.fixture
def damaged(spark, staging):
    """Return a Mart with one error injected into each of nine rows, and one row missing."""
    rows = [
        row.asDict()
        for row in build_mart_rows(staging).orderBy("base_date", "isin_code").collect()
    ]
    rows[0]["intraday_price_change"] += 1
    rows[1]["trading_volume_rank"] = 2
    rows[2]["intraday_change_rate"] = Decimal("5.000002")
    rows[3]["movement_rank"] = None
    rows[4]["trading_value_rank"] = 0
    rows[5]["movement_rank"] = 1
    rows[6]["movement_direction"] = "DOWN"
    rows[7]["isin_code"] += "X"
    return make_df(spark, MART, [*rows[:-1], rows[8]])


def test_rankings_handle_ties_rounding_and_zero_open_prices(staging, any_group_size):
    rank_columns = ["movement_rank", "trading_volume_rank", "trading_value_rank"]
    columns = ["intraday_change_rate", "movement_direction", *rank_columns]
    actual = [
        row[2:]
        for row in values(with_rankings(staging), "base_date", "isin_code", *columns)
    ]
    assert actual == [
        *((row[4] and Decimal(row[4]), *row[5:]) for row in RANKED_ROWS),
        (Decimal("0.1"), "UP", 1, 1, 1),
    ]


def test_valid_mart_passes_audit_and_constraint_checks(staging, any_group_size):
    mart = build_mart_rows(staging)
    assert (
        values(audit_mart(mart, staging))
        == values(check_mart_table(mart, staging))
        == []
    )


def test_audit_detects_each_injected_error(staging, damaged, any_group_size):
    assert values(audit_mart(damaged, staging), "base_date", "isin_code", "rule") == [
        (DAY, isin(0), "price_change"),
        (DAY, isin(1), "volume_rank"),
        (DAY, isin(2), "rate"),
        (DAY, isin(3), "movement_rank"),
        (DAY, isin(4), "value_rank"),
        (DAY, isin(5), "movement_rank"),
        (DAY, isin(6), "direction"),
        (DAY, isin(7), "not_in_mart"),
        (DAY, isin(7) + "X", "not_in_staging"),
        (DAY, isin(8), "duplicate_key"),
        (day(1), isin(1), "not_in_mart"),
    ]


def test_constraint_checks_count_violating_rows(staging, damaged):
    invalid_mart = damaged.replace("Instrument 9", None, ["item_name"]).replace(
        3000, -1, ["trading_value"]
    )
    assert dict(
        values(check_mart_table(invalid_mart, staging), "rule", "row_count")
    ) == {
        "code_format": 1,
        "direction": 1,
        "foreign_key": 1,
        "non_negative": 1,
        "not_null": 1,
        "price_change": 1,
        "primary_key": 2,
        "rank_positive": 1,
        "rank_presence": 2,
    }


def test_audit_raises_on_missing_columns(staging):
    with pytest.raises(DataQualityError, match="lacks the columns movement_rank"):
        audit_mart(build_mart_rows(staging).drop("movement_rank"), staging)


@pytest.mark.parametrize("job", [build_mart, upsert_rankings])
def test_mart_jobs_raise_on_empty_staging(lake, staging, job):
    with pytest.raises(DataQualityError, match="no Staging rows"):
        job(lake.mart, staging.limit(0))


def test_upsert_preserves_rank_and_timestamp_of_unmatched_rows(spark, lake):
    build_mart(
        lake.mart,
        make_df(spark, STAGING, [make_quote(1), make_quote(2), make_quote(1, day(1))]),
    )
    updates = make_df(spark, STAGING, [make_quote(1, trading_volume=99), make_quote(3)])
    actions = upsert_rankings(lake.mart, updates)
    assert values(actions, "isin_code", "action") == [
        (isin(1), "updated"),
        (isin(3), "inserted"),
    ]
    columns = [
        "base_date",
        "isin_code",
        "trading_volume_rank",
        "year(calculated_at) > 2024",
    ]
    expected = [
        (DAY, isin(1), 1, True),
        (DAY, isin(2), 1, False),
        (DAY, isin(3), 2, True),
        (day(1), isin(1), 1, False),
    ]
    assert values(lake.mart.read(), *columns) == expected
    upsert_rankings(lake.mart, updates)
    assert values(lake.mart.read(), *columns) == expected


def test_repair_rebuilds_or_clears_only_inconsistent_partitions(spark, lake, tmp_path):
    build_mart(
        lake.mart,
        make_df(spark, STAGING, [make_quote(1, day(offset)) for offset in range(3)]),
    )
    original_files = list_data_files(tmp_path / "lake" / "mart" / f"base_date={DAY}")
    staging = make_df(
        spark,
        STAGING,
        [
            make_quote(1),
            make_quote(2, day(1)),
            make_quote(3, day(1)),
            make_quote(1, day(3)),
        ],
    )

    assert values(repair_mart(lake.mart, staging)) == [
        (day(1), 2, 1, 0, 1, 2),
        (day(2), 0, 1, 0, 1, 0),
        (day(3), 1, 0, 0, 0, 1),
    ]
    assert values(lake.mart.read()) == values(build_mart_rows(staging), *MART)
    assert (
        list_data_files(tmp_path / "lake" / "mart" / f"base_date={DAY}")
        == original_files
        != []
    )
    assert repair_mart(lake.mart, staging).isEmpty()


def test_read_date_returns_rows_in_code_point_order(spark, lake, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [("B", 1), ("B", 2), ("a", 1), ("\uffee", 1), ("\U0001f600", 1)]
    rows = [
        make_quote(1, isin_code=code, feed_id=feed_id)
        for code, feed_id in reversed(keys)
    ]
    build_mart(lake.mart, make_df(spark, STAGING, [*rows, make_quote(1, day(1))]))
    actual = [
        (row.row_no, (row.isin_code, row.feed_id))
        for row in read_date(lake.mart, DAY).collect()
    ]
    assert actual == list(enumerate(keys, 1))
    assert read_date(lake.mart, day(9)).isEmpty()


def test_build_mart_raises_on_read_back_count_mismatch(lake, staging, monkeypatch):
    original_read = Table.read
    monkeypatch.setattr(
        Table, "read", lambda table, dates: original_read(table, dates).limit(2)
    )
    with pytest.raises(DataQualityError, match="but 2 were read back"):
        build_mart(lake.mart, staging)


def test_upsert_recovers_existing_rows_after_interrupted_swap(
    spark, lake, staging, killed_during_swap
):
    keys = values(build_mart(lake.mart, staging), "base_date", "isin_code")
    updates = make_df(spark, STAGING, [make_quote(77)])
    with killed_during_swap("mart"):
        upsert_rankings(lake.mart, updates)
    assert lake.mart.read([DAY]).isEmpty()
    upsert_rankings(lake.mart, updates)
    assert values(lake.mart.read(), "base_date", "isin_code") == sorted(
        [*keys, (DAY, isin(77))]
    )


def test_dashboard_views_are_visible_across_sessions_and_reflect_mart_changes(
    spark, lake, staging
):
    reader = spark.newSession()
    register_mart_views(lake, "shown")
    assert (
        reader.table("shown.rankings").dtypes == list(MART.items())
        and reader.table("shown.value").isEmpty()
    )
    build_mart(lake.mart, staging)
    assert values(reader.table("shown.losers"), "board_rank", "isin_code") == [
        (1, isin(4)),
        (2, isin(3)),
    ]
    assert values(
        reader.table("shown.daily_overview").filter("is_total"),
        "up_count",
        "down_count",
    ) == [(1, 0), (6, 2)]

    refresh_dashboard(lake, "shown")
    for name in ("daily_overview", "recent_trend"):
        assert values(reader.table(f"shown.{name}")) == values(
            reader.table(f"shown.stored_{name}")
        )
    lake.mart.replace(lake.mart.read().limit(0), [day(1)])
    assert reader.table("shown.rankings").count() == len(RANKED_ROWS)
    refresh_dashboard(lake)
    assert values(
        reader.table("shown.stored_recent_trend"), "base_date", "recency"
    ) == [(DAY, 1)]
