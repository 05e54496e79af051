from quotelake.quality.snapshots import (
    audit_load,
    find_key_mismatches,
    find_inconsistent_dates,
    filter_unverified,
    verify_snapshots,
)
from quotelake.schemas import MART_ENTRY, STAGING
from tests.support import day, make_df, isin, minute, make_quote, values

EXPECTED_COUNTS_SCHEMA = "feed_id bigint, base_date date, run_id string, expected_row_count bigint, expected_page_count bigint"


def snapshots(spark, schema, *instruments_by_day):
    return make_df(
        spark,
        schema,
        [
            make_quote(number, day(offset))
            for offset, numbers in enumerate(instruments_by_day)
            for number in numbers
        ],
    )


def test_verification_compares_counts_then_keys(spark):
    staging_df = snapshots(spark, STAGING, [1, 2], [1], [1, 2], [1, 2], [], [1])
    mart_df = snapshots(spark, MART_ENTRY, [1, 2], [1, 2], [1], [1, 3], [], [])
    expected_counts_df = make_df(
        spark,
        EXPECTED_COUNTS_SCHEMA,
        [
            (1, day(offset), "run", row_count, 1)
            for offset, row_count in enumerate([2, 2, 2, 2, 2, 0])
        ],
    )
    verification_df = verify_snapshots(expected_counts_df, staging_df, mart_df)
    assert [row[4:] for row in values(verification_df)] == [
        (2, 2, 0, "verified"),
        (1, 2, 1, "staging_count_mismatch"),
        (2, 1, 1, "mart_count_mismatch"),
        (2, 2, 2, "key_mismatch"),
        (0, 0, 0, "staging_count_mismatch"),
        (0, 0, None, "skipped_empty_source"),
    ]
    assert filter_unverified(verification_df).count() == 4


def test_load_audit_compares_rows_then_instruments_then_pages(spark):
    staging_df = snapshots(spark, STAGING, [1, 2], [], [1, 1], [1, 2])
    expected_counts_df = make_df(
        spark,
        EXPECTED_COUNTS_SCHEMA,
        [
            (1, day(offset), "run", 2, page_count)
            for offset, page_count in enumerate([1, 1, 2, 2])
        ],
    )
    verdicts = [
        verdict
        for _, verdict in values(
            audit_load(expected_counts_df, staging_df), "base_date", "verdict"
        )
    ]
    assert verdicts == [
        "ok",
        "row_count_mismatch",
        "duplicate_isin",
        "page_count_mismatch",
    ]


def test_key_mismatches_distinguish_missing_row_from_missing_snapshot(spark):
    mismatches_df = find_key_mismatches(
        snapshots(spark, STAGING, [1, 2], [1], []),
        snapshots(spark, MART_ENTRY, [1, 3], [], [1]),
    )
    assert values(mismatches_df.drop("feed_id")) == [
        (day(0), isin(2), "staging_only", False),
        (day(0), isin(3), "mart_only", False),
        (day(1), isin(1), "staging_only", True),
        (day(2), isin(1), "mart_only", True),
    ]


def test_outdated_timestamp_or_value_mismatch_marks_row_stale(spark):
    mart_rows = [
        make_quote(1, day(0)),
        make_quote(1, day(1), calculated_at=minute(-1)),
        make_quote(1, day(2), item_name="Instrument 1 "),
    ]
    inconsistent_df = find_inconsistent_dates(
        snapshots(spark, STAGING, [1], [1], [1, 2]),
        make_df(spark, MART_ENTRY, mart_rows),
    )
    assert values(inconsistent_df) == [(day(1), 0, 0, 1, 1), (day(2), 1, 0, 1, 1)]
