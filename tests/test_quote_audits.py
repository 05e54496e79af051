"""Tests that inject one violation per quote rule into page items and typed batches."""

import pytest

from quotelake.errors import DataQualityError, PaginationError
from quotelake.quality.batches import check_batches, profile_keys, find_duplicate_quotes
from quotelake.quality.inspection import inspect_runs
from quotelake.schemas import QUOTE_BATCH, RAW
from tests.support import (
    DAY,
    day,
    make_df,
    isin,
    make_item,
    make_quote,
    make_raw_run,
    values,
)


def build_and_inspect_runs(spark, **runs):
    return inspect_runs(
        make_df(
            spark,
            RAW,
            [
                row
                for run_id, items in runs.items()
                for row in make_raw_run(run_id, items)
            ],
        )
    )


def test_each_item_rule_reports_its_violation(spark):
    inspection = build_and_inspect_runs(
        spark,
        halted=[make_item(1, mkp="0", hipr="0", lopr="0", vs="", fltRt=None)],
        junk=[make_item(1, clpr="n/a", vs="-")],
        blank=[
            make_item(1, itmsNm="\u3000", isinCd=" "),
            make_item(2, isinCd=" ", trPrc=""),
        ],
        negative=[make_item(1, trqu="-1")],
        range=[make_item(1, hipr="100", lopr="101")],
        date=[make_item(1), make_item(1, on=day(1))],
        codes=[make_item(1, srtnCd="00001K\n", isinCd=isin(1).lower())],
        twice=[make_item(1), make_item(2), make_item(1)],
    )
    assert values(
        inspection.quote_findings(), "run_id", "rule", "column_name", "error_class"
    ) == [
        *[("blank", "missing", "isin_code", "quality")] * 2,
        ("blank", "missing", "item_name", "quality"),
        ("blank", "missing", "trading_value", "quality"),
        ("codes", "bad_format", "isin_code", "quality"),
        ("codes", "bad_format", "short_code", "quality"),
        ("date", "wrong_date", "base_date", "quality"),
        ("junk", "unparsable", "close_price", "quality"),
        ("junk", "unparsable", "price_change", "quality"),
        ("negative", "negative", "trading_volume", "quality"),
        ("range", "high_below_low", "high_price", "quality"),
        *[("twice", "duplicate_key", "isin_code", "pagination")] * 2,
    ]
    assert values(
        inspection.runs().filter("status != 'quotes_failed'"), "run_id", "status"
    ) == [("halted", "published")]


def test_first_error_is_selected_by_stage_then_position_then_rule(spark):
    inspection = build_and_inspect_runs(
        spark,
        sound=[make_item(1)],
        empty=[],
        by_stage=[
            make_item(1, srtnCd="1"),
            make_item(2, trqu="-1"),
            make_item(3, vs="?"),
        ],
        by_place=[make_item(1), make_item(2, hipr="1"), make_item(3, itmsNm="")],
        by_rule=[make_item(1), make_item(1, trqu="-1")],
        first_copy=[make_item(1), make_item(2, trqu="-1"), make_item(1)],
    )
    columns = [
        "run_id",
        "item_count",
        "bad_item_count",
        "verdict",
        "page_no",
        "item_pos",
        "retryable",
    ]
    assert values(inspection.first_quote_errors(), *columns) == [
        ("by_place", 3, 2, "high_below_low", 1, 2, False),
        ("by_rule", 2, 2, "duplicate_key", 1, 2, True),
        ("by_stage", 3, 3, "unparsable", 2, 1, False),
        ("empty", 0, 0, "empty", None, None, False),
        ("first_copy", 3, 3, "negative", 1, 2, False),
        ("sound", 1, 0, "ok", None, None, False),
    ]


def test_validation_distinguishes_duplicate_keys_from_invalid_quotes(spark):
    build_and_inspect_runs(spark, sound=[make_item(1)], empty=[]).require_sound_quotes()
    with pytest.raises(PaginationError):
        build_and_inspect_runs(
            spark, twice=[make_item(1), make_item(1)]
        ).require_sound_quotes()
    with pytest.raises(DataQualityError, match="negative") as exc_info:
        build_and_inspect_runs(
            spark, twice=[make_item(1), make_item(1)], bad=[make_item(1, clpr="-1")]
        ).require_sound_quotes()
    assert not isinstance(exc_info.value, PaginationError)


def test_scorecard_counts_each_item_once_per_rule(spark):
    inspection = build_and_inspect_runs(
        spark,
        a=[make_item(1, trqu="-1", trPrc="-1"), make_item(2), make_item(3)],
        b=[make_item(1, clpr="-1")],
        c=[],
    )
    assert values(inspection.scorecard()) == [
        (DAY, "quote", "negative", 2, 2, 1, 4, 0.5)
    ]


def test_batch_constraints_count_violating_rows(spark):
    rows = [
        make_quote(1, run_id="sound", price_change=None, change_rate=None),
        *[make_quote(1, run_id="bad", item_name=" ", low_price=None)] * 2,
        make_quote(2, run_id="bad", source_response_id=7),
        make_quote(3, run_id="bad", source_response_id=None, base_date=day(1)),
    ]
    violations_df = check_batches(
        make_df(spark, QUOTE_BATCH, rows), make_df(spark, "response_id bigint", [(0,)])
    )
    assert values(violations_df, "run_id", "rule", "column_name", "row_count") == [
        ("bad", "duplicate_key", "isin_code", 2),
        ("bad", "missing", "item_name", 2),
        ("bad", "missing", "low_price", 2),
        ("bad", "missing", "source_response_id", 1),
        ("bad", "unknown_source", "source_response_id", 1),
        ("bad", "wrong_date", "base_date", 1),
    ]


def test_duplicate_quotes_conflict_only_if_content_differs(spark):
    rows = [
        make_quote(1, price_change=None, source_response_id=response_id)
        for response_id in (1, 2, None)
    ]
    rows += [
        make_quote(2),
        make_quote(2, price_change=None),
        make_quote(3),
        make_quote(3, run_id="other"),
    ]
    rows += [make_quote(4, isin_code=code) for code in (None, None, "", "")]
    batches_df = make_df(spark, QUOTE_BATCH, rows)
    assert values(
        find_duplicate_quotes(batches_df),
        "isin_code",
        "copies",
        "page_count",
        "conflicting",
    ) == [
        (isin(1), 3, 2, False),
        (isin(2), 2, 1, True),
    ]
    assert values(profile_keys(batches_df)) == [(DAY, 11, 5, 3)]
