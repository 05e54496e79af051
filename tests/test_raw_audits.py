"""Tests that inject one violation per raw-layer audit rule. The malformed pages are synthetic."""

import pytest

from quotelake.errors import DataQualityError, PaginationError
from quotelake.quality.raw import (
    audit_pages,
    audit_runs,
    check_raw_table,
    find_page_gaps_and_duplicates,
    require_complete_runs,
)
from quotelake.schemas import RAW, RUN_KEY
from tests.support import make_df, make_item, make_page, make_raw_run, values

FIVE_ITEMS = [make_item(i) for i in range(5)]


def make_raw_page(run_id, **overrides):
    return make_raw_run(run_id, [make_item(1)])[0] | overrides


def test_each_page_rule_reports_its_violation(spark):
    minimal_payload = '{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [{}]}}}}'
    rows = [
        make_raw_page("sound"),
        make_raw_page("sound without counts", payload=minimal_payload),
        make_raw_page("unanswered", result_code="99", payload=None),
        make_raw_page("bad_page_no", page_no=None, payload=minimal_payload),
        make_raw_page(
            "bad_total_count", response_total_count=-1, payload=minimal_payload
        ),
        make_raw_page(
            "bad_envelope",
            payload=make_page([make_item(1)])[:-3],
            returned_item_count=5,
        ),
        make_raw_page("bad_result_code", payload=make_page([make_item(1)], code="99")),
        make_raw_page("bad_item_shape", payload=make_page("not ready", total=1)),
        make_raw_page("item_count_mismatch", returned_item_count=2),
        make_raw_page(
            "page_no_mismatch", payload=make_page([make_item(1)], page_no=None)
        ),
        make_raw_page(
            "total_count_mismatch", payload=make_page([make_item(1)], total="2")
        ),
    ]
    violations_df = audit_pages(make_df(spark, RAW, rows))
    assert values(violations_df, "run_id", "rule") == sorted(
        (row["run_id"],) * 2 for row in rows[3:]
    )


def test_page_can_violate_multiple_rules(spark):
    violations_df = audit_pages(
        make_df(spark, RAW, [make_raw_page("run", returned_item_count=None)])
    )
    assert values(violations_df, "rule") == ["bad_item_count", "item_count_mismatch"]


def test_missing_column_fails_before_reading_rows(spark):
    unreadable_df = make_df(spark, RAW, [make_raw_page("run")]).filter(
        "raise_error('read') IS NULL"
    )
    with pytest.raises(DataQualityError, match="lacks the columns page_no"):
        audit_pages(unreadable_df.drop("page_no"))


def test_audit_runs_reports_first_failed_check(spark):
    pages = make_raw_run("repeat hides a gap", FIVE_ITEMS)
    rows = [
        *make_raw_run("sound", FIVE_ITEMS),
        make_raw_page("sound", result_code=None),
        *make_raw_run("empty", []),
        make_raw_page("refused", result_code="99"),
        make_raw_page("broken", payload=None, page_no=2),
        *make_raw_run("total shifts", FIVE_ITEMS)[:1],
        *make_raw_run("total shifts", FIVE_ITEMS[:4])[1:],
        *make_raw_run("gap", FIVE_ITEMS)[::2],
        pages[0],
        pages[0] | {"response_id": -1},
        pages[2],
        *make_raw_run("last page lost", FIVE_ITEMS)[:2],
    ]
    runs_df = audit_runs(make_df(spark, RAW, rows))
    assert values(
        runs_df, "run_id", "page_count", "item_count", "verdict", "error_class"
    ) == [
        ("broken", 1, 1, "bad_page", "quality"),
        ("empty", 1, 0, "ok", None),
        ("gap", 2, 3, "page_sequence", "pagination"),
        ("last page lost", 2, 4, "item_sum", "pagination"),
        ("refused", 0, None, "no_pages", "quality"),
        ("repeat hides a gap", 3, 5, "page_sequence", "pagination"),
        ("sound", 3, 5, "ok", None),
        ("total shifts", 2, 4, "total_varies", "pagination"),
    ]


def test_require_complete_runs_raises_matching_error_class(spark):
    valid_run = make_raw_run("sound", FIVE_ITEMS)
    run_with_gap = make_raw_run("gap", FIVE_ITEMS)[::2]
    require_complete_runs(make_df(spark, RAW, valid_run))
    with pytest.raises(PaginationError, match="page_sequence"):
        require_complete_runs(make_df(spark, RAW, valid_run + run_with_gap))
    with pytest.raises(DataQualityError, match="bad_page") as exc_info:
        require_complete_runs(
            make_df(spark, RAW, [*run_with_gap, make_raw_page("broken", payload="")])
        )
    assert not isinstance(exc_info.value, PaginationError)
    assert values(exc_info.value.findings, "run_id") == ["broken", "gap"]
    with pytest.raises(DataQualityError, match="no_pages"):
        require_complete_runs(
            make_df(spark, RAW, valid_run),
            make_df(spark, RAW, run_with_gap).select(*RUN_KEY),
        )


def test_finds_gaps_and_duplicates_across_full_page_number_range(spark):
    page_numbers = [None, 0, 3, 4, 4, 4, 7, 16_383, 16_384, 2**31 - 1]
    rows = [
        make_raw_page("run", page_no=page_no) for page_no in page_numbers
    ] + make_raw_run("sound", FIVE_ITEMS)
    assert values(
        find_page_gaps_and_duplicates(make_df(spark, RAW, rows)),
        "first_page_no",
        "last_page_no",
        "problem",
        "copies",
    ) == [
        (1, 2, "missing", 0),
        (4, 4, "repeated", 3),
        (5, 6, "missing", 0),
        (8, 16_382, "missing", 0),
        (16_385, 2**31 - 2, "missing", 0),
    ]


def test_check_raw_table_reports_constraint_violations(spark):
    rows = [
        make_raw_page("blank passes", result_message=""),
        make_raw_page("null", page_no=None),
        make_raw_page("null", page_no=None),
        make_raw_page(
            "range", http_status=600, requested_num_of_rows=0, result_code="99"
        ),
        make_raw_page("text", payload=""),
        make_raw_page("twice"),
        make_raw_page("twice"),
    ]
    raw_df = make_df(spark, RAW, rows)
    assert values(
        check_raw_table(raw_df).join(raw_df, "response_id"),
        "run_id",
        "rule",
        "column_name",
    ) == [
        *[("null", "not_null", "page_no")] * 2,
        ("range", "out_of_range", "http_status"),
        ("range", "out_of_range", "requested_num_of_rows"),
        ("text", "not_json", "payload"),
        *[("twice", "duplicate_page", "page_no")] * 2,
    ]


def test_check_raw_table_rejects_wrong_types_and_duplicate_ids(spark):
    raw_df = make_df(spark, RAW, [make_raw_page("run")])
    with pytest.raises(DataQualityError, match="page_no is string, not int"):
        check_raw_table(raw_df.withColumn("page_no", raw_df.page_no.cast("string")))
    with pytest.raises(DataQualityError, match="repeats response ids"):
        check_raw_table(raw_df.union(raw_df))
