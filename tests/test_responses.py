"""Tests for API response classification and validation. The failed responses are synthetic."""

import json

from quotelake.ingest import responses
from quotelake.ingest.responses import (
    validate_collection_runs,
    get_page_responses,
    get_plan_progress,
    compute_retry_outcomes,
    classify_responses,
)
from quotelake.schemas import RESPONSE
from tests.support import (
    make_run_responses,
    day,
    make_df,
    make_item,
    make_page,
    make_response,
    values,
)

THREE_ITEMS = [make_item(1), make_item(2), make_item(3)]


def validate_responses(spark, rows):
    return validate_collection_runs(get_page_responses(make_df(spark, RESPONSE, rows)))


def test_classification_returns_first_matching_outcome(spark):
    body_without_message = json.dumps(
        {"response": {"header": {"resultCode": "00"}, "body": {"totalCount": 0}}}
    )
    cases = [
        (None, make_page([]), "timeout", None),
        (503, "<html/>", "http_error", "503"),
        (200, "\n<fault>\n\t41</fault>", "non_json", "<fault> 41</fault>"),
        (200, None, "non_json", ""),
        (200, "x" * 300, "non_json", "x" * 200 + "..."),
        (200, "[]", "malformed", None),
        (200, make_page([], total="many", code="99"), "api_error", "REFUSED"),
        (200, make_page([], total="many"), "malformed", None),
        (200, body_without_message, "malformed", None),
        (302, make_page("not ready", total=-1), "ok", None),
    ]
    rows = [
        make_response("run", page_no, body, http_status=status)
        for page_no, (status, body, *_) in enumerate(cases)
    ]
    actual = values(
        classify_responses(make_df(spark, RESPONSE, rows)),
        "page_no",
        "outcome",
        "detail",
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


def test_page_plan_uses_earliest_first_page_response(spark):
    rows = [
        make_response("full", 1, make_page([], total=201), requested_num_of_rows=100),
        make_response("full", 1, make_page([], total=999), at=1),
        make_response("full", 3, None, http_status=None),
        make_response("full", 4, make_page([])),
        make_response("empty", 1, make_page([], total=0)),
        make_response(
            "huge pages",
            1,
            make_page([], total=2**31 - 1),
            requested_num_of_rows=2**31 - 2,
        ),
        make_response("failed", 1, None, http_status=500),
        make_response("failed", 1, make_page([]), at=1),
    ]
    progress_df = get_plan_progress(make_df(spark, RESPONSE, rows * 2))
    assert values(
        progress_df, "run_id", "page_no", "expected_item_count", "answered"
    ) == [
        ("empty", 1, 0, True),
        ("full", 1, 100, True),
        ("full", 2, 100, False),
        ("full", 3, 1, True),
        ("huge pages", 1, 2**31 - 2, True),
        ("huge pages", 2, 1, False),
    ]


def test_run_is_stored_only_if_all_planned_pages_are_valid(spark):
    def make_run_with_second_page(run_id, body, **overrides):
        return [
            make_run_responses(run_id, THREE_ITEMS)[0],
            make_response(run_id, 2, body, **overrides),
        ]

    rows = make_run_responses("sound", THREE_ITEMS) * 2 + make_run_responses(
        "empty", []
    )
    rows += [
        make_response("sound", 2, None, at=1, http_status=None),
        make_response("sound", 3, "junk"),
    ]
    rows += (
        make_run_responses("no first page", THREE_ITEMS)[1:]
        + make_run_responses("no last page", THREE_ITEMS)[:1]
    )
    rows += make_run_with_second_page("timed out", None, http_status=None)
    rows += make_run_with_second_page("other page", make_page([make_item(3)], 1, 3))
    rows += make_run_with_second_page("bad items", make_page("not ready", 2, 4))
    rows += make_run_with_second_page("total shifts", make_page([make_item(3)], 2, 4))
    rows += make_run_with_second_page("items short", make_page([], 2, 3))
    assert values(
        validate_responses(spark, rows),
        "run_id",
        "status",
        "raw_page_count",
        "raw_item_count",
    ) == [
        ("bad items", "quality_failed", None, None),
        ("empty", "stored", 1, 0),
        ("items short", "pagination_failed", None, None),
        ("no first page", "fetch_failed", None, None),
        ("no last page", "fetch_failed", None, None),
        ("other page", "quality_failed", None, None),
        ("sound", "stored", 2, 3),
        ("timed out", "fetch_failed", None, None),
        ("total shifts", "pagination_failed", None, None),
    ]


def test_run_can_span_multiple_page_blocks(spark, monkeypatch):
    monkeypatch.setattr(responses, "PAGES_PER_BLOCK", 3)
    items = [make_item(number) for number in range(19)]
    incomplete_run = [
        row
        for row in make_run_responses("holed", items)
        if row["page_no"] not in (4, 5, 6)
    ]
    responses_df = make_df(
        spark,
        RESPONSE,
        make_run_responses("whole", items)
        + incomplete_run
        + [make_response("whole", 11, "junk")],
    )
    page_responses_df = get_page_responses(responses_df)
    runs_df = validate_collection_runs(page_responses_df)
    assert values(runs_df, "run_id", "status") == [
        ("holed", "fetch_failed"),
        ("whole", "stored"),
    ]
    assert values(
        responses.get_storable_pages(page_responses_df, runs_df), "page_no"
    ) == list(range(1, 11))
    assert values(
        get_plan_progress(responses_df).filter("NOT answered"), "page_no"
    ) == [4, 5, 6]


def test_each_date_is_limited_to_three_attempts(spark):
    def make_attempts(base_date, *success_flags):
        return [
            make_response(
                f"run {attempt}",
                1,
                make_page([]) if ok else None,
                on=base_date,
                at=attempt,
            )
            for attempt, ok in enumerate(success_flags)
        ]

    rows = make_attempts(day(0), False, True, True, False) + make_attempts(
        day(1), False, False, False, True
    )
    outcomes_df = compute_retry_outcomes(
        validate_responses(spark, rows + make_attempts(day(2), False, False))
    )
    assert values(
        outcomes_df,
        "requested_base_date",
        "outcome",
        "attempts_used",
        "last_run_id",
        "later_run_count",
    ) == [
        (day(0), "succeeded", 2, "run 1", 2),
        (day(1), "exhausted", 3, "run 2", 1),
        (day(2), "retry_due", 2, "run 1", 0),
    ]
