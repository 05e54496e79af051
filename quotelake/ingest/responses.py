"""Validate API responses at the call, page and run level."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from quotelake.functions import first_matching_label, named_columns
from quotelake.functions.text import preview
from quotelake.ingest.pages import SUCCESS_CODE, decode_pages
from quotelake.schemas import PAGE_KEY, REQUESTED_DAY_KEY, RUN_KEY
from quotelake.storage.scratch import materialize

OUTCOMES = ["ok", "timeout", "http_error", "non_json", "malformed", "api_error"]

MAX_RETRIES = 2

# Matches a page 1 response that represents a complete, valid run with no items.
IS_EMPTY_DAY = "outcome = 'ok' AND fault IS NULL AND total_count = 0 AND item_count = 0"

# Runs are joined to their pages in blocks of this size, spreading large runs across tasks to avoid skew.
PAGES_PER_BLOCK = 16_384


class ParsedResponses(NamedTuple):
    """Responses paired with their ``get_page_responses`` result, so downstream steps need not recompute it."""

    responses: DataFrame
    answers: DataFrame

    @classmethod
    def of(cls, responses: DataFrame) -> ParsedResponses:
        return cls(responses, get_page_responses(responses))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the decoded ``page``, an ``outcome`` and, for failures, a short ``detail``.

    Classification uses only ``http_status`` and ``body``. The detail never includes request data.
    """
    outcome = first_matching_label(
        [
            ("timeout", "http_status IS NULL"),
            ("http_error", "http_status BETWEEN 400 AND 599"),
            ("non_json", "NOT page.is_json"),
            ("malformed", "NOT page.has_result_code"),
            ("api_error", "NOT page.is_success"),
            ("malformed", "page.result_message IS NULL OR page.total_count IS NULL"),
        ],
        "ok",
    )
    detail = f"""CASE outcome
        WHEN 'http_error' THEN CAST(http_status AS string)
        WHEN 'api_error' THEN page.result_message
        WHEN 'non_json' THEN {preview("body")}
    END"""
    return (
        decode_pages(responses, "body")
        .select("*", *named_columns(outcome=outcome))
        .select("*", *named_columns(detail=detail))
    )


def summarize_calls(responses: DataFrame, *keep: str) -> DataFrame:
    """Project each response to its page key, the ``keep`` columns and a compact ``call`` struct.

    The struct sorts by ``fetched_at``, then ``fetch_id``.
    """
    fault = first_matching_label(
        [
            ("bad_total_count", "page.total_count < 0"),
            ("bad_item_shape", "page.badly_shaped"),
            ("page_no_mismatch", "page.has_page_no AND NOT page.page_no <=> page_no"),
        ]
    )
    call_struct = f"""struct(
        fetched_at, fetch_id, requested_num_of_rows, http_status, outcome, detail,
        page.result_message, page.total_count, page.item_count, {fault} AS fault
    )"""
    return classify_responses(responses).selectExpr(
        *PAGE_KEY, *keep, f"{call_struct} AS call"
    )


def get_earliest_calls(calls: DataFrame) -> DataFrame:
    """Materialize the earliest call for each page, along with the page's latest fetch time."""
    earliest_calls = calls.groupBy(*PAGE_KEY).agg(
        *named_columns(answer="min(call)", last_fetched_at="max(call.fetched_at)")
    )
    return materialize(
        earliest_calls.selectExpr(*PAGE_KEY, "answer.*", "last_fetched_at"), "answers"
    )


def get_page_responses(responses: DataFrame) -> DataFrame:
    """Materialize one narrow row per requested page. Bodies are parsed once and never shuffled."""
    return get_earliest_calls(summarize_calls(responses))


def build_run_plans(page_responses: DataFrame) -> DataFrame:
    """Return ``page_count``, ``page_size`` and ``run_total`` for each run whose page 1 succeeded."""
    page_count = "greatest(1, (CAST(total_count AS bigint) + requested_num_of_rows - 1) DIV requested_num_of_rows)"
    return page_responses.filter("page_no = 1 AND outcome = 'ok'").select(
        *RUN_KEY,
        *named_columns(
            page_count=page_count,
            page_size="requested_num_of_rows",
            run_total="total_count",
        ),
    )


def plan_pages(page_responses: DataFrame) -> DataFrame:
    """Return one row per expected page of each run, based on its page 1 response.

    An empty day still has one page. A run whose page 1 failed has no plan.
    """
    first_page = f"block * {PAGES_PER_BLOCK} + 1"
    last_page = f"least((block + 1) * {PAGES_PER_BLOCK}, page_count)"
    return (
        _explode_page_blocks(build_run_plans(page_responses))
        # Use an explicit partition count, because Spark underestimates block size before the explode.
        .repartition(
            page_responses.sparkSession.sparkContext.defaultParallelism,
            *RUN_KEY,
            "block",
        )
        .selectExpr("*", f"explode(sequence({first_page}, {last_page})) AS number")
        .select(
            *RUN_KEY,
            *named_columns(
                page_no="CAST(number AS int)",
                page_count="CAST(page_count AS int)",
                expected_item_count="CAST(greatest(0, least(page_size, run_total - (number - 1) * page_size)) AS int)",
                requested_num_of_rows="page_size",
            ),
        )
    )


def get_plan_progress(responses: DataFrame) -> DataFrame:
    """Return each planned page and whether it has been requested. Only first pages are parsed."""
    requested_pages = (
        responses.select(*PAGE_KEY).distinct().selectExpr("*", "true AS called")
    )
    planned_pages = plan_pages(
        get_page_responses(responses.filter("page_no = 1"))
    ).join(requested_pages, PAGE_KEY, "left")
    return planned_pages.selectExpr(
        *PAGE_KEY, "page_count", "expected_item_count", "called IS NOT NULL AS answered"
    )


def validate_collection_runs(page_responses: DataFrame) -> DataFrame:
    """Return one row per run with ``run_at``, ``status`` and, if stored, its page and item counts.

    A run is stored only if every planned page was fetched successfully, is valid and is consistent
    with the others. Pages beyond the plan are ignored.
    """
    is_planned = "page_no <= page_count"
    status = first_matching_label(
        [
            ("fetch_failed", "NOT answered_pages <=> planned_pages"),
            ("quality_failed", "faulty_pages > 0"),
            (
                "pagination_failed",
                "disagreeing_pages > 0 OR delivered_items != promised_items",
            ),
        ],
        "stored",
    )
    return (
        _with_page_block(page_responses)
        .join(
            _explode_page_blocks(build_run_plans(page_responses)),
            [*RUN_KEY, "block"],
            "left",
        )
        .groupBy(*RUN_KEY)
        .agg(
            *named_columns(
                run_at="max(last_fetched_at)",
                planned_pages="max(page_count)",
                promised_items="CAST(max(run_total) AS bigint)",
                answered_pages=f"count_if({is_planned} AND outcome = 'ok')",
                faulty_pages=f"count_if({is_planned} AND fault IS NOT NULL)",
                disagreeing_pages=f"count_if({is_planned} AND total_count != run_total)",
                delivered_items=f"sum(IF({is_planned}, item_count, 0))",
            )
        )
        .select("*", *named_columns(status=status))
        .select(
            *RUN_KEY,
            "run_at",
            "status",
            *named_columns(
                raw_page_count="IF(status = 'stored', planned_pages, NULL)",
                raw_item_count="IF(status = 'stored', promised_items, NULL)",
            ),
        )
    )


def get_storable_pages(
    page_responses: DataFrame, collection_runs: DataFrame
) -> DataFrame:
    """Return Raw metadata for the planned pages of stored runs. ``fetch_id`` is the join key to the payload."""
    blocks = _explode_page_blocks(
        collection_runs.filter("status = 'stored'").selectExpr(
            *RUN_KEY, "raw_page_count AS page_count"
        )
    )
    return (
        _with_page_block(page_responses)
        .join(blocks, [*RUN_KEY, "block"])
        .filter("page_no <= page_count")
        .selectExpr(
            *PAGE_KEY,
            "fetch_id",
            "requested_num_of_rows",
            "total_count AS response_total_count",
            "item_count AS returned_item_count",
            "http_status",
            f"'{SUCCESS_CODE}' AS result_code",
            "result_message",
            "fetched_at AS collected_at",
        )
    )


def compute_retry_outcomes(
    collection_runs: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Compute each feed-day's outcome, counting only its earliest run and the next ``max_retries`` as attempts."""
    runs = materialize(
        collection_runs.select(*RUN_KEY, "run_at", "status"), "collections"
    )
    attempt_number = "row_number() OVER (PARTITION BY feed_id, requested_base_date ORDER BY run_at, run_id)"
    attempt_struct = "struct(attempt, run_id, status)"
    final_attempts = (
        runs.select("*", *named_columns(attempt=attempt_number))
        # Spark applies this limit in every task before the shuffle.
        .filter(f"attempt <= {max_retries + 1}")
        .groupBy(*REQUESTED_DAY_KEY)
        .agg(
            *named_columns(
                last=f"coalesce(min(IF(status = 'stored', {attempt_struct}, NULL)), max({attempt_struct}))"
            )
        )
    )
    outcome = first_matching_label(
        [
            ("succeeded", "last.status = 'stored'"),
            ("exhausted", f"last.attempt > {max_retries}"),
        ],
        "retry_due",
    )
    return final_attempts.join(
        runs.groupBy(*REQUESTED_DAY_KEY).agg(*named_columns(run_count="count(*)")),
        REQUESTED_DAY_KEY,
    ).select(
        *REQUESTED_DAY_KEY,
        *named_columns(
            outcome=outcome,
            attempts_used="last.attempt",
            last_run_id="last.run_id",
            last_status="last.status",
            later_run_count="run_count - last.attempt",
        ),
    )


def _explode_page_blocks(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "*", f"explode(sequence(0, (page_count - 1) DIV {PAGES_PER_BLOCK})) AS block"
    )


def _with_page_block(pages: DataFrame) -> DataFrame:
    return pages.selectExpr("*", f"(page_no - 1) DIV {PAGES_PER_BLOCK} AS block")
