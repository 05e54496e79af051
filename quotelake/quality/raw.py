"""Page-level, run-level and table constraint checks for the Raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions import first_matching_label, named_columns
from quotelake.ingest.pages import HAS_SUCCESS_CODE, decode_pages, is_json
from quotelake.ingest.responses import PAGES_PER_BLOCK
from quotelake.operators.gate import raise_on_findings
from quotelake.operators.rules import (
    Rule,
    violations_expr,
    findings,
    find_duplicate_keys,
    find_duplicate_rows,
)
from quotelake.schemas import PAGE_KEY, RAW, RUN_KEY, require_columns, require_schema

# Page metadata columns required to profile a run.
PAGE_AUDIT_COLUMNS = [
    *PAGE_KEY,
    "response_total_count",
    "returned_item_count",
    "result_code",
    "collected_at",
]

_PAYLOAD_RULES = {
    "bad_result_code": "NOT page.is_success",
    "bad_item_shape": "page.badly_shaped",
    "item_count_mismatch": "NOT page.badly_shaped AND NOT page.item_count <=> returned_item_count",
    "page_no_mismatch": "page.has_page_no AND (page.page_no = page_no) IS NOT TRUE",
    "total_count_mismatch": "page.has_total_count AND (page.total_count = response_total_count) IS NOT TRUE",
}

PAGE_RULES = [
    Rule("bad_page_no", "(page_no >= 1) IS NOT TRUE"),
    Rule("bad_total_count", "(response_total_count >= 0) IS NOT TRUE"),
    Rule("bad_item_count", "(returned_item_count >= 0) IS NOT TRUE"),
    Rule("bad_envelope", "NOT page.has_envelope"),
    *(
        Rule(name, f"page.has_envelope AND {condition}")
        for name, condition in _PAYLOAD_RULES.items()
    ),
]

TABLE_RULES = [
    *(Rule("not_null", f"{column} IS NULL", column) for column in RAW),
    Rule("out_of_range", "page_no < 1", "page_no"),
    Rule("out_of_range", "requested_num_of_rows < 1", "requested_num_of_rows"),
    Rule("out_of_range", "response_total_count < 0", "response_total_count"),
    Rule("out_of_range", "returned_item_count < 0", "returned_item_count"),
    Rule("out_of_range", "http_status NOT BETWEEN 100 AND 599", "http_status"),
    Rule("not_json", f"payload IS NOT NULL AND NOT {is_json('payload')}", "payload"),
]


def check_pages(raw: DataFrame, *, with_items: bool = False) -> DataFrame:
    """Add the decoded ``page`` and its ``page_faults``. Pages without a success code get no violations or items."""
    require_columns(raw, ["response_id", *PAGE_AUDIT_COLUMNS, "payload"], "Raw")
    pages = decode_pages(
        raw, f"IF({HAS_SUCCESS_CODE}, payload, NULL)", with_items=with_items
    )
    return pages.select(
        "*",
        *named_columns(
            page_faults=f"IF({HAS_SUCCESS_CODE}, {violations_expr(PAGE_RULES)}, '')"
        ),
    )


def audit_pages(raw: DataFrame) -> DataFrame:
    """Return one row per page and violated rule, for pages with a success code."""
    violations = findings(check_pages(raw), "page_faults", ["response_id", *RUN_KEY])
    return violations.select("response_id", "rule", *RUN_KEY)


def profile_runs(checked_pages: DataFrame) -> DataFrame:
    """Return one row per run with its counts, ``run_at`` timestamp, ``verdict`` and ``error_class``.

    A run is ok if its pages are valid, report the same total, are numbered from 1 without gaps or
    duplicates, and have item counts that sum to that total. A missing last page leaves no gap, so
    only the item sum detects it.
    """
    success_filter = f"FILTER (WHERE {HAS_SUCCESS_CODE})"
    verdict = first_matching_label(
        [
            ("no_pages", "page_count = 0"),
            ("bad_page", "has_bad_page"),
            ("total_varies", "least_total != total_count"),
            (
                "page_sequence",
                "page_count != max_page_no OR page_count != distinct_page_count",
            ),
            ("item_sum", "item_count != total_count"),
        ],
        "ok",
    )
    error_class = first_matching_label(
        [
            ("quality", "verdict IN ('no_pages', 'bad_page')"),
            ("pagination", "verdict != 'ok'"),
        ]
    )
    return (
        checked_pages.groupBy(*RUN_KEY)
        .agg(
            *named_columns(
                run_at="max(collected_at)",
                page_count=f"count_if({HAS_SUCCESS_CODE})",
                filled_page_count=f"count_if({HAS_SUCCESS_CODE} AND returned_item_count > 0)",
                distinct_page_count=f"count(DISTINCT IF({HAS_SUCCESS_CODE}, page_no, NULL))",
                max_page_no=f"max(page_no) {success_filter}",
                total_count=f"max(response_total_count) {success_filter}",
                least_total=f"min(response_total_count) {success_filter}",
                item_count=f"sum(returned_item_count) {success_filter}",
                has_bad_page="bool_or(page_faults != '')",
            )
        )
        .select("*", *named_columns(verdict=verdict))
        .select("*", *named_columns(error_class=error_class))
        .drop("distinct_page_count", "least_total", "has_bad_page")
    )


def audit_runs(raw: DataFrame) -> DataFrame:
    """Report whether each stored run's pages are complete and consistent."""
    return profile_runs(check_pages(raw)).drop("run_at", "filled_page_count")


def find_candidate_runs(raw: DataFrame) -> DataFrame:
    """Return the runs whose metadata shows they are complete and non-empty. Only these can be published."""
    return profile_runs(
        raw.selectExpr(*PAGE_AUDIT_COLUMNS, "'' AS page_faults")
    ).filter("verdict = 'ok' AND item_count > 0")


def require_complete_runs(
    raw: DataFrame, expected_runs: DataFrame | None = None
) -> None:
    """Raise the matching error class if any run fails. An expected run with no rows fails as ``no_pages``."""
    failed_runs = (
        audit_runs(raw)
        .filter("verdict != 'ok'")
        .select(*RUN_KEY, "verdict", "error_class")
    )
    if expected_runs is not None:
        missing_runs = expected_runs.select(*RUN_KEY).join(
            raw.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti"
        )
        failed_runs = failed_runs.unionByName(
            missing_runs.select(
                "*", *named_columns(verdict="'no_pages'", error_class="'quality'")
            )
        )
    raise_on_findings(failed_runs, "Raw runs are incomplete or inconsistent")


def find_page_gaps_and_duplicates(raw: DataFrame) -> DataFrame:
    """Return the missing page ranges and duplicate page numbers for each run.

    Gaps are found by comparing each page number with the previous one. The lag is computed within
    blocks of page numbers, and across blocks for each block's first page, so no single task
    processes an entire run.
    """
    run_key_sql = ", ".join(RUN_KEY)
    pages = (
        raw.filter(f"{HAS_SUCCESS_CODE} AND page_no >= 1")
        .groupBy(*PAGE_KEY)
        .agg(*named_columns(copies="count(*)"))
        .select("*", *named_columns(block=f"page_no DIV {PAGES_PER_BLOCK}"))
    )
    within_blocks = pages.select(
        *PAGE_KEY,
        *named_columns(
            previous=f"lag(page_no) OVER (PARTITION BY {run_key_sql}, block ORDER BY page_no)"
        ),
    )
    between_blocks = (
        pages.groupBy(*RUN_KEY, "block")
        .agg(*named_columns(page_no="min(page_no)", block_end="max(page_no)"))
        .select(
            *PAGE_KEY,
            *named_columns(
                previous=f"lag(block_end, 1, 0) OVER (PARTITION BY {run_key_sql} ORDER BY block)"
            ),
        )
    )
    gaps = (
        within_blocks.unionByName(between_blocks)
        .filter("page_no - previous > 1")
        .select(
            *RUN_KEY,
            *named_columns(
                first_page_no="previous + 1",
                last_page_no="page_no - 1",
                problem="'missing'",
                copies="0L",
            ),
        )
    )
    duplicates = pages.filter("copies > 1").select(
        *RUN_KEY,
        *named_columns(
            first_page_no="page_no", last_page_no="page_no", problem="'repeated'"
        ),
        "copies",
    )
    return gaps.unionByName(duplicates)


def check_raw_table(raw: DataFrame) -> DataFrame:
    """Return one finding per Raw row, violated constraint and column.

    A schema mismatch raises instead, as does a duplicate ``response_id``, since findings are keyed by it.
    """
    require_schema(raw, RAW, "Raw")
    raise_on_findings(
        find_duplicate_keys(raw, ["response_id"]), "Raw repeats response ids"
    )
    duplicates = find_duplicate_rows(
        raw.select("response_id", *PAGE_KEY), PAGE_KEY
    ).select(
        "response_id", *named_columns(rule="'duplicate_page'", column_name="'page_no'")
    )
    return findings(raw, violations_expr(TABLE_RULES), ["response_id"]).unionByName(
        duplicates
    )
