"""Page-level and quote-level audits of stored runs, parsing each payload only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotelake.functions import first_matching_label, named_columns
from quotelake.functions.prices import rate_overflows
from quotelake.ingest.pages import HAS_SUCCESS_CODE
from quotelake.ingest.quotes import standardize, unnest_items
from quotelake.operators.gate import raise_on_findings
from quotelake.operators.rules import violations_expr, findings
from quotelake.operators.skew import skew_join, skew_semi_join
from quotelake.quality.quote_rules import HAS_KEY, ITEM_RULES
from quotelake.quality.raw import PAGE_AUDIT_COLUMNS, check_pages, profile_runs
from quotelake.schemas import ITEM_KEY, PAGE_KEY, QUOTE, RUN_KEY
from quotelake.session import balance_file_splits, use_small_partitions
from quotelake.storage.scratch import materialize

# A run's first error is selected by stage, then by item position, then by the rule order below.
_VALIDATION_STAGES = [
    ["unparsable"],
    ["missing", "duplicate_key", "negative", "high_below_low"],
    ["wrong_date"],
    ["bad_format"],
]

_RUN_QUOTE_KEY = [*RUN_KEY, "base_date", "isin_code"]


def inspect_runs(raw: DataFrame, *, keep_quotes: bool = False) -> Inspection:
    """Parse, cast and validate every page and item, and materialize the results in a scratch table.

    Unless ``keep_quotes`` is set, only keys and violations are stored, which is all the audits need.
    """
    page_columns = [*PAGE_AUDIT_COLUMNS, "http_status", "page_faults"]
    items = standardize(
        unnest_items(
            check_pages(raw, with_items=True), page_columns, keep_empty_pages=True
        )
    )
    results = items.selectExpr(
        *page_columns,
        *ITEM_KEY,
        *(QUOTE if keep_quotes else ["base_date", "isin_code"]),
        f"IF(item_pos IS NULL, '', {violations_expr(ITEM_RULES)}) AS item_faults",
        f"{rate_overflows()} IS TRUE AS overflows",
    )
    with use_small_partitions(raw.sparkSession), balance_file_splits(raw.sparkSession):
        return Inspection(materialize(results, "inspection"))


@dataclass(frozen=True)
class Inspection:
    """Audits over ``lines``, which holds one row per item plus one row per empty page."""

    lines: DataFrame

    @property
    def pages(self) -> DataFrame:
        """One row per page stored in Raw."""
        return self.lines.filter("item_pos IS NULL OR item_pos = 1")

    @property
    def items(self) -> DataFrame:
        """One row per item returned by the source."""
        return self.lines.filter("item_pos IS NOT NULL")

    def quotes_of(self, runs: DataFrame) -> DataFrame:
        """Return the items that belong to the given runs."""
        return skew_semi_join(self.items, runs, RUN_KEY)

    def runs(self) -> DataFrame:
        """Return each run's profile with the ``status`` that publishing it would produce.

        One invalid or duplicate item fails the whole run, since a partial snapshot would look complete.
        A rate that would overflow in the Mart also fails its run here, before it can block other runs.
        """
        failed_runs = (
            self.items.groupBy(*_RUN_QUOTE_KEY)
            .agg(
                *named_columns(
                    is_spoiled="count(*) > 1 OR bool_or(item_faults != '')",
                    overflows="bool_or(overflows)",
                )
            )
            .filter("is_spoiled OR overflows")
            .groupBy(*RUN_KEY)
            .agg(
                *named_columns(
                    is_spoiled="bool_or(is_spoiled)", overflows="bool_or(overflows)"
                )
            )
        )
        status = first_matching_label(
            [
                ("raw_failed", "verdict != 'ok'"),
                ("skipped_empty_source", "item_count = 0"),
                ("quotes_failed", "is_spoiled"),
                ("mart_failed", "overflows"),
            ],
            "published",
        )
        runs_with_status = (
            profile_runs(self.pages)
            .join(failed_runs, RUN_KEY, "left")
            .select("*", *named_columns(status=status))
        )
        return runs_with_status.drop("is_spoiled", "overflows")

    def quote_findings(self) -> DataFrame:
        """Return one row per item, violated rule and column, with the rule's ``error_class``."""
        error_class = (
            "IF(rule = 'duplicate_key', 'pagination', 'quality') AS error_class"
        )
        return self._item_findings().selectExpr(
            *ITEM_KEY, "rule", "column_name", error_class, *RUN_KEY
        )

    def first_quote_errors(self) -> DataFrame:
        """Return the first quote error, if any, and its position for each run with valid pages."""
        stage_cases = " ".join(
            f"WHEN '{rule}' THEN {stage}"
            for stage, rules in enumerate(_VALIDATION_STAGES)
            for rule in rules
        )
        rule_order = ",".join(rule for rules in _VALIDATION_STAGES for rule in rules)
        sort_key = f"struct(CASE rule {stage_cases} END, page_no, item_pos, find_in_set(rule, '{rule_order}'), rule)"
        errors = (
            self._item_findings()
            .groupBy(*RUN_KEY, *ITEM_KEY)
            .agg(
                *named_columns(
                    error=f"min({sort_key}) FILTER (WHERE NOT is_first_copy)"
                )
            )
            .groupBy(*RUN_KEY)
            .agg(*named_columns(bad_item_count="count(*)", error="min(error)"))
        )
        complete_runs = (
            profile_runs(self.pages)
            .filter("verdict = 'ok'")
            .select(*RUN_KEY, "item_count")
        )
        return complete_runs.join(errors, RUN_KEY, "left").select(
            *RUN_KEY,
            "item_count",
            *named_columns(
                bad_item_count="coalesce(bad_item_count, 0)",
                verdict="IF(item_count = 0, 'empty', coalesce(error.rule, 'ok'))",
                page_no="error.page_no",
                item_pos="error.item_pos",
                retryable="error.rule <=> 'duplicate_key'",
            ),
        )

    def require_sound_quotes(self) -> None:
        """Raise on invalid quotes: a pagination error if every first error is a duplicate key, else a quality error."""
        failed_runs = self.first_quote_errors().filter("verdict NOT IN ('ok', 'empty')")
        classified = failed_runs.select(
            "*", *named_columns(error_class="IF(retryable, 'pagination', 'quality')")
        )
        raise_on_findings(classified, "runs hold bad quotes")

    def scorecard(self) -> DataFrame:
        """Return the count and fraction of failing pages or items by date, layer and rule."""
        date_column = "requested_base_date"
        columns = [*RUN_KEY, *ITEM_KEY]
        page_findings = findings(self.pages, "page_faults", columns).selectExpr(
            *columns, "rule", "'page' AS layer"
        )
        item_findings = self._item_findings().selectExpr(
            *columns, "rule", "'quote' AS layer"
        )
        checked_counts = self.lines.groupBy(date_column).agg(
            *named_columns(
                pages=f"count_if({HAS_SUCCESS_CODE} AND coalesce(item_pos, 1) = 1)",
                items="count(item_pos)",
            )
        )
        return (
            page_findings.unionByName(item_findings)
            .groupBy(date_column, "layer", "rule")
            .agg(
                *named_columns(
                    bad_count="count(DISTINCT source_response_id, coalesce(item_pos, 1))",
                    run_count="count(DISTINCT feed_id, run_id)",
                    feed_count="count(DISTINCT feed_id)",
                )
            )
            .join(checked_counts, date_column)
            .select(
                "*", *named_columns(checked_count="IF(layer = 'page', pages, items)")
            )
            .select("*", *named_columns(bad_share="bad_count / checked_count"))
            .drop("pages", "items")
        )

    def _item_findings(self) -> DataFrame:
        """Return item findings, including every occurrence of a duplicate key; ``is_first_copy`` flags the first."""
        columns = [*PAGE_KEY, *ITEM_KEY]
        keyed_items = self.items.filter(HAS_KEY).selectExpr(
            *columns,
            "base_date",
            "isin_code",
            "shiftleft(CAST(page_no AS bigint), 32) + item_pos AS place",
        )
        key_counts = keyed_items.groupBy(*_RUN_QUOTE_KEY).agg(
            *named_columns(copies="count(*)", first_place="min(place)")
        )
        duplicates = skew_join(
            keyed_items, key_counts.filter("copies > 1"), _RUN_QUOTE_KEY
        ).select(
            *columns,
            *named_columns(
                rule="'duplicate_key'",
                column_name="'isin_code'",
                is_first_copy="place <=> first_place",
            ),
        )
        rule_violations = findings(
            self.items.filter("item_faults != ''"), "item_faults", columns
        )
        return rule_violations.selectExpr("*", "false AS is_first_copy").unionByName(
            duplicates
        )
