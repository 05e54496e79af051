"""Validate, run, plan and resume backfills over date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import first_matching_label, named_columns
from quotelake.functions.dates import (
    LOOKBACK_DAYS,
    explode_date_range,
    refresh_timestamp,
)
from quotelake.functions.text import to_compact_date
from quotelake.ingest.responses import MAX_RETRIES, classify_responses
from quotelake.operators.as_of import forward_fill
from quotelake.operators.skew import skew_join, skew_semi_join, get_latest_per_key
from quotelake.plans.collect import prepare_collection
from quotelake.plans.daily import (
    DAY_OUTCOME,
    days_to_collect,
    failures_of,
    one_per_feed,
    stop_at_failures,
)
from quotelake.plans.publish import PASSED, JudgedRuns, publish_judged, record_failures
from quotelake.quality.failures import unanswered
from quotelake.quality.inspection import Inspection
from quotelake.schemas import BACKFILL_REQUEST, REQUESTED_DAY_KEY, RUN_KEY
from quotelake.sources.paged import DEFAULT_PAGE_SIZE, PageSource, fetch_runs
from quotelake.storage.scratch import materialize, materialize_with_metrics
from quotelake.storage.tables import Lake

MAX_ATTEMPTS = MAX_RETRIES + 1

_FIRST_FAILED_DATE = f"min(IF({DAY_OUTCOME} = 'failed', requested_base_date, NULL)) OVER (PARTITION BY request_id)"
_IS_REACHED = f"requested_base_date <= coalesce({_FIRST_FAILED_DATE}, last_date)"


class _SpeculativeRuns:
    """Runs that are fetched and audited speculatively, before anything is written to the lake.

    All days in a range are attempted in parallel, but the stored result matches sequential processing:
    days after a request's first failure are discarded, unless another request reaches them.
    """

    def __init__(self, lake: Lake, source: PageSource):
        self._lake, self._source = lake, source
        self._pages: list[DataFrame] = []
        self._runs: list[JudgedRuns] = []
        self.failures: list[DataFrame] = []

    def fetch(self, started_runs: DataFrame) -> DataFrame:
        """Fetch and audit the started runs, and return their ``status`` and ``item_count``."""
        collection = prepare_collection(
            self._lake.raw, fetch_runs(self._source, started_runs), self._pages
        )
        self._pages.append(materialize(collection.new_pages, "new-pages"))
        pages = collection.pages_in(self._lake.raw).unionByName(self._pages[-1])
        self._runs.append(runs := JudgedRuns.after_collecting(collection.runs, pages))
        if runs.any_failed:
            self.failures.append(failures_of(collection, runs))
        return runs.rows.select(*RUN_KEY, "status", "item_count")

    def keep(self, reached_days: DataFrame) -> None:
        """Store the pages of these feed-days, publish and log them, and record any run failures."""

        def union_reached(dfs: Sequence[DataFrame]) -> DataFrame:
            return skew_semi_join(
                reduce(DataFrame.unionByName, dfs), reached_days, REQUESTED_DAY_KEY
            )

        self._lake.raw.append(union_reached(self._pages), clustered=True)
        inspection = Inspection(
            reduce(
                DataFrame.unionByName, (runs.inspection.lines for runs in self._runs)
            )
        )
        publish_judged(
            self._lake,
            JudgedRuns.of(
                inspection, union_reached([runs.rows for runs in self._runs])
            ),
        )
        if self.failures:
            record_failures(self._lake, union_reached(self.failures))


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each request's arguments, adding a ``verdict`` and, if valid, a ``day_count``."""
    verdict_expr = first_matching_label(
        [
            ("bad_date", "first_date IS NULL OR last_date IS NULL"),
            ("bad_page_size", "page_size < 1"),
            ("reversed_range", "last_date < first_date"),
        ],
        "ok",
    )
    parsed = requests.select(
        "request_id",
        "feed_id",
        *named_columns(
            first_date=to_compact_date("base_date_arg"),
            last_date=to_compact_date("coalesce(end_date_arg, base_date_arg)"),
            page_size=f"coalesce(num_of_rows, {DEFAULT_PAGE_SIZE})",
        ),
    )
    validated = parsed.select("*", *named_columns(verdict=verdict_expr))
    return validated.select(
        "*",
        *named_columns(
            day_count="IF(verdict = 'ok', datediff(last_date, first_date) + 1, NULL)"
        ),
    )


def explode_request_days(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per calendar day."""
    valid_requests = check_requests(requests).filter("verdict = 'ok'").drop("verdict")
    return valid_requests.selectExpr(
        "*", f"{explode_date_range('first_date', 'last_date')} AS requested_base_date"
    )


def build_date_range_requests(
    spark: SparkSession,
    feed_ids: Sequence[int],
    first_date: date,
    last_date: date | None,
    page_size: int,
) -> DataFrame:
    """Build one request per feed. Raises ValueError if the arguments are invalid."""
    start_arg, end_arg = (
        f"{day:%Y%m%d}" for day in (first_date, last_date or first_date)
    )
    arguments = {
        "base_date_arg": start_arg,
        "end_date_arg": end_arg,
        "num_of_rows": page_size,
    }
    requests = one_per_feed(spark, BACKFILL_REQUEST, feed_ids, arguments)
    invalid_request = check_requests(requests).filter("verdict != 'ok'").first()
    if invalid_request:
        raise ValueError(f"the backfill is rejected: {invalid_request.verdict}")
    return requests


def backfill(
    lake: Lake,
    source: PageSource,
    feed_ids: Sequence[int],
    first_date: date,
    last_date: date | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    *,
    resume: bool = False,
) -> DataFrame:
    """Collect, publish and verify a single date or an inclusive date range for each feed.

    A feed stops at its first failed date, and an error is raised after all earlier dates are published.
    With ``resume``, dates in the publish log are skipped, and a failed date is retried twice.
    """
    requests = build_date_range_requests(
        lake.spark, feed_ids, first_date, last_date, page_size
    )
    if resume:
        report = resume_requests(
            lake, source, requests, since=datetime.now(timezone.utc)
        )
    else:
        report = run_requests(lake, source, requests)
    return stop_at_failures(lake, report, "the backfill stopped at failed dates")


def run_requests(lake: Lake, source: PageSource, requests: DataFrame) -> DataFrame:
    """Run backfills in parallel and return one status row per day of each valid request."""
    days = explode_request_days(requests)
    speculative_runs = _SpeculativeRuns(lake, source)
    started_runs = source.start_runs(days_to_collect(days))
    outcomes = started_runs.select(*RUN_KEY).join(
        speculative_runs.fetch(started_runs), RUN_KEY, "left"
    )
    progress = days.join(outcomes, REQUESTED_DAY_KEY, "left").select(
        "*", *named_columns(is_reached=_IS_REACHED)
    )
    progress = materialize(progress, "progress")
    speculative_runs.keep(progress.filter("is_reached"))
    return progress.selectExpr(
        "request_id",
        "requested_base_date AS base_date",
        "feed_id",
        f"IF(is_reached, {DAY_OUTCOME}, 'not_reached') AS status",
        "IF(is_reached, run_id, NULL) AS run_id",
        "IF(is_reached AND status = 'published', item_count, 0) AS row_count",
    )


def resume_requests(
    lake: Lake,
    source: PageSource,
    requests: DataFrame,
    attempts: int = MAX_ATTEMPTS,
    since: datetime | None = None,
) -> DataFrame:
    """Resume backfills from the state stored in the lake, and return each requested day's status.

    Days in the publish log are skipped. Other days are retried until they succeed or have ``attempts``
    recorded failures, so a later call continues where an interrupted one stopped. Failures before
    ``since`` are ignored, and days logged before it, or imported into the log, are ``already_finished``.
    """
    days, metrics = materialize_with_metrics(
        explode_request_days(requests), "days", dates="collect_set(requested_base_date)"
    )
    progress = _load_progress(lake, days, metrics["dates"], since)
    speculative_runs = None
    is_unfinished = f"{DAY_OUTCOME} = 'failed'"
    first_exhausted_date = f"min(IF({is_unfinished} AND failures >= {attempts}, requested_base_date, NULL))"
    is_due = f"{is_unfinished} AND (requested_base_date >= {first_exhausted_date} OVER (PARTITION BY request_id)) IS NOT TRUE"
    while True:
        progress = materialize(
            progress.withColumn("is_due", F.expr(is_due)), "progress"
        )
        if progress.filter("is_due").isEmpty():
            break
        speculative_runs = speculative_runs or _SpeculativeRuns(lake, source)
        progress = _attempt_pending_days(speculative_runs, source, progress)
    if speculative_runs:
        speculative_runs.keep(
            materialize(
                progress.withColumn("reached", F.expr(_IS_REACHED)).filter("reached"),
                "reached",
            )
        )

    skip_reason = first_matching_label(
        [("already_finished", "was_finished"), ("not_reached", f"NOT {_IS_REACHED}")]
    )
    report = _load_progress(lake, days, metrics["dates"], since).select(
        "*", *named_columns(skipped=skip_reason)
    )
    return report.selectExpr(
        "request_id",
        "requested_base_date AS base_date",
        "feed_id",
        f"coalesce(skipped, {DAY_OUTCOME}) AS status",
        f"int(IF(skipped IS NULL, failures + IF({PASSED}, 1, 0), 0)) AS attempt_count",
        "IF(skipped IS NULL, run_id, NULL) AS run_id",
        "IF(skipped IS NULL, coalesce(item_count, 0), 0) AS row_count",
    )


def _load_progress(
    lake: Lake, days: DataFrame, dates: list[date], since: datetime | None
) -> DataFrame:
    """Load each requested day's logged status, number of ``failures`` and latest run."""
    cutoff = F.lit(since or datetime.fromtimestamp(0, timezone.utc))
    entries = lake.publish_log.read(dates).withColumnRenamed(
        "base_date", "requested_base_date"
    )
    latest_entries = get_latest_per_key(
        entries, REQUESTED_DAY_KEY, ["published_at", "publish_id"]
    ).select(
        *RUN_KEY,
        (F.col("run_at").isNull() | (F.col("published_at") < cutoff)).alias(
            "was_finished"
        ),
        *named_columns(
            status="IF(expected_row_count = 0, 'skipped_empty_source', 'published')",
            item_count="bigint(expected_row_count)",
        ),
    )
    failures = (
        lake.failures.read_for_update(dates)
        .filter(F.col("failed_at") >= cutoff)
        .groupBy(*REQUESTED_DAY_KEY)
    )
    failures = failures.agg(
        *named_columns(
            failures="count(*)", failed_run="max(struct(failed_at, run_id)).run_id"
        )
    )
    progress = (
        days.join(latest_entries, REQUESTED_DAY_KEY, "left")
        .join(failures, REQUESTED_DAY_KEY, "left")
        .fillna(0, ["failures"])
    )
    return progress.withColumn("run_id", F.coalesce("run_id", "failed_run"))


def _attempt_pending_days(
    speculative_runs: _SpeculativeRuns, source: PageSource, progress: DataFrame
) -> DataFrame:
    pending_days = progress.filter("is_due").groupBy(*REQUESTED_DAY_KEY)
    pending_days = pending_days.agg(
        *named_columns(page_size="max(page_size)", attempt="max(failures) + 1")
    )
    outcomes = speculative_runs.fetch(source.start_runs(pending_days)).selectExpr(
        *REQUESTED_DAY_KEY, "status AS outcome"
    )
    no_response_days = pending_days.join(outcomes, REQUESTED_DAY_KEY, "left_anti")
    speculative_runs.failures.append(
        unanswered(
            no_response_days.select(
                "*", *named_columns(run_id="concat('(attempt ', attempt, ')')")
            )
        )
    )
    updates = {
        "status": F.coalesce("outcome", "status"),
        "failures": F.expr("failures + int(is_due)"),
    }
    return (
        progress.join(outcomes, REQUESTED_DAY_KEY, "left")
        .withColumns(updates)
        .drop("outcome")
    )


def find_resume_points(requests: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Return each valid request's first day missing from the publish log, and the number of days remaining."""
    finished = publish_log.selectExpr(
        "feed_id", "base_date AS requested_base_date", "true AS is_finished"
    ).distinct()
    return (
        skew_join(explode_request_days(requests), finished, REQUESTED_DAY_KEY, "left")
        .groupBy("request_id", "feed_id", "last_date")
        .agg(
            *named_columns(
                day_count="count(*)",
                finished_count="count(is_finished)",
                resume_date="min(IF(is_finished, NULL, requested_base_date))",
            )
        )
        .select(
            "*",
            *named_columns(
                remaining_count="coalesce(datediff(last_date, resume_date) + 1L, 0)"
            ),
        )
        .drop("last_date")
    )


def plan_schedule(
    requests: DataFrame, responses: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Dry-run the daily schedule over each request, returning each run's start time and base date.

    After a weekend several runs resolve to the same date; all but the first are marked ``is_repeat``.
    """
    available_dates = (
        classify_responses(responses.filter("page_no = 1"))
        .filter("outcome = 'ok' AND page.total_count > 0")
        .selectExpr("feed_id", "requested_base_date AS base_date")
        .distinct()
    )
    resolved_dates = forward_fill(
        available_dates, ["feed_id"], lookback_days
    ).withColumnRenamed("reference_date", "run_date")
    scheduled_runs = explode_request_days(requests).withColumnRenamed(
        "requested_base_date", "run_date"
    )
    return scheduled_runs.join(resolved_dates, ["feed_id", "run_date"], "left").select(
        "request_id",
        "run_date",
        "feed_id",
        *named_columns(
            logical_at=refresh_timestamp("run_date"),
            base_date="base_date",
            is_repeat="(run_date > first_date AND age_days > 1) IS TRUE",
        ),
    )
