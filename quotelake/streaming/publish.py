"""Incremental publishing of runs as their pages arrive in Raw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quotelake.functions import named_columns
from quotelake.functions.dates import is_in_dates
from quotelake.operators.skew import skew_semi_join
from quotelake.operators.winners import newest_publishable
from quotelake.plans.publish_log import log_runs
from quotelake.plans.release import (
    SNAPSHOT_COLUMNS,
    recover_interrupted_release,
    replace_snapshots,
)
from quotelake.quality.inspection import inspect_runs
from quotelake.quality.raw import find_candidate_runs
from quotelake.schemas import FEED_DAY_KEY, REQUESTED_DAY_KEY, RUN_KEY, SOURCED_QUOTE
from quotelake.storage.scratch import materialize, materialize_with_metrics
from quotelake.storage.tables import Lake
from quotelake.streaming.runner import for_each_batch, read_landing


def publish_arrivals(
    lake: Lake, baseline: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    """Stream the lake's Raw table and refresh each feed-day that receives a page.

    A batch only identifies the affected feed-days. Each is re-evaluated from all its stored pages, so
    results do not depend on batch boundaries or arrival order. A late page can invalidate a published
    run; the feed-day then falls back to the next best run or, failing that, to ``baseline``, a durable
    snapshot of Staging taken before the stream first started. The latter is logged as run "baseline".
    """
    # Missing files are safe to ignore: a Raw file is only deleted by a partition rewrite, whose new file is then read.
    stream = read_landing(
        lake.spark, lake.raw.path, lake.raw.schema, ignoreMissingFiles="true"
    )
    new_pages = stream.filter("response_id IS NOT NULL")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _refresh_feed_days(lake, baseline, materialize(batch_df.distinct(), "touched"))

    return for_each_batch(
        new_pages.select(*REQUESTED_DAY_KEY), checkpoint_dir, process_batch
    )


def _refresh_feed_days(
    lake: Lake, baseline: DataFrame, requested_days: DataFrame
) -> None:
    recover_interrupted_release(lake)
    dates = lake.raw.partitions_of(requested_days)
    raw = lake.raw.read(dates)
    # Filter to complete runs first, so a run that spans many batches is not reparsed in each one.
    complete_runs = materialize(
        find_candidate_runs(skew_semi_join(raw, requested_days, REQUESTED_DAY_KEY)),
        "complete",
    )
    inspection = inspect_runs(
        skew_semi_join(raw, complete_runs, RUN_KEY), keep_quotes=True
    )
    selected_runs = materialize(newest_publishable(inspection.runs()), "winners")

    affected_days = requested_days.withColumnRenamed("requested_base_date", "base_date")
    staging = lake.staging.read(dates)
    baseline_quotes = baseline.filter(is_in_dates("base_date", dates))
    candidates, metrics = materialize_with_metrics(
        _find_candidate_feed_days(
            affected_days, inspection.quotes_of(selected_runs), staging, baseline_quotes
        ),
        "candidates",
        undecided="collect_set(IF(is_new, NULL, base_date))",
        without_winner="collect_set(IF(run_id IS NULL, base_date, NULL))",
    )
    fallback = baseline.filter(
        is_in_dates("base_date", metrics["without_winner"])
    ).selectExpr(*SOURCED_QUOTE)
    if metrics["without_winner"]:
        fallback = materialize(
            skew_semi_join(fallback, candidates.filter("run_id IS NULL"), FEED_DAY_KEY),
            "fallback",
        )

    def get_expected_quotes(feed_days: DataFrame) -> DataFrame:
        selected_quotes = inspection.quotes_of(
            feed_days.withColumnRenamed("base_date", "requested_base_date")
        )
        return selected_quotes.selectExpr(*SOURCED_QUOTE).unionByName(
            skew_semi_join(fallback, feed_days, FEED_DAY_KEY)
        )

    changed_days = candidates.filter("is_new").select(*SNAPSHOT_COLUMNS)
    if metrics["undecided"]:
        days_to_compare = candidates.filter("NOT is_new").select(
            *FEED_DAY_KEY, "run_id"
        )
        staged = skew_semi_join(
            staging.filter(is_in_dates("base_date", metrics["undecided"])),
            days_to_compare,
            FEED_DAY_KEY,
        )
        mismatched = _find_changed_snapshots(
            get_expected_quotes(days_to_compare), staged
        ).join(days_to_compare, FEED_DAY_KEY)
        changed_days = changed_days.union(mismatched.select(*SNAPSHOT_COLUMNS))
    snapshots = materialize(changed_days, "snapshots")
    replace_snapshots(lake, get_expected_quotes(snapshots), snapshots)
    restored_runs = snapshots.filter("run_id IS NULL").selectExpr(
        *FEED_DAY_KEY,
        "'baseline'",
        "now()",
        "expected_page_count",
        "expected_row_count",
    )
    published_runs = selected_runs.select(
        *RUN_KEY, "run_at", "page_count", "item_count"
    )
    log_runs(lake, published_runs.union(restored_runs), dates, reinstate=True)


def _find_candidate_feed_days(
    days: DataFrame, selected_quotes: DataFrame, staging: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Find feed-days that may need a new snapshot, without reading quote values.

    Every publish sets ``processed_at``, so a feed-day with no selected run is skipped while its row
    count and timestamp range match the baseline. ``is_new`` marks a selected run that is known to be
    new because its minimum page id differs from the staged one.
    """
    signature = "struct(count(*), min(processed_at), max(processed_at))"
    min_page_id = "min(source_response_id)"
    expected_stats = named_columns(
        expected_row_count="count(*)",
        expected_page_count="count(DISTINCT source_response_id)",
        won_page=min_page_id,
    )
    return (
        days.join(
            selected_quotes.groupBy(*FEED_DAY_KEY, "run_id").agg(*expected_stats),
            FEED_DAY_KEY,
            "left",
        )
        .join(
            staging.groupBy(*FEED_DAY_KEY).agg(
                *named_columns(staged=signature, staged_page=min_page_id)
            ),
            FEED_DAY_KEY,
            "left",
        )
        .join(
            baseline.groupBy(*FEED_DAY_KEY).agg(*named_columns(original=signature)),
            FEED_DAY_KEY,
            "left",
        )
        .filter("run_id IS NOT NULL OR NOT staged <=> original")
        .select(
            *SNAPSHOT_COLUMNS,
            *named_columns(
                is_new="run_id IS NOT NULL AND NOT won_page <=> staged_page"
            ),
        )
    )


def _find_changed_snapshots(expected: DataFrame, staged: DataFrame) -> DataFrame:
    """Find feed-days whose expected rows differ from the staged rows. The result is empty for a replayed batch."""
    combined = expected.selectExpr(*SOURCED_QUOTE, "true AS is_wanted").union(
        staged.selectExpr(*SOURCED_QUOTE, "false")
    )
    return (
        combined.groupBy(*SOURCED_QUOTE)
        .agg(*named_columns(is_wanted="bool_or(is_wanted)", is_lone="count(*) = 1"))
        .groupBy(*FEED_DAY_KEY)
        .agg(
            *named_columns(
                differs="bool_or(is_lone)",
                expected_row_count="count_if(is_wanted)",
                expected_page_count="count(DISTINCT IF(is_wanted, source_response_id, NULL))",
            )
        )
        .filter("differs")
    )
