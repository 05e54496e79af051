"""Query entry points that run each job against a directory of datasets.

Input datasets are read-only: each query runs its job on an isolated lake in scratch storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.functions.prices import BREADTH_AGGREGATES
from quotelake.operators.daily_rankings import with_rankings
from quotelake.operators.ordering import with_row_number
from quotelake.plans.backfill import (
    check_requests,
    plan_schedule,
    find_resume_points,
    resume_requests,
    run_requests,
)
from quotelake.plans.dashboard import refresh_dashboard, register_mart_views
from quotelake.plans.load import load_batches
from quotelake.plans.mart import build_mart, read_date, repair_mart, upsert_rankings
from quotelake.plans.publish_log import import_publish_log, verify_logged_publishes
from quotelake.plans.release import (
    recover_interrupted_release,
    new_release_folder,
    prepare_release,
)
from quotelake.plans.steps import collect_step, publish_step
from quotelake.quality.inspection import inspect_runs
from quotelake.reports.top_lists import LEADERBOARDS
from quotelake.schemas import FEED_DAY_KEY, PAGE_KEY, PAGE_METADATA, QUOTE_KEY, RANKING
from quotelake.session import run_concurrently
from quotelake.sources.paged import RecordedSource
from quotelake.storage.datasets import read_dataset, read_page_history
from quotelake.storage.scratch import materialize, new_scratch_path, scratch_scope
from quotelake.storage.tables import Lake


def load_quote_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each feed-day's snapshot with its latest valid typed batch and return Staging."""
    lake = Lake.in_scratch(spark)
    lake.staging.replace(read_dataset(spark, data_dir, "staged_quotes"))
    batches = read_dataset(spark, data_dir, "quote_batches")
    with scratch_scope(spark):
        load_batches(lake, batches, read_page_history(spark, data_dir), rank=False)
    return lake.staging.read().drop("processed_at")


def build_daily_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Mart from Staging and return the stored intraday metrics and three daily ranks."""
    return build_mart(
        Lake.in_scratch(spark).mart, read_dataset(spark, data_dir, "staged_quotes")
    ).drop("calculated_at")


def upsert_daily_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new rankings into the existing Mart and return every row with its merge action."""
    mart = Lake.in_scratch(spark).mart
    mart.replace(
        with_rankings(read_dataset(spark, data_dir, "mart_entries")), clustered=True
    )
    actions = upsert_rankings(mart, read_dataset(spark, data_dir, "staged_quotes"))
    return (
        mart.read()
        .join(actions, QUOTE_KEY, "left")
        .selectExpr(*RANKING, "coalesce(action, 'kept') AS action")
    )


def recover_torn_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and report the Mart date partitions that are inconsistent with Staging."""
    mart = Lake.in_scratch(spark).mart
    mart.replace(
        with_rankings(read_dataset(spark, data_dir, "mart_entries")), clustered=True
    )
    return repair_mart(mart, read_dataset(spark, data_dir, "staged_quotes"))


def read_rankings_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Mart's latest date partition, sorted by ISIN."""
    mart = Lake.in_scratch(spark).mart
    staging = read_dataset(spark, data_dir, "staged_quotes")
    build_mart(mart, staging)
    return read_date(mart, max(mart.partitions_of(staging))).drop("calculated_at")


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard tables from the Mart and return the four leaderboards for the latest date."""
    lake = Lake.in_scratch(spark)
    build_mart(lake.mart, read_dataset(spark, data_dir, "staged_quotes"))
    leaderboards = refresh_dashboard(lake)["top_lists"]
    return leaderboards.filter(
        F.col("base_date") == leaderboards.select(F.max("base_date")).scalar()
    )


def check_backfill_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed arguments and validation result for each backfill request."""
    return check_requests(read_dataset(spark, data_dir, "backfill_requests"))


def backfill_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each requested range from recorded API responses and report the status of each date."""
    source = RecordedSource(read_dataset(spark, data_dir, "api_responses"))
    requests = read_dataset(spark, data_dir, "backfill_requests")
    return run_requests(Lake.in_scratch(spark), source, requests)


def backfill_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resume point for each backfill, so completed dates are not collected again."""
    requests = read_dataset(spark, data_dir, "backfill_requests")
    return find_resume_points(requests, read_dataset(spark, data_dir, "publish_log"))


def resume_stopped_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each backfill until its first failure, resume it, and report the status of each requested date."""
    lake = Lake.in_scratch(spark)
    import_publish_log(lake, read_dataset(spark, data_dir, "publish_log"))
    source = RecordedSource(read_dataset(spark, data_dir, "api_responses"))
    requests = read_dataset(spark, data_dir, "backfill_requests")
    with scratch_scope(spark):
        resume_requests(lake, source, requests, attempts=1)
    report = resume_requests(Lake(spark, lake.root), source, requests)
    return report.withColumn("run_id", F.expr("IF(status = 'failed', NULL, run_id)"))


def scheduled_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs the daily schedule would trigger over each range, with each run's base date."""
    requests = read_dataset(spark, data_dir, "backfill_requests")
    return plan_schedule(requests, read_dataset(spark, data_dir, "api_responses"))
