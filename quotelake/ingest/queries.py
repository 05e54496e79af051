"""Ingestion steps exposed as queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.ingest.quotes import (
    select_item_fields,
    extract_page_items,
    replay_runs,
    standardize,
)
from quotelake.ingest.responses import (
    validate_collection_runs,
    get_page_responses,
    get_plan_progress,
    compute_retry_outcomes,
    classify_responses,
)
from quotelake.operators.gate import warn_on_findings
from quotelake.schemas import PAGE_KEY
from quotelake.storage.datasets import read_dataset


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each API call, with a short, log-safe detail for each failure."""
    calls = classify_responses(read_dataset(spark, data_dir, "api_responses"))
    content_type = "coalesce(content_type, 'unknown') AS content_type"
    return calls.selectExpr(
        "fetch_id", *PAGE_KEY, "outcome", content_type, "detail"
    ).distinct()


def page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's expected pages, based on its first page, and whether each was requested."""
    return get_plan_progress(read_dataset(spark, data_dir, "api_responses"))


def collection_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed-day succeeded, is due a retry or has exhausted its two retries."""
    return compute_retry_outcomes(
        validate_collection_runs(
            get_page_responses(read_dataset(spark, data_dir, "api_responses"))
        )
    )


def flatten_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored item into string columns, with its source page and position."""
    return select_item_fields(
        extract_page_items(read_dataset(spark, data_dir, "raw_pages"))
    )


def standardize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored item to a typed quote, listing the columns that failed to parse."""
    return standardize(extract_page_items(read_dataset(spark, data_dir, "raw_pages")))


def replay_raw_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored runs into typed quotes, logging any runs that cannot be replayed."""
    replay = replay_runs(read_dataset(spark, data_dir, "raw_pages"))
    warn_on_findings(replay.failures, "runs cannot be replayed")
    return replay.quotes


def unreplayable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored runs that cannot be replayed, with the reason and whether collecting again may help."""
    return replay_runs(read_dataset(spark, data_dir, "raw_pages")).failures
