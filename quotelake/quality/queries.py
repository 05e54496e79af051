"""Data quality queries over a directory of datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.gate import warn_on_findings
from quotelake.quality.batches import check_batches, profile_keys, find_duplicate_quotes
from quotelake.quality.inspection import inspect_runs
from quotelake.quality.raw import (
    audit_pages,
    audit_runs,
    check_raw_table,
    find_page_gaps_and_duplicates,
)
from quotelake.quality.snapshots import (
    audit_load,
    find_key_mismatches,
    get_expected_snapshots,
    find_orphaned_quotes,
    filter_unverified,
    verify_snapshots,
)
from quotelake.storage.datasets import (
    read_with_inferred_schema,
    read_dataset,
    read_page_history,
)
from quotelake.storage.scratch import materialize


def raw_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored page's violations: invalid metadata, an invalid envelope, or a mismatch between them."""
    return audit_pages(read_with_inferred_schema(spark, data_dir, "raw_pages"))


def raw_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored run is complete and, if not, whether the failure is retryable."""
    return audit_runs(read_with_inferred_schema(spark, data_dir, "raw_pages"))


def page_gaps_and_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and duplicate page numbers for each stored run."""
    return find_page_gaps_and_duplicates(read_dataset(spark, data_dir, "raw_pages"))


def raw_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Raw constraint violations: nulls, out-of-range values, invalid JSON and duplicate page keys."""
    return check_raw_table(read_with_inferred_schema(spark, data_dir, "raw_pages"))


def quote_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingested quote's rule violations, with its source page and position."""
    return inspect_runs(read_dataset(spark, data_dir, "raw_pages")).quote_findings()


def quote_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first quote error in each complete run and whether it is retryable."""
    return inspect_runs(read_dataset(spark, data_dir, "raw_pages")).first_quote_errors()


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily quality report of page and quote violations per date and rule."""
    return inspect_runs(read_dataset(spark, data_dir, "raw_pages")).scorecard()


def duplicate_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate quote keys in each typed batch and whether their rows conflict."""
    return find_duplicate_quotes(read_dataset(spark, data_dir, "quote_batches"))


def staging_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each Staging constraint, per typed batch."""
    return check_batches(
        read_dataset(spark, data_dir, "quote_batches"),
        read_page_history(spark, data_dir),
    )


def quote_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct quote keys and source pages per date, for Staging and pending batches."""
    staging_profile, batch_profile = (
        profile_keys(read_dataset(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("staged_quotes", "quote_batches")
    )
    return staging_profile.unionByName(batch_profile)


def staging_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot's row and page counts with its latest non-empty publish."""
    non_empty_publishes = read_dataset(spark, data_dir, "publish_log").filter(
        "expected_row_count > 0"
    )
    return audit_load(
        get_expected_snapshots(non_empty_publishes),
        read_dataset(spark, data_dir, "staged_quotes"),
    )


def verify_published_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify Staging and Mart counts and keys for each feed-day's latest publish, logging failures."""
    expected = get_expected_snapshots(read_dataset(spark, data_dir, "publish_log"))
    staging = read_dataset(spark, data_dir, "staged_quotes")
    mart = read_dataset(spark, data_dir, "mart_entries")
    verification = materialize(
        verify_snapshots(expected, staging, mart), "verification"
    )
    warn_on_findings(
        filter_unverified(verification), "published snapshots fail their verification"
    )
    return verification


def snapshot_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote keys that exist in Staging or the Mart, but not both."""
    return find_key_mismatches(
        read_dataset(spark, data_dir, "staged_quotes"),
        read_dataset(spark, data_dir, "mart_entries"),
    )


def staging_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published quotes whose source page no longer exists."""
    return find_orphaned_quotes(
        read_dataset(spark, data_dir, "staged_quotes"),
        read_page_history(spark, data_dir),
    )
