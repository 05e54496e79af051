"""Reconciliation of stored snapshots against expected counts, each other and Raw.

Count checks start from the expected feed-days because a missing snapshot has no rows to aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions import first_matching_label, named_columns
from quotelake.operators.gate import raise_on_findings
from quotelake.operators.skew import skew_join, skew_semi_join, get_latest_per_key
from quotelake.schemas import COPIED_TO_MART, FEED_DAY_KEY, QUOTE_KEY
from quotelake.storage.scratch import materialize

IS_UNVERIFIED = "verification_status NOT IN ('verified', 'skipped_empty_source')"


def get_expected_snapshots(publish_log: DataFrame) -> DataFrame:
    """Return the expected row and page counts from each feed-day's latest logged publish."""
    return get_latest_per_key(
        publish_log, FEED_DAY_KEY, ["published_at", "publish_id"]
    ).select(
        *FEED_DAY_KEY,
        "run_id",
        *named_columns(
            expected_row_count="CAST(expected_row_count AS bigint)",
            expected_page_count="CAST(expected_page_count AS bigint)",
        ),
    )


def audit_load(expected: DataFrame, staging: DataFrame) -> DataFrame:
    """Check each expected snapshot's row count, ISIN uniqueness and source page count in Staging."""
    count_aggs = {
        "row_count": "count(*)",
        "unique_isin_count": "count(DISTINCT isin_code)",
        "source_page_count": "count(DISTINCT source_response_id)",
    }
    verdict = first_matching_label(
        [
            ("row_count_mismatch", "row_count != expected_row_count"),
            ("duplicate_isin", "unique_isin_count != row_count"),
            ("page_count_mismatch", "source_page_count != expected_page_count"),
        ],
        "ok",
    )
    return (
        expected.select(*FEED_DAY_KEY, "expected_row_count", "expected_page_count")
        .join(
            staging.groupBy(*FEED_DAY_KEY).agg(*named_columns(**count_aggs)),
            FEED_DAY_KEY,
            "left",
        )
        .fillna(0, list(count_aggs))
        .select("*", *named_columns(verdict=verdict))
    )


def verify_snapshots(
    expected: DataFrame, staging: DataFrame, mart: DataFrame
) -> DataFrame:
    """Check that Staging and the Mart have the expected row count and matching keys for each snapshot.

    An empty run is a no-op, so any rows already stored for its feed-day are ignored.
    """
    actual_counts = (
        _count_keys_per_table(staging, mart)
        .groupBy(*FEED_DAY_KEY)
        .agg(
            *named_columns(
                staged="sum(staged)",
                ranked="sum(ranked)",
                unmatched="count_if(staged = 0 OR ranked = 0)",
            )
        )
    )
    status = first_matching_label(
        [
            ("skipped_empty_source", "expected_row_count = 0"),
            ("staging_count_mismatch", "staging_row_count != expected_row_count"),
            ("mart_count_mismatch", "mart_row_count != expected_row_count"),
            ("key_mismatch", "key_mismatch_count > 0"),
        ],
        "verified",
    )
    comparison = expected.join(actual_counts, FEED_DAY_KEY, "left").select(
        *FEED_DAY_KEY,
        "run_id",
        "expected_row_count",
        *named_columns(
            staging_row_count="IF(expected_row_count = 0, 0, coalesce(staged, 0))",
            mart_row_count="IF(expected_row_count = 0, 0, coalesce(ranked, 0))",
            key_mismatch_count="IF(expected_row_count = 0, NULL, coalesce(unmatched, 0))",
        ),
    )
    return comparison.select("*", *named_columns(verification_status=status))


def filter_unverified(verification: DataFrame) -> DataFrame:
    """Return the feed-days that failed verification."""
    return verification.filter(IS_UNVERIFIED)


def require_verified(verification: DataFrame) -> None:
    """Raise a quality error containing every feed-day that failed verification, if any did."""
    raise_on_findings(
        filter_unverified(verification), "published snapshots fail their verification"
    )


def find_key_mismatches(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the quote keys found in only one table, and whether the other is missing the whole snapshot."""
    unmatched_keys = _count_keys_per_table(staging, mart).filter(
        "staged = 0 OR ranked = 0"
    )
    snapshots = (
        _union_tagged_keys(staging, mart)
        .groupBy(*FEED_DAY_KEY)
        .agg(*named_columns(whole_snapshot="max(staged) = 0 OR max(ranked) = 0"))
    )
    side = "IF(ranked = 0, 'staging_only', 'mart_only') AS side"
    return skew_join(unmatched_keys, snapshots, FEED_DAY_KEY).selectExpr(
        *QUOTE_KEY, side, "whole_snapshot"
    )


def find_inconsistent_dates(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the dates where the Mart differs from Staging, with counts of missing, extra and stale rows.

    A complete publish leaves ``calculated_at`` equal to ``processed_at``, so a Mart row from an
    earlier publish is stale even if its prices match.
    """
    copied_columns = ", ".join(
        column for column in COPIED_TO_MART if column not in QUOTE_KEY
    )
    staging_rows = staging.selectExpr(
        *QUOTE_KEY, f"struct({copied_columns}, processed_at AS stamp) AS staged"
    )
    mart_rows = mart.selectExpr(
        *QUOTE_KEY, f"struct({copied_columns}, calculated_at AS stamp) AS ranked"
    )
    return (
        staging_rows.join(mart_rows, QUOTE_KEY, "full")
        .groupBy("base_date")
        .agg(
            *named_columns(
                missing_count="count_if(ranked IS NULL)",
                extra_count="count_if(staged IS NULL)",
                stale_count="count_if(staged != ranked)",
                rows_before="count(ranked)",
            )
        )
        .filter("missing_count + extra_count + stale_count > 0")
    )


def find_orphaned_quotes(staging: DataFrame, known_pages: DataFrame) -> DataFrame:
    """Return the quotes whose source page no longer exists.

    Only distinct page ids are joined to Raw. As long as few pages are missing, no quotes are shuffled.
    """
    join_key = ["source_response_id"]
    missing_pages = (
        staging.select(*join_key)
        .distinct()
        .join(known_pages.select("response_id").toDF(*join_key), join_key, "left_anti")
    )
    return skew_semi_join(
        staging, materialize(missing_pages, "lost-pages"), join_key
    ).select(*QUOTE_KEY, *join_key)


def find_key_violations(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the quote keys not found exactly once in each table, with ``staged`` and ``ranked`` row counts."""
    return _count_keys_per_table(staging, mart).filter("staged != 1 OR ranked != 1")


def _count_keys_per_table(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Count rows per quote key in each table. Acts as a full outer join that also counts duplicate keys."""
    return (
        _union_tagged_keys(staging, mart)
        .groupBy(*QUOTE_KEY)
        .agg(*named_columns(staged="sum(staged)", ranked="sum(ranked)"))
    )


def _union_tagged_keys(staging: DataFrame, mart: DataFrame) -> DataFrame:
    staging_keys = staging.selectExpr(*QUOTE_KEY, "1 AS staged", "0 AS ranked")
    return staging_keys.unionByName(
        mart.selectExpr(*QUOTE_KEY, "0 AS staged", "1 AS ranked")
    )
