"""The publish log, which tracks the latest run published per feed-day for verification and restarts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.skew import get_latest_per_key
from quotelake.quality.snapshots import require_verified, verify_snapshots
from quotelake.schemas import FEED_DAY_KEY
from quotelake.storage.ids import DatedIds
from quotelake.storage.tables import Lake

_ENTRY_ORDER = ["published_at", "publish_id"]
_LOGGED_RUN_KEY = [*FEED_DAY_KEY, "run_id"]


def import_publish_log(lake: Lake, entries: DataFrame) -> None:
    """Import external log entries without modifying them."""
    DatedIds(lake.publish_log).import_rows(entries.selectExpr("*", "NULL AS run_at"))


def log_runs(
    lake: Lake, runs: DataFrame, dates: Sequence[date], *, reinstate: bool = False
) -> None:
    """Log runs for ``dates`` that are in both Staging and the Mart, or were empty; oldest first per feed-day.

    Each run is logged once. With ``reinstate``, it is logged again if another run has superseded it.
    """
    existing_entries = lake.publish_log.read(dates)
    new_entries = runs.selectExpr(
        "feed_id",
        "requested_base_date AS base_date",
        "run_id",
        "run_at",
        "page_count AS expected_page_count",
        "item_count AS expected_row_count",
    ).join(
        _get_current_entries(existing_entries) if reinstate else existing_entries,
        _LOGGED_RUN_KEY,
        "left_anti",
    )
    offset_expr = (
        "row_number() OVER (PARTITION BY feed_id, base_date ORDER BY run_at, run_id)"
    )
    timestamped = new_entries.select(
        "*",
        *named_columns(
            published_at=f"timestampadd(MICROSECOND, {offset_expr}, current_timestamp())"
        ),
    )
    entries_with_ids, row_counts = DatedIds(lake.publish_log).assign(
        timestamped, _LOGGED_RUN_KEY, dates
    )
    if row_counts:
        lake.publish_log.append(entries_with_ids)


def verify_logged_publishes(
    lake: Lake, dates: Sequence[date] | None = None
) -> DataFrame:
    """Verify this lake's own log entries for ``dates`` (default: all) by re-reading Staging and the Mart.

    Superseded entries keep their previous result. Results are written first, and an error is then
    raised if any verification failed.
    """
    entries = _get_current_entries(
        lake.publish_log.read(dates).filter("run_at IS NOT NULL")
    )
    dates = lake.publish_log.partitions_of(entries)
    expected = entries.selectExpr(
        *_LOGGED_RUN_KEY, "CAST(expected_row_count AS bigint) AS expected_row_count"
    )
    new_results = verify_snapshots(
        expected, lake.staging.read(dates), lake.mart.read(dates)
    )
    retained_results = lake.verifications.read_for_update(dates).join(
        expected, _LOGGED_RUN_KEY, "left_anti"
    )
    lake.verifications.rewrite(retained_results.unionByName(new_results), dates)
    stored_results = lake.verifications.read(dates).join(
        expected, _LOGGED_RUN_KEY, "left_semi"
    )
    require_verified(stored_results)
    return stored_results


def _get_current_entries(entries: DataFrame) -> DataFrame:
    """Return the entries for each feed-day's current snapshot and for empty runs, which overwrite nothing."""
    snapshots = get_latest_per_key(
        entries.filter("expected_row_count > 0"), FEED_DAY_KEY, _ENTRY_ORDER
    )
    return snapshots.unionByName(entries.filter("expected_row_count = 0"))
