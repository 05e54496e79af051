"""Replace snapshots in both Staging and the Mart using write-audit-publish.

Two Parquet tables cannot be updated in one transaction, so the new data for every affected date is
first written to a separate release folder and audited there. A failed audit leaves both tables
unchanged. An approved release is then copied into both tables. The copy is idempotent, so a job
interrupted at any point during it can be recovered from the stored release alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from quotelake.errors import DataQualityError
from quotelake.operators.daily_rankings import build_mart_rows
from quotelake.operators.gate import raise_on_findings
from quotelake.operators.skew import skew_semi_join, find_oversized_dates
from quotelake.quality.mart import audit_mart
from quotelake.quality.snapshots import (
    IS_UNVERIFIED,
    audit_load,
    require_verified,
    verify_snapshots,
)
from quotelake.schemas import FEED_DAY_KEY, SOURCED_QUOTE
from quotelake.session import run_concurrently, use_small_partitions
from quotelake.storage import aside, files
from quotelake.storage.scratch import materialize, materialize_with_metrics, write_once
from quotelake.storage.tables import Lake

SNAPSHOT_COLUMNS = [
    *FEED_DAY_KEY,
    "run_id",
    "expected_row_count",
    "expected_page_count",
]


@dataclass(frozen=True)
class Release:
    """The full replacement data for ``dates``, clustered by date, and the ``snapshots`` being replaced."""

    lake: Lake
    rows: DataFrame
    snapshots: DataFrame
    dates: list[date]

    @property
    def has_rankings(self) -> bool:
        return "calculated_at" in self.rows.columns

    def write_staging(self) -> None:
        self.lake.staging.replace(self.rows, self.dates, clustered=True)

    def write_mart(self) -> None:
        self.lake.mart.replace(self.rows, self.dates, clustered=True)

    def write(self) -> None:
        steps = (
            [self.write_staging, self.write_mart]
            if self.has_rankings
            else [self.write_staging]
        )
        run_concurrently(self.lake.spark, *steps)


def replace_snapshots(
    lake: Lake, quotes: DataFrame, snapshots: DataFrame, *, rank: bool = True
) -> DataFrame:
    """Overwrite the feed-days in ``snapshots`` with ``quotes`` and verify the result.

    ``snapshots`` must contain ``SNAPSHOT_COLUMNS`` and is read several times. Other feeds' quotes on
    the affected dates are preserved and re-ranked. Other dates are not read or written. If ``rank``
    is false, only Staging is updated. Returns the verification result, or raises if verification fails.
    """
    dates = lake.staging.partitions_of(snapshots)
    write_snapshots(lake, quotes, snapshots, dates, rank=rank)
    return verify_stored_snapshots(lake, snapshots, dates, rank)


def write_snapshots(
    lake: Lake,
    quotes: DataFrame,
    snapshots: DataFrame,
    dates: list[date],
    *,
    rank: bool = True,
) -> None:
    """Like ``replace_snapshots``, but the caller supplies ``dates`` and runs ``verify_stored_snapshots``."""
    recover_interrupted_release(lake)
    if not dates:
        return
    folder = new_release_folder(lake)
    try:
        release = prepare_release(
            lake, folder.path, quotes, snapshots, dates, rank=rank
        )
    except DataQualityError as error:
        error.findings = error.findings and materialize(error.findings, "findings")
        aside.discard_copy(folder)
        raise
    release.write()
    aside.discard_copy(folder)


def new_release_folder(lake: Lake) -> files.ManagedFolder:
    """Return a new release folder under the path that later jobs scan during recovery."""
    return files.ManagedFolder(lake.spark, _get_releases_path(lake), "release")


def prepare_release(
    lake: Lake,
    folder: str,
    quotes: DataFrame,
    snapshots: DataFrame,
    dates: list[date],
    *,
    rank: bool = True,
) -> Release:
    """Write a release to ``folder``, audit the written data and approve it, without modifying any table."""
    retained_quotes = lake.staging.read(dates).join(
        snapshots.select(*FEED_DAY_KEY), FEED_DAY_KEY, "left_anti"
    )
    staging = retained_quotes.unionByName(
        quotes.selectExpr(*SOURCED_QUOTE, "current_timestamp() AS processed_at")
    )
    oversized_dates = find_oversized_dates(staging, "base_date") if rank else []
    release_df = (
        build_mart_rows(staging, oversized_dates)
        if rank
        else staging.hint("rebalance", "base_date")
    )
    with use_small_partitions(lake.spark):
        rows = write_once(release_df, f"{folder}/rows")
    steps = [
        lambda: write_once(snapshots.select(*SNAPSHOT_COLUMNS), f"{folder}/snapshots"),
        lambda: _require_loaded(
            audit_load(snapshots, skew_semi_join(rows, snapshots, FEED_DAY_KEY))
        ),
    ]
    if rank:
        steps.append(
            lambda: raise_on_findings(
                audit_mart(rows, staging, oversized_dates),
                "new rankings fail their audit",
            )
        )
    run_concurrently(lake.spark, *steps)
    aside.mark_approved(lake.spark, folder)
    return Release(lake, rows, snapshots, dates)


def recover_interrupted_release(lake: Lake) -> bool:
    """Publish and verify any approved release left by an interrupted job; return whether one was found.

    Every publish calls this first, so at most one release is ever pending.
    """
    recovered = []
    for folder in aside.iter_pending_copies(lake.spark, _get_releases_path(lake)):
        rows, snapshots = (
            lake.spark.read.parquet(f"{folder}/{subdir}")
            for subdir in ("rows", "snapshots")
        )
        recovered.append(
            Release(lake, rows, snapshots, lake.staging.partitions_of(snapshots))
        )
        recovered[-1].write()
    for release in recovered:
        verify_stored_snapshots(
            lake, release.snapshots, release.dates, release.has_rankings
        )
    return bool(recovered)


def verify_stored_snapshots(
    lake: Lake, snapshots: DataFrame, dates: list[date], has_rankings: bool = True
) -> DataFrame:
    """Re-read the tables and verify ``snapshots``. A failure raises but does not roll back the publish."""
    if not has_rankings:
        load_audit = audit_load(snapshots, lake.staging.read(dates))
        _require_loaded(load_audit)
        return load_audit
    staging, mart = run_concurrently(
        lake.spark, lambda: lake.staging.read(dates), lambda: lake.mart.read(dates)
    )
    results = verify_snapshots(
        snapshots,
        *(skew_semi_join(df, snapshots, FEED_DAY_KEY) for df in (staging, mart)),
    )
    verification, metrics = materialize_with_metrics(
        results, "verification", failed=f"count_if({IS_UNVERIFIED})"
    )
    if metrics["failed"]:
        require_verified(verification)
    return verification


def _require_loaded(load_audit: DataFrame) -> None:
    raise_on_findings(
        load_audit.filter("verdict != 'ok'"),
        "loaded snapshots do not match their input",
    )


def _get_releases_path(lake: Lake) -> str:
    return f"{lake.root}/releases"
