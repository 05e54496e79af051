"""Bulk-load quotes that are already typed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.skew import skew_semi_join
from quotelake.operators.winners import newest_runs
from quotelake.plans.publish_log import log_runs
from quotelake.plans.release import replace_snapshots
from quotelake.quality.batches import check_batches
from quotelake.schemas import RUN_KEY
from quotelake.storage.scratch import materialize
from quotelake.storage.tables import Lake


def load_batches(
    lake: Lake, batches: DataFrame, known_pages: DataFrame, *, rank: bool = True
) -> DataFrame:
    """Overwrite each feed-day's snapshot with its latest batch that meets all Staging constraints.

    One invalid or duplicate row rejects its whole batch. Without ``rank``, the Mart build is deferred
    and nothing is logged as published. Returns the read-back verification of the loaded snapshots.
    """
    rejected_runs = check_batches(batches, known_pages).select(*RUN_KEY)
    runs = batches.groupBy(*RUN_KEY).agg(
        *named_columns(
            run_at="max(transformed_at)",
            expected_row_count="count(*)",
            expected_page_count="count(DISTINCT source_response_id)",
        )
    )
    latest_runs = materialize(
        newest_runs(runs.join(rejected_runs, RUN_KEY, "left_anti")), "winners"
    )
    verification = replace_snapshots(
        lake, skew_semi_join(batches, latest_runs, RUN_KEY), latest_runs, rank=rank
    )
    if rank:
        loaded_runs = latest_runs.withColumnsRenamed(
            {"expected_page_count": "page_count", "expected_row_count": "item_count"}
        )
        log_runs(
            lake,
            loaded_runs,
            lake.publish_log.partitions_of(latest_runs),
            reinstate=True,
        )
    return verification
