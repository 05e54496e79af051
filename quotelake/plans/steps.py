"""The daily job split into steps that a scheduler can run and retry independently.

``collect_step``, ``publish_step`` and ``publish_log.verify_logged_publishes`` share state only
through the lake. Each step is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.ingest.responses import ParsedResponses
from quotelake.operators.skew import skew_semi_join
from quotelake.plans.collect import collect_runs
from quotelake.plans.publish import JudgedRuns, publish_judged, record_failures
from quotelake.quality.failures import collection_failures, inspection_failures
from quotelake.schemas import REQUESTED_DAY_KEY, RUN_KEY
from quotelake.storage.scratch import materialize
from quotelake.storage.tables import Lake


def collect_step(lake: Lake, responses: DataFrame | ParsedResponses) -> DataFrame:
    """Append valid runs to Raw, store their summaries and record failure causes. Return one row per run."""
    collection = collect_runs(lake.raw, responses)
    stored_runs = collection.runs.filter("status = 'stored'")
    lake.collected_runs.append(
        stored_runs.join(
            lake.collected_runs.read(collection.dates), RUN_KEY, "left_anti"
        )
    )
    record_failures(lake, collection_failures(collection.answers, collection.runs))
    return collection.runs


def publish_step(lake: Lake, dates: Sequence[date] | None = None) -> DataFrame:
    """Publish and log the collected runs for ``dates`` (default: all) without calling the source.

    Skips runs the lake has already logged, and non-empty runs older than the current snapshot.
    """
    logged_runs = lake.publish_log.read(dates).filter("run_at IS NOT NULL")
    logged_runs = logged_runs.withColumnRenamed("base_date", "requested_base_date")
    snapshots = logged_runs.filter("expected_row_count > 0").groupBy(*REQUESTED_DAY_KEY)
    pending_runs = materialize(
        lake.collected_runs.read(dates)
        .join(logged_runs, RUN_KEY, "left_anti")
        .join(
            snapshots.agg(*named_columns(newest="max(struct(run_at, run_id))")),
            REQUESTED_DAY_KEY,
            "left",
        )
        .filter("raw_item_count = 0 OR (struct(run_at, run_id) < newest) IS NOT TRUE")
        .selectExpr(*RUN_KEY, "run_at", "'stored' AS status"),
        "due-runs",
    )
    runs = JudgedRuns.after_collecting(
        pending_runs,
        skew_semi_join(
            lake.raw.read(lake.raw.partitions_of(pending_runs)), pending_runs, RUN_KEY
        ),
    )
    if runs.any_failed:
        record_failures(lake, inspection_failures(runs.inspection, runs.rows))
    return publish_judged(lake, runs)
