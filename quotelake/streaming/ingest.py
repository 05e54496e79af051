"""Streaming ingestion of API responses into Raw."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quotelake.ingest.responses import (
    summarize_calls,
    get_earliest_calls,
    validate_collection_runs,
    get_storable_pages,
)
from quotelake.operators.skew import skew_semi_join
from quotelake.plans.collect import CALL_KEY, as_raw_rows
from quotelake.schemas import PAGE_KEY, RUN_KEY
from quotelake.storage.scratch import materialize
from quotelake.storage.tables import Table
from quotelake.streaming.runner import for_each_batch


def ingest_responses(
    responses: DataFrame, raw: Table, state_dir: str
) -> DataStreamWriter:
    """Write each run to Raw once all its pages have arrived and passed validation.

    Each response is parsed once, on arrival. Its summary is stored in a table under ``state_dir``,
    and its body is buffered in another until the page is in Raw: payloads are too large for the state
    store, and a run may be too large for one key. A page's earliest response takes precedence even
    if it arrives last, so a late response can replace a stored page or retract its run.
    """
    summaries = summarize_calls(responses, "fetch_id", "body")
    calls, pending = (
        Table(
            raw.spark,
            f"{state_dir}/{name}",
            dict(summaries.select(*columns).dtypes),
            "requested_base_date",
        )
        for name, columns in [
            ("calls", [*PAGE_KEY, "call"]),
            ("waiting", [*CALL_KEY, "body"]),
        ]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # A replayed batch appends duplicate summaries. This is safe because only each page's earliest response is used.
        dates = calls.append(batch_df).partitions
        affected_runs = materialize(batch_df.select(*RUN_KEY).distinct(), "touched")
        earliest_calls = get_earliest_calls(
            skew_semi_join(calls.read(dates), affected_runs, RUN_KEY)
        )
        valid_pages = materialize(
            get_storable_pages(
                earliest_calls, validate_collection_runs(earliest_calls)
            ),
            "storable",
        )
        _retract_stale_pages(raw, pending, affected_runs, valid_pages, dates)

        successful_responses = batch_df.filter("call.outcome = 'ok'").select(
            *pending.schema
        )
        bodies = pending.read_for_update(dates).unionByName(successful_responses)
        missing_pages = valid_pages.join(raw.read(dates), PAGE_KEY, "left_anti")
        raw.append(as_raw_rows(raw, missing_pages, dates, bodies), clustered=True)
        pending.rewrite(bodies.join(valid_pages, CALL_KEY, "left_anti"), dates)

    return for_each_batch(summaries, f"{state_dir}/checkpoint", process_batch)


def _retract_stale_pages(
    raw: Table,
    pending: Table,
    runs: DataFrame,
    valid_pages: DataFrame,
    dates: list[date],
) -> None:
    """Move pages of ``runs`` that are not in ``valid_pages`` from Raw back to ``pending``. Imported pages are retained."""

    def find_stale_pages(pages: DataFrame) -> DataFrame:
        return skew_semi_join(pages.filter("fetch_id IS NOT NULL"), runs, RUN_KEY).join(
            valid_pages, CALL_KEY, "left_anti"
        )

    if dates := raw.partitions_of(find_stale_pages(raw.read_for_update(dates))):
        pages = raw.read(dates)
        pending.append(find_stale_pages(pages).withColumnRenamed("payload", "body"))
        raw.rewrite(
            pages.join(
                find_stale_pages(pages).select("response_id"),
                "response_id",
                "left_anti",
            ),
            dates,
        )
