"""Streaming jobs that incrementally maintain tables for dashboards and alerts.

Each job stores its table and checkpoint under ``folder``. Replaying a batch is idempotent,
and an interrupted write loses no data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quotelake.functions import first_matching_label, named_columns
from quotelake.functions.prices import BREADTH_AGGREGATES
from quotelake.functions.text import is_blank
from quotelake.ingest.pages import HAS_SUCCESS_CODE
from quotelake.ingest.responses import OUTCOMES, classify_responses
from quotelake.operators.skew import (
    skew_semi_join,
    get_earliest_per_key,
    get_latest_per_key,
)
from quotelake.schemas import INSTRUMENT_KEY, PAGE_KEY, RUN_KEY
from quotelake.storage.scratch import materialize
from quotelake.storage.tables import Table
from quotelake.streaming.runner import for_each_batch

FEEDS_PER_PARTITION = 256

_SECONDS_PER_FOUR_WEEKS = 28 * 24 * 3600


class Monitor(NamedTuple):
    """A stream writer that maintains a table, and a function that reads that table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def source_health(responses: DataFrame, folder: str) -> Monitor:
    """Count calls per UTC hour by outcome, ignoring duplicates however late they arrive.

    Deduplication uses a stateful aggregation, which unlike ``dropDuplicates`` combines duplicates
    before the shuffle. Each hourly row records the last batch id applied to prevent double counting.
    """
    # In a stream, current_timestamp() is the batch timestamp and stays the same on replay.
    new_calls = (
        classify_responses(responses)
        .selectExpr(
            "fetch_id", "fetched_at", "outcome", "current_timestamp() AS batch_time"
        )
        .groupBy("fetch_id", "fetched_at", "outcome")
        .agg(*named_columns(is_new="min(batch_time) = max(batch_time)"))
        .filter("is_new")
    )
    count_exprs = {
        "call_count": "count(*)",
        **{f"{name}_count": f"count_if(outcome = '{name}')" for name in OUTCOMES},
    }
    schema = {
        "window_start": "timestamp",
        **dict.fromkeys(count_exprs, "bigint"),
        "batch_id": "bigint",
    }
    partition_expr = f"unix_seconds(window_start) DIV {_SECONDS_PER_FOUR_WEEKS}"
    table = Table(
        responses.sparkSession,
        f"{folder}/table",
        schema,
        "part",
        derived_from=partition_expr,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = F.window("fetched_at", "1 hour")["start"].alias("window_start")
        batch_counts = batch_df.groupBy(window_start).agg(
            *named_columns(**count_exprs, batch_id=f"{batch_id}L")
        )
        partitions = table.partitions_of(batch_counts)
        stored_counts = table.read_for_update(partitions)
        merged = stored_counts.unionByName(
            batch_counts.join(stored_counts, ["window_start", "batch_id"], "left_anti")
        )
        sum_exprs = {name: f"sum({name})" for name in count_exprs}
        table.rewrite(
            merged.groupBy("window_start").agg(
                *named_columns(**sum_exprs, batch_id="max(batch_id)")
            ),
            partitions,
        )

    writer = for_each_batch(new_calls, f"{folder}/checkpoint", process_batch, "update")
    return Monitor(writer, lambda: table.read().drop("batch_id"))


def latest_quotes(
    quote_batches: DataFrame,
    folder: str,
    feeds_per_partition: int = FEEDS_PER_PARTITION,
) -> Monitor:
    """Maintain the latest quote per instrument. A restatement of an older date never replaces a newer quote.

    The table is partitioned by feed id range, and each batch rewrites only the affected ranges.
    """
    valid_quotes = quote_batches.filter(
        f"NOT {is_blank('isin_code')} AND base_date = requested_base_date AND close_price >= 0 AND trading_volume >= 0"
    )
    order_cols = [
        "base_date",
        "transformed_at",
        "run_id",
        "close_price",
        "trading_volume",
    ]
    latest = get_latest_per_key(
        valid_quotes.select(*INSTRUMENT_KEY, *order_cols), INSTRUMENT_KEY, order_cols
    ).selectExpr(
        *INSTRUMENT_KEY,
        "base_date",
        "close_price",
        "trading_volume",
        "run_id",
        "transformed_at",
    )
    return _build_upsert_monitor(
        latest, INSTRUMENT_KEY, folder, f"feed_id DIV {feeds_per_partition}"
    )


def live_overview(quotes: DataFrame, folder: str) -> Monitor:
    """Maintain daily market breadth, turnover and the most traded instrument. State is one row per date."""
    overview = (
        quotes.groupBy("base_date")
        .agg(
            *named_columns(
                **BREADTH_AGGREGATES,
                leader="min(struct(-trading_value, feed_id, isin_code))",
            )
        )
        .selectExpr(
            "base_date",
            *BREADTH_AGGREGATES,
            "leader.feed_id AS leader_feed_id",
            "leader.isin_code AS leader_isin_code",
        )
    )
    return _build_upsert_monitor(overview, ["base_date"], folder, "year(base_date)")


def run_progress(raw: DataFrame, folder: str) -> Monitor:
    """Track each run's page count, item count and completion status.

    An earlier version of any page may arrive late, so every page must be retained. That state is an
    append-only table that tolerates replayed pages. Each batch reads only the affected date
    partitions and recomputes only the affected runs.
    """
    metadata_cols = [
        "collected_at",
        "response_id",
        "returned_item_count",
        "response_total_count",
    ]
    valid_pages = raw.filter(f"{HAS_SUCCESS_CODE} AND page_no >= 1").select(
        *PAGE_KEY, *metadata_cols
    )
    page_history = Table(
        raw.sparkSession,
        f"{folder}/pages",
        dict(valid_pages.dtypes),
        "requested_base_date",
    )
    progress = Table(
        raw.sparkSession,
        f"{folder}/table",
        dict(_aggregate_run_progress(valid_pages).dtypes),
        "requested_base_date",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        dates = page_history.append(batch_df).partitions
        pages = skew_semi_join(
            page_history.read(dates), batch_df.select(*RUN_KEY).distinct(), RUN_KEY
        )
        progress.upsert(
            materialize(_aggregate_run_progress(pages), "progress"), RUN_KEY
        )

    return Monitor(
        for_each_batch(valid_pages, f"{folder}/checkpoint", process_batch),
        progress.read,
    )


def page_reconciliation(quotes: DataFrame, pages: DataFrame, folder: str) -> Monitor:
    """Reconcile the number of quotes received from each page with its reported item count.

    The streams are unioned and aggregated, keeping two counts per page in state; a stream-stream join
    would retain every quote. A page changes only a few times while the table grows without bound, so
    changes use LSM-style compaction, with levels merged on a binary-counter schedule. After n batches
    a row has been rewritten at most log2(n) times, and reads select each page's latest row from
    O(log n) levels.
    """
    key_cols = ["source_response_id"]
    received = quotes.filter("source_response_id IS NOT NULL").selectExpr(
        *key_cols, "1 AS quotes", "NULL AS promised"
    )
    expected = pages.selectExpr("response_id", "0", "returned_item_count")
    status_expr = first_matching_label(
        [
            ("no_page", "returned_item_count IS NULL"),
            ("short", "quote_count < returned_item_count"),
            ("surplus", "quote_count > returned_item_count"),
        ],
        "matched",
    )
    reconciled = (
        received.union(expected)
        .groupBy(*key_cols)
        .agg(
            *named_columns(
                quote_count="sum(quotes)", returned_item_count="max(promised)"
            )
        )
        .filter("quote_count > 0")
        .select("*", *named_columns(state=status_expr))
    )
    schema = dict(reconciled.dtypes, batch_id="bigint", level="int")
    changelog = Table(quotes.sparkSession, f"{folder}/table", schema, "level")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        levels = range((batch_id ^ (batch_id + 1)).bit_length())
        stored = changelog.read_for_update(levels).drop("level")
        merged = get_latest_per_key(
            stored.unionByName(batch_df.withColumn("batch_id", F.lit(batch_id))),
            key_cols,
            ["batch_id"],
        )
        changelog.rewrite(merged.withColumn("level", F.lit(levels[-1])), levels)

    def read_latest() -> DataFrame:
        return get_latest_per_key(changelog.read(), key_cols, ["batch_id"]).drop(
            "batch_id", "level"
        )

    return Monitor(
        for_each_batch(reconciled, f"{folder}/checkpoint", process_batch, "update"),
        read_latest,
    )


def _aggregate_run_progress(pages: DataFrame) -> DataFrame:
    deduplicated_pages = get_earliest_per_key(
        pages, PAGE_KEY, ["collected_at", "response_id"]
    )
    totals = deduplicated_pages.groupBy(*RUN_KEY).agg(
        *named_columns(
            pages_seen="count(*)",
            items_seen="sum(coalesce(returned_item_count, 0))",
            items_expected="max(IF(page_no = 1, response_total_count, NULL))",
            last_page_at="max(collected_at)",
            last_page_no="max(page_no)",
        )
    )
    is_complete = "last_page_no = pages_seen AND items_seen <=> items_expected"
    return totals.select("*", *named_columns(is_complete=is_complete)).drop(
        "last_page_no"
    )


def _build_upsert_monitor(
    agg_df: DataFrame, key_cols: Sequence[str], folder: str, partition_expr: str
) -> Monitor:
    table = Table(
        agg_df.sparkSession,
        f"{folder}/table",
        dict(agg_df.dtypes),
        "part",
        derived_from=partition_expr,
    )
    writer = for_each_batch(
        agg_df,
        f"{folder}/checkpoint",
        lambda batch_df, _: table.upsert(batch_df, key_cols),
        "update",
    )
    return Monitor(writer, table.read)
