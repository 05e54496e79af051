"""Streaming jobs exposed as queries over a dataset directory.

Each query replays a dataset's full history through its job in several batches. The job stops after
each batch and resumes from its checkpoint for the next, as it does under a scheduler.
``state_partitions`` is the number of state store partitions and defaults to one per cluster core.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from quotelake.schemas import PAGE_KEY
from quotelake.session import override_setting
from quotelake.storage.datasets import DATASETS, read_dataset
from quotelake.storage.scratch import new_scratch_path
from quotelake.storage.tables import Lake
from quotelake.streaming import monitors
from quotelake.streaming.ingest import ingest_responses
from quotelake.streaming.publish import publish_arrivals
from quotelake.streaming.runner import (
    run_available_now,
    split_into_batches,
    read_landing,
)


def stream_raw_ingest(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Stream API responses into Raw and return the pages of every complete, valid run."""
    raw = Lake.in_scratch(spark).raw

    def build_monitor(responses: DataFrame, folder: str) -> monitors.Monitor:
        return monitors.Monitor(ingest_responses(responses, raw, folder), raw.read)

    pages = _replay(spark, data_dir, state_partitions, build_monitor, "api_responses")
    return pages.select(
        *PAGE_KEY,
        "fetch_id",
        "response_total_count",
        "returned_item_count",
        "collected_at",
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Stream Raw pages and return each run's progress and completion status."""
    return _replay(
        spark, data_dir, state_partitions, monitors.run_progress, "raw_pages"
    )


def stream_source_health(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Stream API responses and return hourly call, timeout and error counts."""
    return _replay(
        spark, data_dir, state_partitions, monitors.source_health, "api_responses"
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Stream typed quotes and return the latest quote per instrument."""
    return _replay(
        spark, data_dir, state_partitions, monitors.latest_quotes, "quote_batches"
    )


def stream_market_overview(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Stream published quotes and return daily market breadth, turnover and the most traded instrument."""
    return _replay(
        spark, data_dir, state_partitions, monitors.live_overview, "staged_quotes"
    )


def stream_page_reconciliation(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Stream typed quotes and pages, and reconcile each page's received and reported item counts."""
    return _replay(
        spark,
        data_dir,
        state_partitions,
        monitors.page_reconciliation,
        "quote_batches",
        "archived_pages",
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    state_partitions: int | None,
    job: Callable[..., monitors.Monitor],
    *datasets: str,
) -> DataFrame:
    folder = new_scratch_path(spark, "stream")
    landing_paths = {name: f"{folder}/landing/{name}" for name in datasets}
    for batches in zip(
        *(split_into_batches(read_dataset(spark, data_dir, name)) for name in datasets)
    ):
        for batch_df, path in zip(batches, landing_paths.values()):
            batch_df.write.mode("append").parquet(path)
        monitor = job(
            *(
                read_landing(spark, path, DATASETS[name])
                for name, path in landing_paths.items()
            ),
            folder,
        )
        with override_setting(
            spark,
            "spark.sql.shuffle.partitions",
            state_partitions or spark.sparkContext.defaultParallelism,
        ):
            run_available_now(monitor.writer)
    return monitor.read()
