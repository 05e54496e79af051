"""Readers for the input datasets, each a ``<name>.parquet`` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas

DATASETS = {
    "api_responses": schemas.RESPONSE,
    "raw_pages": schemas.RAW,
    "archived_pages": schemas.PAGE_METADATA,
    "quote_batches": schemas.QUOTE_BATCH,
    "staged_quotes": schemas.STAGING,
    "mart_entries": schemas.MART_ENTRY,
    "publish_log": schemas.PUBLISH_LOG,
    "refresh_triggers": schemas.REFRESH_TRIGGER,
    "backfill_requests": schemas.BACKFILL_REQUEST,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(schemas.to_ddl(DATASETS[name])).parquet(
        _dataset_path(data_dir, name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a dataset with an inferred schema for audits, where a declared schema would hide missing columns."""
    return spark.read.parquet(_dataset_path(data_dir, name))


def read_page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metadata of all archived and current pages without scanning payloads."""
    current_pages = read_dataset(spark, data_dir, "raw_pages").drop("payload")
    return read_dataset(spark, data_dir, "archived_pages").unionByName(current_pages)


def _dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
