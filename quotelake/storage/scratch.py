"""Intermediate tables in the cluster's shared checkpoint directory.

Results used by several steps are materialized there once. Unlike cached data, they survive executor
loss and give downstream queries column pruning and accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from quotelake.functions import named_columns
from quotelake.session import limit_codegen_method_size
from quotelake.storage.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quotelake-", ignore_cleanup_errors=True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file://{_local_temp_root().name}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for scratch data."""
    return _new_managed_folder(spark, label).path


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    with limit_codegen_method_size(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and return that table."""
    return write_once(df, new_scratch_path(df.sparkSession, label))


def materialize_with_metrics(
    df: DataFrame, label: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and also return small ``aggregates``, observed during the write without an extra job."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *named_columns(**aggregates)), label),
        observation.get,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch tables in a new directory and delete it on successful exit.

    DataFrames that read those tables must be consumed inside the block. On error the directory is
    retained, so the findings of a failed audit can still be read.
    """
    folder = _new_managed_folder(spark, "scope")
    token = _active_scope.set(folder.path)
    try:
        yield
    finally:
        _active_scope.reset(token)
    folder.remove()


def _new_managed_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(
        spark, _active_scope.get() or get_checkpoint_root(spark), label
    )
