"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Stored JSON compresses about 20x, so the default split size would leave cores idle.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quotelake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def override_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set ``key`` to ``value``, restoring the previous session setting on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != str(value):
            spark.conf.set(key, previous_value)


def use_default_setting(
    spark: SparkSession, key: str, value: object
) -> AbstractContextManager[None]:
    """Temporarily set ``key`` to ``value``, unless it is already set on the session."""
    return (
        override_setting(spark, key, value)
        if spark.conf.get(key, None) is None
        else nullcontext()
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit whole-stage codegen methods to a size that the JVM can JIT-compile.

    Casting and validating a quote generates an oversized method that otherwise runs three times slower.
    """
    return use_default_setting(spark, "spark.sql.codegen.hugeMethodLimit", 8000)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower AQE's minimum partition size to parallelize small inputs, e.g. when parsing or writing many files."""
    return use_default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


@contextmanager
def balance_file_splits(spark: SparkSession) -> Iterator[None]:
    """Balance stored JSON across tasks by size. With Spark's defaults, one task gets all the largest files."""
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with (
        use_default_setting(spark, max_bytes_key, RECOMMENDED_SETTINGS[max_bytes_key]),
        use_default_setting(spark, open_cost_key, RECOMMENDED_SETTINGS[open_cost_key]),
    ):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for every step to finish before returning or raising. Results are returned in step order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
