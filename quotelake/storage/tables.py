"""Partitioned Parquet tables and the data lake's Raw, Staging and Mart layers."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions import named_columns
from quotelake.session import use_default_setting, use_small_partitions
from quotelake.storage import aside, files
from quotelake.storage.scratch import new_scratch_path, write_once

Partition = date | int

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class WriteResult(NamedTuple):
    """Row count and partition values observed during a write."""

    row_count: int
    partitions: list[Partition]


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table partitioned by a date or an integer.

    ``partition`` is either a schema column or an extra column computed from the ``derived_from``
    expression. The schema's first column must be non-null. Updates use Spark's dynamic partition
    overwrite, which swaps a partition's files only after every task has succeeded and leaves all
    other partitions unchanged.
    """

    spark: SparkSession
    path: str
    schema: schemas.Schema
    partition: str
    derived_from: str | None = None

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return files.path_exists(self.spark, f"{self.path}/{self.partition}=*")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only those directories are listed and read."""
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = files.glob_paths(
                self.spark,
                f"{self.path}/{self.partition}={{{','.join(map(str, partitions))}}}",
            )
        if not paths:
            return self._null_row().limit(0)
        reader = self.spark.read.schema(schemas.to_ddl(self.schema)).option(
            "basePath", self.path
        )
        with use_default_setting(
            self.spark,
            _LISTING_PARALLELISM_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            stored_rows = reader.parquet(*paths)
        return stored_rows.filter(self._is_real_row).selectExpr(*self.schema)

    def read_for_update(
        self, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Recover any interrupted ``rewrite``, then ``read``. Intended for the table's writer."""
        self._finish_rewrite()
        return self.read(partitions)

    def as_sql(self) -> str:
        """Return a SQL query that reads the table's rows as of execution time."""
        columns = ", ".join(self._typed_columns)
        return f"SELECT {columns} FROM parquet.`{self.path.replace('`', '``')}` WHERE {self._is_real_row}"

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the sorted, distinct partition values of ``rows``. The result is small regardless of row count."""
        return sorted(
            value
            for (value,) in rows.selectExpr(self.derived_from or self.partition)
            .distinct()
            .collect()
        )

    def append(self, rows: DataFrame, *, clustered: bool = False) -> WriteResult:
        """Append rows without modifying existing ones."""
        self._finish_rewrite()
        return self._write(self._laid_out(rows, clustered), "append")

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] = (),
        *,
        clustered: bool = False,
    ) -> WriteResult:
        """Overwrite every partition present in ``rows``.

        Any of ``partitions`` that receive no rows are truncated. Spark only overwrites partitions
        it writes to, so each of these gets one all-null placeholder row, which ``read`` filters out.
        Rows that are already ``clustered`` by partition are written without a shuffle.
        """
        self._finish_rewrite()
        return self._overwrite(self._laid_out(rows, clustered), partitions)

    def rewrite(
        self, rows: DataFrame, partitions: Collection[Partition]
    ) -> WriteResult:
        """Safely overwrite partitions with rows derived from those same partitions.

        Such rows cannot be recomputed, so a write-ahead copy is saved first. If the job is interrupted
        during the partition swap, the next write or ``read_for_update`` recovers from that copy.
        """
        self._finish_rewrite()
        if not partitions:
            return WriteResult(0, [])
        folder = files.ManagedFolder(self.spark, self._rewrites, "rewrite")
        content = self._laid_out(rows, clustered=False).unionByName(
            self._placeholders(partitions)
        )
        write_ahead_copy = write_once(content, f"{folder.path}/rows")
        aside.mark_approved(self.spark, folder.path)
        result = self._overwrite(write_ahead_copy.filter(self._is_real_row), partitions)
        aside.discard_copy(folder)
        return result

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> WriteResult:
        """Insert or replace rows by key, rewriting only the affected partitions.

        ``rows`` is evaluated several times, and the key must determine the partition.
        """
        partitions = self.partitions_of(rows)
        unchanged_rows = self.read_for_update(partitions).join(
            rows.select(*key_cols), list(key_cols), "left_anti"
        )
        return self.rewrite(
            unchanged_rows.unionByName(rows.selectExpr(*self.schema)), partitions
        )

    @property
    def _rewrites(self) -> str:
        return f"{self.path}-rewrites"

    @property
    def _is_real_row(self) -> str:
        return f"{next(iter(self.schema))} IS NOT NULL"

    @property
    def _typed_columns(self) -> list[str]:
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.schema.items()
        ]

    def _finish_rewrite(self) -> None:
        for copy_dir in aside.iter_pending_copies(self.spark, self._rewrites):
            write_ahead_copy = self.spark.read.parquet(f"{copy_dir}/rows")
            partitions = [
                value
                for (value,) in write_ahead_copy.select(self.partition)
                .distinct()
                .collect()
            ]
            self._overwrite(write_ahead_copy.filter(self._is_real_row), partitions)

    def _overwrite(
        self, prepared_rows: DataFrame, partitions: Collection[Partition]
    ) -> WriteResult:
        result = self._write(prepared_rows, "overwrite")
        if empty_partitions := set(partitions) - set(result.partitions):
            self._write(self._placeholders(empty_partitions), "overwrite")
        return result

    def _placeholders(self, partitions: Collection[Partition]) -> DataFrame:
        return self._null_row().withColumn(
            self.partition, F.explode(F.lit(sorted(partitions)))
        )

    def _laid_out(self, rows: DataFrame, clustered: bool) -> DataFrame:
        """Cast rows to the schema, add any derived partition column, and rebalance unless ``clustered``.

        Rebalancing produces one file for a small partition and splits a large one across tasks.
        """
        rows = rows.selectExpr(*self._typed_columns)
        if self.derived_from:
            rows = rows.withColumn(self.partition, F.expr(self.derived_from))
        return rows if clustered else rows.hint("rebalance", self.partition)

    def _null_row(self) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.schema.items()
        )
        return self.spark.sql(f"SELECT {null_columns}")

    def _write(self, rows: DataFrame, mode: str) -> WriteResult:
        metrics = Observation()
        observed = rows.observe(
            metrics,
            *named_columns(
                row_count="count(*)", partitions=f"collect_set({self.partition})"
            ),
        )
        writer = (
            observed.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition)
        )
        with use_small_partitions(self.spark):
            writer.parquet(self.path)
        return WriteResult(**metrics.get)


@dataclass(frozen=True)
class Lake:
    """The three data layers and job metadata tables under one root. Each table is created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in scratch space, for running a job without modifying a real one."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @property
    def raw(self) -> Table:
        """All pages of valid collection runs, with their full payloads."""
        return Table(
            self.spark, f"{self.root}/raw", schemas.COLLECTED_RAW, "requested_base_date"
        )

    @property
    def staging(self) -> Table:
        """One typed quote per feed, date and instrument."""
        return Table(self.spark, f"{self.root}/staging", schemas.STAGING, "base_date")

    @property
    def mart(self) -> Table:
        """Staging quotes enriched with intraday metrics and daily ranks."""
        return Table(self.spark, f"{self.root}/mart", schemas.MART, "base_date")

    @property
    def collected_runs(self) -> Table:
        """A summary of each run that the collect step wrote to Raw, read by the publish step."""
        return Table(
            self.spark,
            f"{self.root}/collected_runs",
            schemas.RUN_SUMMARY,
            "requested_base_date",
        )

    @property
    def failures(self) -> Table:
        """The failure reason for each failed run, whether or not it reached Raw."""
        schema = {**schemas.RUN_FAILURE, "failed_at": "timestamp"}
        return Table(self.spark, f"{self.root}/failures", schema, "requested_base_date")

    @property
    def publish_log(self) -> Table:
        """One entry per published run or valid empty run."""
        return Table(
            self.spark,
            f"{self.root}/publish_log",
            schemas.STORED_PUBLISH_LOG,
            "base_date",
        )

    @property
    def verifications(self) -> Table:
        """The latest standalone verification result for each logged run."""
        return Table(
            self.spark, f"{self.root}/verifications", schemas.VERIFICATION, "base_date"
        )
