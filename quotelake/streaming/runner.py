"""Helpers for streaming from landing directories, processing micro-batches and replaying history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quotelake.schemas import Schema, to_ddl
from quotelake.storage.scratch import new_scratch_path, scratch_scope

DEFAULT_REPLAY_BATCHES = 3


def read_landing(
    spark: SparkSession, path: str, schema: Schema, **options: str
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream with a declared schema."""
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(path)


def for_each_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its id to ``handler``.

    An interrupted batch is replayed on restart, so ``handler`` must be idempotent. The batch is
    materialized to a scratch table, so it can be read repeatedly while state is updated only once.
    Any scratch data the handler writes is deleted after the batch.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            # Read with the outer session, since the micro-batch session may have adaptive query execution disabled.
            handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(
    df: DataFrame, count: int = DEFAULT_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a stored table into ``count`` batches for incremental replay through a stream.

    Each row is assigned to exactly one batch by its hash, regardless of run or time.
    """
    return [
        df.filter(f"pmod(xxhash64(*), {count}) = {bucket}") for bucket in range(count)
    ]
