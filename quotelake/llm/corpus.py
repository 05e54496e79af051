"""Corpus table access and conventions shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def alias_passthrough_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Give all columns except ``used_cols`` positional aliases to avoid collisions with intermediate columns.

    Restore the original names with ``result.select(*aliased_df.columns).toDF(*docs.columns)``.
    """
    return docs.toDF(
        *(
            name if name in used_cols else f"_carried_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
