"""Data skew detection, and skew-tolerant joins and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_LIMIT_SETTING = "spark.quotelake.maxGroupRows"

# Below the minimum, splitting a group costs more than it saves. Above the maximum, a single task
# would spill, so the group is split even when few cores are available.
_MIN_GROUP_ROW_LIMIT = 200_000
_MAX_GROUP_ROW_LIMIT = 4_000_000


def get_group_row_limit(spark: SparkSession, total_rows: int) -> int:
    """Return the largest group size that one task should sort; by default, roughly the rows per core."""
    configured_limit = spark.conf.get(GROUP_LIMIT_SETTING, None)
    if configured_limit is not None:
        return int(configured_limit)
    return min(
        max(total_rows // spark.sparkContext.defaultParallelism, _MIN_GROUP_ROW_LIMIT),
        _MAX_GROUP_ROW_LIMIT,
    )


def find_oversized_dates(df: DataFrame, date_col: str) -> list[date | None]:
    """Return the dates that exceed the group row limit. Collects one count per date to the driver."""
    row_counts = dict(df.groupBy(date_col).count().collect())
    limit = get_group_row_limit(df.sparkSession, sum(row_counts.values()))
    return sorted(
        (day for day, row_count in row_counts.items() if row_count > limit), key=str
    )


def has_oversized_group(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether any group exceeds the group row limit."""
    max_group_rows, total_rows = (
        df.groupBy(*group_cols).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_group_rows is not None and max_group_rows > get_group_row_limit(
        df.sparkSession, total_rows
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to ``lookup_df``.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits hot keys
    across tasks. However, it does not split a join that shares its partitioning with an upstream or
    downstream aggregate. Adding a hash of the key to the join key gives the join its own partitioning.
    """
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtypes[name]})' for name in key_cols)}) AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *key_cols], how
    )
    return joined.drop("_key_hash")


def skew_semi_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key, which may be skewed, exists in ``lookup_df``."""
    return skew_join(df, lookup_df, key_cols, "left_semi")


def get_earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row in sort order. Partial aggregation reduces hot keys before the shuffle."""
    return _select_row_per_key("min", df, key_cols, order_cols)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key's last row in sort order. Partial aggregation reduces hot keys before the shuffle."""
    return _select_row_per_key("max", df, key_cols, order_cols)


def _select_row_per_key(
    agg_func: str, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    fields = [
        *order_cols,
        *(name for name in df.columns if name not in (*key_cols, *order_cols)),
    ]
    deduplicated = df.groupBy(*key_cols).agg(
        F.expr(f"{agg_func}(struct({', '.join(fields)})) AS picked")
    )
    return deduplicated.selectExpr(*key_cols, "picked.*")
