"""Row numbering and lead/lag lookups for ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.storage.scratch import materialize


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without shuffling a group to one task.

    A global sort range-partitions the rows evenly, and each partition numbers its own rows. The row
    number is that local index plus the group's row count in earlier partitions, which needs only one
    summary row per group and partition. Range boundaries are sampled, so the sorted rows are
    materialized before reuse. ``order_cols`` must be unique per group, and ``group_cols`` non-null.
    """
    indexed = df.orderBy(*group_cols, *order_cols).select(
        "*",
        *named_columns(
            _slice="spark_partition_id()", _serial="monotonically_increasing_id()"
        ),
    )
    indexed = materialize(indexed, "positions")
    join_key = [*group_cols, "_slice"]
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        indexed.groupBy(*join_key)
        .agg(*named_columns(_size="count(*)", _last_serial="max(_serial)"))
        .select(*join_key, (cumulative_count - F.col("_last_serial")).alias("_shift"))
    )
    return indexed.join(offsets, join_key).selectExpr(
        *df.columns, f"_serial + _shift AS {output_col}"
    )


def with_neighbour(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    offset: int,
    *,
    spread: bool,
) -> DataFrame:
    """Add each row's ``position`` in its group and ``neighbour``, the value ``offset`` rows ahead.

    A window does this in one shuffle if every group fits in a task. With ``spread``, rows are
    numbered across tasks and self-joined on their position, which avoids hot keys.
    """
    if not spread:
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        position = F.row_number().over(window).cast("bigint")
        return df.withColumns(
            {"position": position, "neighbour": F.lead(value_col, offset).over(window)}
        )
    numbered = with_row_number(df, group_cols, order_cols, "position")
    neighbours = numbered.select(
        *group_cols,
        *named_columns(position=f"position - ({offset})", neighbour=value_col),
    )
    return numbered.join(neighbours, [*group_cols, "position"], "left").select(
        *numbered.columns, "neighbour"
    )
