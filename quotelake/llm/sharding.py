"""Sharding by best-fit-decreasing bin packing, keeping each group of rows in one shard.

Groups are processed in descending size order. Each is assigned to the shard with the least free
space that still fits it, or to a new shard. Groups of equal size are interchangeable, so packing
needs only a histogram of group sizes and gives the same result as assigning groups one by one. T
bytes of input have fewer than sqrt(2 T) distinct sizes, which bounds the data collected to the
driver. Spark then numbers the groups of each size and joins them to their shard assignments.

Edge cases: null text is treated as an empty string, and null group keys form one group. A size that
is null or below 1 counts as 1. A group that exceeds the capacity gets its own shard. Every row is
assigned, including duplicates and rows with a null id, and ties are broken by group and then by id.
Other columns do not affect the assignment. Empty input produces an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.llm.balanced_tree import BalancedTree
from quotelake.llm.corpus import alias_passthrough_columns, text_or_empty
from quotelake.operators.ordering import with_row_number
from quotelake.operators.skew import skew_join
from quotelake.storage.scratch import materialize

RECORD_OVERHEAD = 16

# Groups per bucket in the range join between groups and placements. Bucketing avoids hot join keys.
_STRETCH = 256

Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """The shard assignment for equal-sized groups numbered ``first`` to ``last`` (1-based, inclusive)."""

    group_size: int
    first: int
    last: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Bin-pack groups given as ``(size, count)`` pairs. Shards are numbered in creation order."""
    shards_by_free_space = BalancedTree()
    num_shards = 0
    placements = []
    for size, count in sorted(histogram, reverse=True):
        num_assigned = 0
        while num_assigned < count:
            free_space, shard = shards_by_free_space.pop_at_least((size, 0)) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            # The best-fit shard remains the best fit as it fills, so assign as many groups of this size as it can hold.
            num_to_assign = min(free_space // size, count - num_assigned)
            placements.append(
                Placement(size, num_assigned + 1, num_assigned + num_to_assign, shard)
            )
            num_assigned += num_to_assign
            shards_by_free_space.add((free_space - num_to_assign * size, shard))
    return placements


def find_shard_capacity(histogram: Histogram, shards: int) -> int:
    """Find a capacity where the groups fit in ``shards`` shards but would not at ``capacity - 1``, to balance sizes."""

    def is_feasible(capacity: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    lower_bound = max(-(-remaining_size // remaining_shards), 1)
    search_width = 0
    while not is_feasible(lower_bound + search_width):
        lower_bound = lower_bound + search_width + 1
        search_width = 4 * search_width + 3
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + search_width), True, key=is_feasible
    )


def assign_groups_to_shards(
    items: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Return the ``shard`` of each ``group``, given rows with ``group`` and ``size`` columns.

    Pass either ``capacity``, to pack into few shards of that size, or ``shards``, the maximum shard count.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError("give either a capacity or a number of shards, of at least 1")
    groups = items.groupBy("group").agg(
        *named_columns(group_size="sum(greatest(bigint(size), 1))")
    )
    groups = with_row_number(groups, ["group_size"], ["group"], "number")
    histogram = [tuple(row) for row in groups.groupBy("group_size").count().collect()]
    placements = best_fit_decreasing(
        histogram, capacity or find_shard_capacity(histogram, shards)
    )

    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    shard_ranges = items.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(placements, pa.struct(schema)))
    )
    shard_ranges = shard_ranges.selectExpr(
        "*", f"explode(sequence(first div {_STRETCH}, last div {_STRETCH})) AS stretch"
    )
    return (
        skew_join(
            groups.selectExpr("*", f"number div {_STRETCH} AS stretch"),
            shard_ranges,
            ["group_size", "stretch"],
        )
        .filter("number BETWEEN first AND last")
        .selectExpr("group", "int(shard) AS shard")
    )


def shard_documents(
    docs: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and contiguous, 0-based ``slot``.

    Identical texts form a group. ``size`` is the UTF-8 byte length plus ``RECORD_OVERHEAD``. No text is shuffled.
    """
    items = materialize(
        docs.select(
            "doc_id", *_group_and_size(), F.crc32(text_or_empty()).alias("text_crc32")
        ),
        "items",
    )
    sharded = materialize(
        skew_join(
            items,
            assign_groups_to_shards(items, capacity=capacity, shards=shards),
            ["group"],
        ),
        "placed",
    )
    numbered = with_row_number(sharded, ["shard"], ["group", "doc_id"], "number")
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "number - 1 AS slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> None:
    """Write a new Parquet dataset with ``shard=<n>`` partitions, using the same assignment as ``shard_documents``.

    Reading a shard's files in name order yields its rows in slot order. An existing ``shard`` column is replaced.
    """
    docs = docs.drop("shard")
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    items = aliased.select("*", *_group_and_size())
    sharded = skew_join(
        items,
        materialize(
            assign_groups_to_shards(items, capacity=capacity, shards=shards), "homes"
        ),
        ["group"],
    )
    sorted_docs = sharded.orderBy("shard", "group", "doc_id").select(
        *aliased.columns, "shard"
    )
    sorted_docs.toDF(*docs.columns, "shard").write.partitionBy("shard").parquet(path)


def _group_and_size() -> list[Column]:
    size = F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD
    return [F.unhex(F.sha2(text_or_empty(), 256)).alias("group"), size.alias("size")]
