"""Descending dense ranks per date, with skew handling for oversized dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.functions.dates import is_in_dates
from quotelake.operators.ordering import with_row_number
from quotelake.operators.skew import find_oversized_dates
from quotelake.session import run_concurrently

_TOP_N_SALT_BUCKETS = 256


class RankingSpec(NamedTuple):
    """Defines a rank column ``name`` over the expression ``value``; null values are not ranked.

    Ranks are partitioned by date and by the ``within`` columns.
    """

    name: str
    value: str
    within: tuple[str, ...] = ()


def with_dense_ranks(
    df: DataFrame,
    date_col: str,
    rankings: Sequence[RankingSpec],
    *,
    clustered: bool = False,
    oversized: Sequence[date | None] | None = None,
) -> DataFrame:
    """Add one bigint column per ranking. Ties share a rank and leave no gap.

    Rows are counted per date first, unless the caller passes the ``oversized`` dates. Dates that
    fit in a task are ranked with windows that share a single shuffle. Oversized dates stay
    distributed: their distinct values are numbered across the cluster and joined back. With
    ``clustered``, they are then rebalanced into as few partitions per date as their size allows.
    Both paths give the same ranks and treat a null date or ``within`` value as a regular group.
    """
    if oversized is None:
        oversized = find_oversized_dates(df, date_col)
    if not oversized:
        return _rank_in_windows(df, date_col, rankings)
    is_oversized = is_in_dates(date_col, oversized)
    regular_df = _rank_in_windows(
        df.filter(f"{is_oversized} IS NOT TRUE"), date_col, rankings
    )
    oversized_df = _rank_distributed(df.filter(is_oversized), date_col, rankings)
    return regular_df.unionByName(
        oversized_df.hint("rebalance", date_col) if clustered else oversized_df
    )


def get_top_ranked(
    df: DataFrame, date_col: str, ranking: RankingSpec, limit: int
) -> DataFrame:
    """Return the rows whose dense rank is at most ``limit``, with that rank, including all ties.

    Each scan task keeps only its local top values, salted to spread large ties across tasks.
    The global top values are broadcast-joined to the input, which is never shuffled. There are at
    most ``limit`` of them per date and ``within`` group, so ``within`` must have low cardinality.
    """
    group_cols = [date_col, *ranking.within]
    keyed_df = df.selectExpr("*", f"{ranking.value} AS _value")
    candidates = (
        keyed_df.selectExpr(
            *group_cols,
            "_value",
            f"spark_partition_id() % {_TOP_N_SALT_BUCKETS} AS _salt",
        )
        .selectExpr(
            *group_cols,
            "_value",
            f"{_dense_rank([*group_cols, '_salt'], '_value')} AS _rank",
        )
        .filter(f"_rank <= {limit}")
        .select(*group_cols, "_value")
        .distinct()
    )
    top_values = (
        candidates.selectExpr("*", f"{_dense_rank(group_cols, '_value')} AS _rank")
        .filter(f"_rank <= {limit}")
        .selectExpr(*group_cols, "_value", f"CAST(_rank AS bigint) AS {ranking.name}")
    )
    return keyed_df.join(F.broadcast(top_values), [*group_cols, "_value"]).drop(
        "_value"
    )


def _dense_rank(group_cols: Sequence[str], value_expr: str) -> str:
    return f"dense_rank() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {value_expr} DESC NULLS LAST)"


def _rank_in_windows(
    df: DataFrame, date_col: str, rankings: Sequence[RankingSpec]
) -> DataFrame:
    """Rank with window functions, coarsest partitioning first so the finer windows reuse its shuffle."""
    for name, value_expr, within in sorted(
        rankings, key=lambda ranking: len(ranking.within)
    ):
        rank_expr = _dense_rank([date_col, *within], value_expr)
        df = df.selectExpr(
            "*",
            f"IF({value_expr} IS NULL, NULL, CAST({rank_expr} AS bigint)) AS {name}",
        )
    return df


def _rank_distributed(
    df: DataFrame, date_col: str, rankings: Sequence[RankingSpec]
) -> DataFrame:
    """Rank distinct values and join them back. Each join shuffles both sides, so AQE can split large ties."""

    def build_join_key(ranking: RankingSpec) -> list[Column]:
        # Wrap the group columns in a struct to make their comparison null-safe.
        return named_columns(
            _group=f"struct({', '.join([date_col, *ranking.within])})",
            _value=ranking.value,
        )

    def build_rank_lookup(ranking: RankingSpec) -> DataFrame:
        distinct_values = (
            df.select(*build_join_key(ranking)).filter("_value IS NOT NULL").distinct()
        )
        return with_row_number(
            distinct_values, ["_group"], [F.desc("_value")], ranking.name
        )

    lookups = run_concurrently(
        df.sparkSession, *(partial(build_rank_lookup, ranking) for ranking in rankings)
    )
    for ranking, lookup in zip(rankings, lookups):
        df = (
            df.select("*", *build_join_key(ranking))
            .join(lookup, ["_group", "_value"], "left")
            .drop("_group", "_value")
        )
    return df
