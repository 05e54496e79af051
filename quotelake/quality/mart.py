"""Data quality audits for any Mart table.

Metrics and ranks are verified independently of the code that builds the Mart, so a bug there is not
reproduced in the audit. Rates are checked by cross-multiplication, and ranks are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.functions.dates import is_in_dates
from quotelake.functions.text import matches
from quotelake.operators.bands import magnitude_bucket
from quotelake.operators.rules import Rule, violations_expr, findings
from quotelake.operators.skew import skew_join, skew_semi_join, find_oversized_dates
from quotelake.quality.quote_rules import CODE_FORMATS
from quotelake.quality.snapshots import find_key_violations
from quotelake.schemas import QUOTE_KEY, RANKING, require_columns
from quotelake.storage.scratch import materialize

_DESCRIPTIVE_COLUMNS = ["short_code", "item_name", "market_category"]
_NULLABLE_COLUMNS = ["intraday_change_rate", "movement_rank"]

_PRICE_CHANGE = "(CAST(close_price AS decimal(19,0)) - open_price)"
_WRONG_CHANGE = "NOT intraday_price_change <=> try_subtract(close_price, open_price)"
_WRONG_RATE_NULLNESS = "(intraday_change_rate IS NULL) != (open_price = 0)"
_IS_MOVER = (
    "(movement_direction IN ('UP', 'DOWN') AND intraday_change_rate IS NOT NULL)"
)
_DIRECTION_SIGN = "CASE movement_direction WHEN 'UP' THEN 1 WHEN 'DOWN' THEN -1 WHEN 'FLAT' THEN 0 END"
_RATE_MILLIONTHS = "CAST(intraday_change_rate * 1000000 AS bigint)"

# |rate - change / open * 100| <= 0.000001, scaled by open * 1,000,000 to keep the arithmetic exact.
_RATE_ERROR = f"abs(try_multiply(CAST({_RATE_MILLIONTHS} AS decimal(18,0)), open_price) - {_PRICE_CHANGE} * 100000000)"


class _RankCheck(NamedTuple):
    """A check of the stored rank column ``claimed`` against ``value`` ranked within each date and ``side``."""

    rule: str
    side: str
    value: str
    claimed: str


_RANK_CHECKS = [
    _RankCheck("volume_rank", "false", "trading_volume", "trading_volume_rank"),
    _RankCheck("value_rank", "false", "trading_value", "trading_value_rank"),
    _RankCheck(
        "movement_rank",
        "movement_direction = 'UP'",
        f"IF({_IS_MOVER}, abs({_RATE_MILLIONTHS}), NULL)",
        "movement_rank",
    ),
]

METRIC_RULES = [
    Rule("price_change", _WRONG_CHANGE),
    Rule(
        "direction",
        f"NOT {_DIRECTION_SIGN} <=> signum(try_subtract(close_price, open_price))",
    ),
    Rule(
        "rate",
        f"{_WRONG_RATE_NULLNESS} OR (open_price != 0 AND {_RATE_ERROR} > abs(open_price))",
    ),
    Rule("movement_rank", f"movement_rank IS NOT NULL AND {_IS_MOVER} IS NOT TRUE"),
]

TABLE_RULES = [
    Rule(
        "not_null",
        " OR ".join(
            f"{column} IS NULL" for column in RANKING if column not in _NULLABLE_COLUMNS
        ),
    ),
    Rule(
        "code_format",
        " OR ".join(
            f"NOT {matches(column, pattern)}"
            for column, pattern in CODE_FORMATS.items()
        ),
    ),
    Rule(
        "non_negative",
        "least(open_price, close_price, trading_volume, trading_value) < 0",
    ),
    Rule(
        "rank_positive",
        "least(movement_rank, trading_volume_rank, trading_value_rank) < 1",
    ),
    Rule("price_change", _WRONG_CHANGE),
    Rule("direction", f"NOT {_DIRECTION_SIGN} <=> signum(intraday_price_change)"),
    Rule("rate_presence", _WRONG_RATE_NULLNESS),
    Rule("rank_presence", f"(movement_rank IS NOT NULL) != {_IS_MOVER}"),
]


def audit_mart(
    mart: DataFrame, staging: DataFrame, oversized_dates: Sequence[date] | None = None
) -> DataFrame:
    """Return one row per quote key and violated rule: incorrect metrics or ranks, or key mismatches with Staging.

    Only keys are compared with Staging; metrics and ranks are validated against the Mart's own rows.
    If ``oversized_dates`` is not given, rows are first counted per date to find them.
    """
    require_columns(
        mart,
        [column for column in RANKING if column not in _DESCRIPTIVE_COLUMNS],
        "The Mart",
    )
    key_rules = [
        Rule("duplicate_key", "ranked > 1"),
        Rule("not_in_staging", "staged = 0"),
        Rule("not_in_mart", "ranked = 0"),
    ]
    violations = findings(
        find_key_violations(staging, mart), violations_expr(key_rules), QUOTE_KEY
    )
    if oversized_dates is None:
        oversized_dates = find_oversized_dates(mart, "base_date")
    if oversized_dates:
        oversized_df = mart.filter(is_in_dates("base_date", oversized_dates))
        violations = violations.union(
            findings(oversized_df, violations_expr(METRIC_RULES), QUOTE_KEY)
        ).union(_find_rank_errors_bucketed(oversized_df))
        mart = mart.filter(f"{is_in_dates('base_date', oversized_dates)} IS NOT TRUE")
    rules = [*METRIC_RULES, *(_build_window_rank_rule(check) for check in _RANK_CHECKS)]
    return (
        violations.union(
            findings(mart.repartition("base_date"), violations_expr(rules), QUOTE_KEY)
        )
        .drop("column_name")
        .distinct()
    )


def check_mart_table(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Count the rows that violate the Mart's declared constraints, by date and rule."""
    require_columns(mart, RANKING, "The Mart")
    key_rules = [Rule("primary_key", "ranked > 1"), Rule("foreign_key", "staged = 0")]
    row_violations = findings(
        mart, violations_expr(TABLE_RULES), ["base_date"]
    ).selectExpr("*", "1L AS ranked")
    key_violations = findings(
        find_key_violations(staging, mart),
        violations_expr(key_rules),
        ["base_date", "ranked"],
    )
    return (
        row_violations.unionByName(key_violations)
        .groupBy("base_date", "rule")
        .agg(*named_columns(row_count="sum(ranked)"))
    )


def _build_window_rank_rule(check: _RankCheck) -> Rule:
    """Build a rule that verifies a rank with a window function, for dates that fit in a single task."""
    expected_rank = f"dense_rank() OVER (PARTITION BY base_date, {check.side} ORDER BY {check.value} DESC NULLS LAST)"
    return Rule(
        check.rule,
        f"{check.value} IS NOT NULL AND NOT {check.claimed} <=> {expected_rank}",
    )


def _find_rank_errors_bucketed(mart: DataFrame) -> DataFrame:
    """Find incorrect ranks on oversized dates by ranking within magnitude buckets.

    A value's expected rank is its rank within its bucket plus the distinct value count of all higher buckets.
    Only distinct (value, stored rank) pairs are shuffled, and only mismatches are joined back to the rows.
    """
    stack_args = ", ".join(
        f"'{rule}', {side}, {value}, {rank_column}"
        for rule, side, value, rank_column in _RANK_CHECKS
    )
    stored_ranks = mart.selectExpr(
        *QUOTE_KEY,
        f"stack({len(_RANK_CHECKS)}, {stack_args}) AS (rule, side, value, claimed)",
    )
    stored_ranks = stored_ranks.filter("value IS NOT NULL").fillna(0, ["claimed"])
    partition_keys = ["base_date", "rule", "side"]
    join_keys = [*partition_keys, "value", "claimed"]
    partition_clause = f"PARTITION BY {', '.join(partition_keys)}"
    bucket_ranks = materialize(
        stored_ranks.select(*join_keys)
        .distinct()
        .select("*", *named_columns(band=magnitude_bucket("value")))
        .select(
            "*",
            *named_columns(
                place=f"dense_rank() OVER ({partition_clause}, band ORDER BY value DESC)"
            ),
        ),
        "claims",
    )
    bucket_offsets = (
        bucket_ranks.groupBy(*partition_keys, "band")
        .agg(*named_columns(size="max(place)"))
        .select(
            *partition_keys,
            "band",
            *named_columns(
                higher=f"sum(size) OVER ({partition_clause} ORDER BY band DESC) - size"
            ),
        )
    )
    mismatches = skew_join(
        bucket_ranks, bucket_offsets, [*partition_keys, "band"]
    ).filter("claimed != higher + place")
    return skew_semi_join(stored_ranks, mismatches, join_keys).selectExpr(
        *QUOTE_KEY, "rule", "'' AS column_name"
    )
