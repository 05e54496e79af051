"""The Mart's metrics and its three daily rankings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.functions.prices import change_rate, direction
from quotelake.operators.ranking import RankingSpec, with_dense_ranks

MOVEMENT = RankingSpec(
    "movement_rank",
    "IF(movement_direction = 'FLAT', NULL, abs(intraday_change_rate))",
    ("movement_direction",),
)
VOLUME = RankingSpec("trading_volume_rank", "trading_volume")
VALUE = RankingSpec("trading_value_rank", "trading_value")


def with_metrics(quotes: DataFrame) -> DataFrame:
    """Add intraday (open-to-close) metrics. The change reported by the source is never used."""
    return quotes.select(
        "*",
        *named_columns(
            intraday_price_change="close_price - open_price",
            intraday_change_rate=change_rate(),
            movement_direction=direction(),
        ),
    )


def with_rankings(
    quotes: DataFrame, oversized: Sequence[date] | None = None
) -> DataFrame:
    """Add the metrics and the three ranks, computed per date across all feeds and markets.

    The output is clustered by date, so it can be written without another shuffle.
    """
    rankings = [MOVEMENT, VOLUME, VALUE]
    return with_dense_ranks(
        with_metrics(quotes), "base_date", rankings, clustered=True, oversized=oversized
    )


def build_mart_rows(
    staging: DataFrame, oversized: Sequence[date] | None = None
) -> DataFrame:
    """Rank complete Staging dates. ``calculated_at`` copies ``processed_at`` so stale rows are detectable."""
    return with_rankings(staging, oversized).selectExpr(
        "*", "processed_at AS calculated_at"
    )
