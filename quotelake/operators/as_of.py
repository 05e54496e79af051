"""Backward as-of lookups on calendar days, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.functions.dates import validate_lookback


def forward_fill(
    df: DataFrame, series_keys: Sequence[str], lookback_days: int
) -> DataFrame:
    """Forward-fill each row to every later day for which it is the latest prior row in its series.

    Adds that day as ``reference_date``, and ``age_days`` from 1 to ``lookback_days``. A series has at
    most one row per ``base_date``, so the number of dates bounds each window partition. Each output row
    is generated exactly once, and an as-of join becomes an equi-join on the reference date.
    """
    validate_lookback(lookback_days)
    next_date = f"lead(base_date) OVER (PARTITION BY {', '.join(series_keys)} ORDER BY base_date)"
    return (
        df.selectExpr(
            "*", f"least(datediff({next_date}, base_date), {lookback_days}) AS _days"
        )
        .selectExpr(*df.columns, "explode(sequence(1, _days)) AS age_days")
        .selectExpr("*", "date_add(base_date, age_days) AS reference_date")
    )
