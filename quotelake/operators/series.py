"""Time series window functions over each instrument's quotes.

Staging holds one row per instrument and date, so a window partition is bounded by the number of
dates regardless of table size. These windows and per-instrument aggregates all share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions import named_columns

INSTRUMENT_WINDOW = "PARTITION BY feed_id, isin_code ORDER BY base_date"


def lag_expr(value_expr: str, offset: int = 1) -> str:
    """Build SQL for the instrument's value ``offset`` quotes earlier, regardless of date gaps."""
    return f"lag({value_expr}, {offset}) OVER ({INSTRUMENT_WINDOW})"


def lead_expr(value_expr: str) -> str:
    """Build SQL for the value at the instrument's next quote."""
    return f"lead({value_expr}) OVER ({INSTRUMENT_WINDOW})"


def cumulative_expr(agg_expr: str) -> str:
    """Build a SQL aggregate over the instrument's quotes up to and including the current row."""
    return f"{agg_expr} OVER ({INSTRUMENT_WINDOW} ROWS UNBOUNDED PRECEDING)"


def rolling_expr(agg_expr: str, window_size: int) -> str:
    """Build a SQL aggregate over the instrument's last ``window_size`` quotes, including the current row."""
    return f"{agg_expr} OVER ({INSTRUMENT_WINDOW} ROWS {window_size - 1} PRECEDING)"


def prior_rolling_expr(agg_expr: str, window_size: int) -> str:
    """Build a SQL aggregate over the instrument's ``window_size`` quotes preceding the current row."""
    return f"{agg_expr} OVER ({INSTRUMENT_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


def with_returns(quotes: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the previous quote's close; null unless both closes are positive."""
    daily_return = "IF(close_price > 0 AND previous_close > 0, close_price / previous_close - 1, NULL)"
    lagged = quotes.select("*", *named_columns(previous_close=lag_expr("close_price")))
    return lagged.select("*", *named_columns(daily_return=daily_return))


def with_island_number(quotes: DataFrame, state_expr: str) -> DataFrame:
    """Add ``stretch_no``, which starts at 1 and increments whenever the instrument's state changes."""
    changes = quotes.select(
        "*", *named_columns(_changed=f"NOT ({state_expr}) <=> {lag_expr(state_expr)}")
    )
    return changes.select(
        "*", *named_columns(stretch_no=cumulative_expr("count_if(_changed)"))
    ).drop("_changed")
