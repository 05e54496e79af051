"""The trading calendar: a few hundred rows per year of history, so it is always safe to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import date_array


def get_trading_days(quotes: DataFrame) -> list[date]:
    """Return the distinct quote dates in ascending order."""
    return sorted(day for (day,) in quotes.select("base_date").distinct().collect())


def with_day_number(quotes: DataFrame, trading_days: Sequence[date]) -> DataFrame:
    """Add ``day_no``, the zero-based index of the quote's date in ``trading_days``."""
    calendar = quotes.sparkSession.sql(
        f"SELECT posexplode({date_array(trading_days)}) AS (day_no, base_date)"
    )
    return quotes.join(F.broadcast(calendar), "base_date")
