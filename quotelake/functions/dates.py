"""SQL expressions for market time and calendar dates."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

# The daily job starts at 19:00 market time and looks back two weeks for a day with quotes.
MARKET_TIMEZONE = "Asia/Seoul"
REFRESH_HOUR = 19
LOOKBACK_DAYS = 14


def market_date(timestamp_expr: str) -> str:
    """Convert a timestamp to its date in the market time zone."""
    seconds = f"floor(unix_micros(from_utc_timestamp({timestamp_expr}, '{MARKET_TIMEZONE}')) / 1000000BD)"
    return f"date_from_unix_date(CAST(floor({seconds} / 86400) AS int))"


def refresh_timestamp(date_expr: str) -> str:
    """Return the daily job's scheduled timestamp for a date."""
    return f"make_timestamp_ltz(year({date_expr}), month({date_expr}), day({date_expr}), {REFRESH_HOUR}, 0, 0, '{MARKET_TIMEZONE}')"


def explode_date_range(start_date: str, end_date: str) -> str:
    """Generate one row per calendar day in an inclusive range. A reversed range yields no rows."""
    return f"explode(IF({start_date} <= {end_date}, sequence({start_date}, {end_date}), NULL))"


def date_array(dates: Iterable[date]) -> str:
    """Format the dates as an array literal."""
    return f"CAST(array({_format_date_literals(dates)}) AS array<date>)"


def is_in_dates(date_expr: str, dates: Collection[date | None]) -> str:
    """Build an IN predicate that is pushed down for partition pruning. ``None`` in ``dates`` matches null."""
    literals = _format_date_literals(filter(None, dates))
    predicate = f"({date_expr} IN ({literals}))" if literals else "false"
    return f"({predicate} OR {date_expr} IS NULL)" if None in dates else predicate


def validate_lookback(days: int) -> None:
    """Raise ``ValueError`` if the lookback is less than one day."""
    if days < 1:
        raise ValueError(f"the lookback must be at least one day, not {days}")


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day}'" for day in dates)
