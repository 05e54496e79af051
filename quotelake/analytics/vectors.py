"""Feature vectors of intraday returns per instrument."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.calendar import with_day_number
from quotelake.schemas import INSTRUMENT_KEY

MIN_MOVES = 20


def build_move_vectors(
    quotes: DataFrame, dates: Sequence[date], min_moves: int = MIN_MOVES
) -> DataFrame:
    """Build a ``moves`` vector for each instrument with at least ``min_moves`` non-zero returns.

    The vector holds one open-to-close return per date, with gaps filled with 0.
    """
    gap_length = "move.day_no - coalesce(get(moved, i - 1).day_no, -1) - 1"
    padded_moves = f"flatten(transform(moved, (move, i) -> array_append(array_repeat(0D, {gap_length}), move.size)))"
    trailing_zeros = (
        f"array_repeat(0D, {len(dates) - 1} - element_at(moved, -1).day_no)"
    )
    return (
        with_day_number(
            quotes.filter("open_price > 0 AND close_price != open_price"), dates
        )
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            *named_columns(
                moved="sort_array(collect_list(struct(day_no, (close_price - open_price) / open_price AS size)))"
            )
        )
        .filter(f"size(moved) >= {min_moves}")
        .select(
            *INSTRUMENT_KEY,
            *named_columns(moves=f"concat({padded_moves}, {trailing_zeros})"),
        )
    )
