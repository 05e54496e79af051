"""Exponential moving averages computed with window functions, without Python UDFs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.series import INSTRUMENT_WINDOW, cumulative_expr
from quotelake.schemas import QUOTE_KEY

EMA_SPANS = (12, 26)

# Weights grow by at most this many orders of magnitude per block; a double overflows at about 1e308.
_DIGITS_PER_BLOCK = 200


def compute_moving_averages(
    quotes: DataFrame, spans: Sequence[int] = EMA_SPANS
) -> DataFrame:
    """Compute ``ema_<span>`` of the close price for each quote, seeded with the instrument's first close.

    The recurrence unrolls into a running sum of closes scaled by ``decay ** -step``. To avoid
    overflow, the step resets in each block, and each block carries over the previous block's final
    value. Older blocks are ignored, as their contribution has decayed by 200 orders of magnitude.
    """
    if min(spans) < 2:
        raise ValueError("a moving average needs a span of at least 2")
    indexed_quotes = quotes.select(
        *QUOTE_KEY,
        "close_price",
        *named_columns(quote_no=f"{cumulative_expr('count(*)')} - 1"),
    )
    block_sums, ema_exprs = {}, {}
    for span in spans:
        alpha = 2 / (span + 1)
        block_size = int(_DIGITS_PER_BLOCK / -math.log10(1 - alpha))
        decay = f"{1 - alpha!r}D"
        step = f"(quote_no % {block_size})"
        scaled_close = (
            f"IF(quote_no = 0, 1D, {alpha!r}D) * close_price * pow({decay}, -{step})"
        )
        block_window = f"PARTITION BY feed_id, isin_code, quote_no DIV {block_size} ORDER BY base_date ROWS UNBOUNDED PRECEDING"
        block_sums[f"within_{span}"] = (
            f"pow({decay}, {step}) * sum({scaled_close}) OVER ({block_window})"
        )
        prev_block_sum = (
            f"last(IF({step} = {block_size - 1}, within_{span}, NULL), true)"
            f" OVER ({INSTRUMENT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        ema_exprs[f"ema_{span}"] = (
            f"within_{span} + coalesce({prev_block_sum} * pow({decay}, {step} + 1), 0)"
        )
    return indexed_quotes.select("*", *named_columns(**block_sums)).select(
        *QUOTE_KEY, *named_columns(**ema_exprs)
    )
