"""SQL expressions for price changes and turnover, using exact arithmetic."""

from __future__ import annotations

from quotelake.functions import first_matching_label

# Below this price, all intermediate values in the rate calculation fit in a 64-bit integer.
_SMALL_PRICE = 10**10


def direction(open_price: str = "open_price", close_price: str = "close_price") -> str:
    """Classify the open-to-close change as UP, DOWN or FLAT."""
    return first_matching_label(
        [
            ("UP", f"{close_price} > {open_price}"),
            ("DOWN", f"{close_price} < {open_price}"),
        ],
        "FLAT",
    )


def rate_overflows(
    open_price: str = "open_price", close_price: str = "close_price"
) -> str:
    """Check whether the rounded ``change_rate`` overflows its type. Only a price increase can overflow."""
    overflow_threshold = f"9999999999.999999995BD * {open_price}"
    return f"({open_price} > 0 AND {close_price} > {_SMALL_PRICE} AND {close_price} - {open_price} >= {overflow_threshold})"


def change_rate(
    open_price: str = "open_price", close_price: str = "close_price"
) -> str:
    """Compute the percent change as decimal(18,6), rounded once, half away from zero; null if open is 0.

    Decimal division rounds implicitly before ``round`` is applied, so the rate is computed in
    millionths using integer division. A rate that overflows its type fails the job.
    """

    def compute_scaled_rate(data_type: str) -> str:
        open_expr = f"CAST({open_price} AS {data_type})"
        close_expr = f"CAST({close_price} AS {data_type})"
        return f"(abs({close_expr} - {open_expr}) * 200000000 + {open_expr}) DIV (2 * {open_expr})"

    abs_rate = f"""CASE
        WHEN {open_price} = 0 THEN NULL
        WHEN greatest({open_price}, {close_price}) < {_SMALL_PRICE} THEN {compute_scaled_rate("bigint")}
        WHEN {rate_overflows(open_price, close_price)} THEN raise_error('a change rate overflows decimal(18,6)')
        ELSE {compute_scaled_rate("decimal(19,0)")}
    END"""
    signed_rate = f"IF({close_price} < {open_price}, -1, 1) * {abs_rate}"
    return f"CAST(CAST({signed_rate} AS decimal(18,0)) * 0.000001BD AS decimal(18,6))"


def exact_sum(amount: str) -> str:
    """Sum 64-bit amounts without overflow or rounding."""
    return f"sum(CAST({amount} AS decimal(38,0)))"


# Market breadth and turnover aggregates for any group of quotes.
BREADTH_AGGREGATES = {
    "instrument_count": "count(*)",
    "up_count": "count_if(close_price > open_price)",
    "down_count": "count_if(close_price < open_price)",
    "flat_count": "count_if(close_price = open_price)",
    "total_volume": exact_sum("trading_volume"),
    "total_value": exact_sum("trading_value"),
}
