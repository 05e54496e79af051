"""Order-preserving numeric bucketing that requires no sampling of the data."""

from __future__ import annotations

_BUCKETS_PER_DOUBLING = 4096


def magnitude_bucket(value_expr: str) -> str:
    """Return a SQL expression for a log-scale bucket id that is non-decreasing in the value.

    A bucket has a relative width of 0.017%, and all 64-bit integers of one sign span about 260,000
    buckets. An ordered scan of a very large group can therefore be split into one scan per bucket
    and one short scan over the bucket totals.
    """
    double_expr = f"CAST({value_expr} AS double)"
    return f"floor(signum({double_expr}) * log2(1 + abs({double_expr})) * {_BUCKETS_PER_DOUBLING})"
