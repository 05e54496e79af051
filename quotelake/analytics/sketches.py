"""Approximate aggregations using mergeable sketches. Only the sketches are shuffled, never the quotes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.functions.prices import exact_sum
from quotelake.schemas import INSTRUMENT_KEY

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
ACTIVE_WINDOW_DAYS = 30
HEAVY_HITTER_SHARE = 0.001

# Quantile rank error is at most 1/2,000 of the rows; distinct count error is typically 0.8%.
_QUANTILE_ACCURACY = 2000
_SKETCH_LOG_SIZE = 14

_ROWS_PER_MERGE = 200_000


def estimate_rate_quantiles(quotes: DataFrame) -> DataFrame:
    """Return the count and five approximate quantiles of intraday change rates for each date."""
    percentiles = ", ".join(map(str, QUANTILES.values()))
    rate = "(close_price - open_price) / open_price * 100"
    estimates = f"percentile_approx({rate}, array({percentiles}), {_QUANTILE_ACCURACY})"
    daily = (
        quotes.filter("open_price > 0")
        .groupBy("base_date")
        .agg(*named_columns(rate_count="count(*)", estimates=estimates))
    )
    quantiles = {name: f"estimates[{index}]" for index, name in enumerate(QUANTILES)}
    return daily.select("base_date", "rate_count", *named_columns(**quantiles))


def build_daily_activity_sketches(quotes: DataFrame) -> DataFrame:
    """Count traded quotes and build a HyperLogLog sketch of their instruments, per market and date."""
    sketch = f"hll_sketch_agg(concat(feed_id, ':', isin_code), {_SKETCH_LOG_SIZE})"
    traded = quotes.filter("trading_volume > 0")
    return traded.groupBy("market_category", "base_date").agg(
        *named_columns(traded_count="count(*)", sketch=sketch)
    )


def estimate_active_instruments(
    daily_sketches: DataFrame, window_days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate the distinct count of instruments traded in the trailing ``window_days`` by merging daily sketches."""
    window = f"PARTITION BY market_category ORDER BY unix_date(base_date) RANGE {window_days - 1} PRECEDING"
    estimate = f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window}))"
    return daily_sketches.selectExpr(
        "market_category",
        "base_date",
        "traded_count",
        f"{estimate} AS active_{window_days}d",
    )


def find_value_heavy_hitters(
    quotes: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all instruments with at least ``share`` of a month's trading value, and none below half of that.

    Each scan task keeps a weighted Misra-Gries summary of ``4 / share`` counters per month. The merged
    summaries underestimate an instrument's share by less than ``share / 4`` (Agarwal et al.,
    "Mergeable Summaries", 2012), so the cutoff is ``0.75 * share``.
    """
    trades = quotes.filter("trading_value > 0").selectExpr(
        "trunc(base_date, 'month') AS month_start",
        *INSTRUMENT_KEY,
        "CAST(trading_value AS decimal(36,0)) AS value",
    )
    monthly_totals = trades.groupBy("month_start").agg(
        *named_columns(month_value=exact_sum("value"))
    )
    return (
        trades.mapInArrow(
            partial(_summarize_partition, counters=round(4 / share)), trades.schema
        )
        .groupBy("month_start", *INSTRUMENT_KEY)
        .agg(*named_columns(estimated_value=exact_sum("value")))
        # Safe to broadcast: there is only one row per month.
        .join(F.broadcast(monthly_totals), "month_start")
        .filter(f"CAST(estimated_value AS double) >= {0.75 * share}D * month_value")
    )


def _summarize_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    unmerged_rows = 0
    for batch in batches:
        buffer.append(batch)
        unmerged_rows += batch.num_rows
        if unmerged_rows >= _ROWS_PER_MERGE:
            buffer = list(_merge_summaries(buffer, counters))
            unmerged_rows = 0
    if buffer:
        yield from _merge_summaries(buffer, counters)


def _merge_summaries(
    batches: list[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Sum per month and instrument. If a month exceeds ``counters`` entries, decrement all by the largest excess entry."""
    table = pa.Table.from_batches(batches)
    sums = table.group_by(table.column_names[:-1], use_threads=False).aggregate(
        [("value", "sum")]
    )
    sums = sums.rename_columns(table.column_names).cast(table.schema)
    for month in pc.unique(sums["month_start"]):
        summary = sums.filter(pc.equal(sums["month_start"], month))
        if summary.num_rows > counters:
            top_entries = summary.take(
                pc.top_k_unstable(summary["value"], counters + 1)
            )
            decremented = pc.subtract(
                top_entries["value"], pc.min(top_entries["value"])
            )
            summary = (
                top_entries.drop_columns("value")
                .append_column("value", decremented)
                .cast(table.schema)
            )
        yield from summary.to_batches()
