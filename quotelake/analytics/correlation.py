"""Find and group instruments within a feed whose daily returns are correlated."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.components import connected_components
from quotelake.operators.series import with_returns
from quotelake.operators.skew import skew_join
from quotelake.operators.tiles import TILE_ROWS, search_tiles
from quotelake.schemas import INSTRUMENT_KEY
from quotelake.storage.scratch import materialize

MIN_SHARED_DAYS = 20
CORRELATION_THRESHOLD = 0.7

_PAIR_SCHEMA = "feed_id bigint, isin_a string, isin_b string, shared_days bigint, correlation double"
_PAIR_BATCH_SIZE = 4096


def find_correlated_pairs(
    quotes: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    fewest_days: int = MIN_SHARED_DAYS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all pairs within a feed whose return correlation over shared days is at least ``threshold``.

    The result is exact. Shared days differ for each pair, which rules out an index over whole
    series, so series are compared pairwise in tiles. Series that are too short or constant are
    filtered out first.
    """
    series = (
        with_returns(quotes)
        .filter("daily_return IS NOT NULL")
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            *named_columns(
                points="collect_list(struct(unix_date(base_date) AS day, daily_return))"
            )
        )
        .selectExpr(
            *INSTRUMENT_KEY, "points.day AS days", "points.daily_return AS returns"
        )
        .filter(
            f"size(days) >= {fewest_days} AND array_min(returns) < array_max(returns)"
        )
    )
    search_fn = partial(_find_pairs, threshold=threshold, fewest_days=fewest_days)
    return search_tiles(
        materialize(series, "returns"),
        ["feed_id"],
        "isin_code",
        search_fn,
        _PAIR_SCHEMA,
        tile_rows,
    )


def group_correlated_instruments(pairs: DataFrame) -> DataFrame:
    """Assign each paired instrument to its connected component in the correlation graph."""
    pairs = materialize(pairs.select("feed_id", "isin_a", "isin_b"), "pairs")
    members = connected_components(pairs, ["feed_id"], "isin_a", "isin_b").toDF(
        *INSTRUMENT_KEY, "group_isin_code"
    )
    group_key = ["feed_id", "group_isin_code"]
    link_counts = (
        pairs.selectExpr("feed_id", "explode(array(isin_a, isin_b)) AS isin_code")
        .groupBy(*INSTRUMENT_KEY)
        .agg(*named_columns(link_count="count(*)"))
    )
    with_group_size = skew_join(
        members,
        members.groupBy(*group_key).agg(*named_columns(group_size="count(*)")),
        group_key,
    )
    return with_group_size.join(link_counts, INSTRUMENT_KEY).select(
        *INSTRUMENT_KEY, "group_isin_code", "group_size", "link_count"
    )


def _find_pairs(
    left: pa.Table, right: pa.Table, threshold: float, fewest_days: int
) -> pa.Table:
    """Prefilter the pairs of two tiles with matrix products, then compute exact correlations for the candidates."""
    calendar = np.union1d(pc.list_flatten(left["days"]), pc.list_flatten(right["days"]))
    x = _align_to_calendar(left, calendar)
    y = _align_to_calendar(right, calendar)
    is_candidate = _screen_candidate_pairs(x, y, threshold, fewest_days)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if left is right else is_candidate
    )

    shared_days = np.zeros(len(rows), np.int64)
    correlation = np.zeros(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        shared_days[batch], correlation[batch] = _pearson(
            x[rows[batch]], y[columns[batch]]
        )

    is_correlated = correlation >= threshold
    left_isins = left["isin_code"].take(rows[is_correlated])
    right_isins = right["isin_code"].take(columns[is_correlated])
    return pa.table(
        {
            "feed_id": left["feed_id"].take(rows[is_correlated]),
            "isin_a": pc.min_element_wise(left_isins, right_isins),
            "isin_b": pc.max_element_wise(left_isins, right_isins),
            "shared_days": shared_days[is_correlated],
            "correlation": correlation[is_correlated],
        }
    )


def _align_to_calendar(series: pa.Table, calendar: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series and one column per day, with NaN for missing returns."""
    matrix = np.full((series.num_rows, len(calendar)), np.nan)
    row_indices = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"])
    )
    matrix[row_indices, np.searchsorted(calendar, pc.list_flatten(series["days"]))] = (
        pc.list_flatten(series["returns"])
    )
    return matrix


def _screen_candidate_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, fewest_days: int
) -> np.ndarray:
    """Return a mask of pairs that may reach the threshold. The tolerance exceeds any rounding error in the sums."""
    x_present = np.isfinite(x).astype(float)
    y_present = np.isfinite(y).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    shared_days = x_present @ y_present.T
    sum_x, sum_y = x @ y_present.T, x_present @ y.T
    squares_x = shared_days * ((x * x) @ y_present.T)
    squares_y = shared_days * (x_present @ (y * y).T)
    covariance = shared_days * (x @ y.T) - sum_x * sum_y
    std_product = np.sqrt(np.abs((squares_x - sum_x**2) * (squares_y - sum_y**2)))
    tolerance = 1e-6 * np.sqrt(squares_x * squares_y)
    return (
        (shared_days >= fewest_days)
        & (tolerance > 0)
        & (covariance >= threshold * std_product - tolerance)
    )


def _pearson(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise shared day count and Pearson correlation (NaN if either side is constant)."""
    is_shared = np.isfinite(x) & np.isfinite(y)

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly zero.
        shifted = values - values.min(
            axis=1, where=is_shared, initial=np.inf, keepdims=True
        )
        return np.where(
            is_shared,
            shifted - shifted.mean(axis=1, where=is_shared, keepdims=True),
            0.0,
        )

    x, y = mean_center(x), mean_center(y)
    with np.errstate(invalid="ignore"):
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return is_shared.sum(axis=1), np.minimum(correlation, 1.0)
