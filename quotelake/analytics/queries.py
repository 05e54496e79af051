"""Graph, sketch and model queries over a directory of datasets.

Queries that fit a model save their artifacts to ``output``, a new directory that defaults to a scratch path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import sketches
from quotelake.analytics.anomalies import score_anomalies
from quotelake.analytics.correlation import (
    find_correlated_pairs,
    group_correlated_instruments,
)
from quotelake.analytics.factors import fit_factor_model
from quotelake.analytics.forecasts import forecast_direction, forecast_volume
from quotelake.analytics.identity import build_identity_chains
from quotelake.analytics.segments import segment_instruments
from quotelake.analytics.similarity import find_similar_instruments
from quotelake.analytics.smoothing import compute_moving_averages
from quotelake.storage.datasets import read_dataset
from quotelake.storage.scratch import materialize, new_scratch_path


def instrument_identity_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each company's ISINs across any number of code changes and identify its current ISIN."""
    return build_identity_chains(_read_quotes(spark, data_dir))


def correlated_instrument_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of instruments within a feed whose daily returns are strongly correlated."""
    return find_correlated_pairs(_read_quotes(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into connected components of strongly correlated pairs."""
    return group_correlated_instruments(
        find_correlated_pairs(_read_quotes(spark, data_dir))
    )


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each instrument's full history."""
    return compute_moving_averages(_read_quotes(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of intraday change rates."""
    return sketches.estimate_rate_quantiles(_read_quotes(spark, data_dir))


def approx_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 30-day distinct count of traded instruments per market from materialized daily sketches."""
    return sketches.estimate_active_instruments(
        materialize(
            sketches.build_daily_activity_sketches(_read_quotes(spark, data_dir)),
            "activity",
        )
    )


def approx_value_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments with roughly 0.1% or more of a month's trading value, using bounded memory."""
    return sketches.find_value_heavy_hitters(_read_quotes(spark, data_dir))


def approx_similar_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's five approximate nearest neighbors by intraday moves, across all feeds."""
    return find_similar_instruments(_read_quotes(spark, data_dir))


def next_day_direction_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that an instrument closes above its open on the holdout dates."""
    return forecast_direction(
        _read_quotes(spark, data_dir),
        output or new_scratch_path(spark, "direction-model"),
    ).scores


def next_day_volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each instrument's trading volume on the holdout dates."""
    return forecast_volume(
        _read_quotes(spark, data_dir), output or new_scratch_path(spark, "volume-model")
    ).scores


def instrument_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster instruments into five segments by size, liquidity and intraday volatility."""
    return segment_instruments(
        _read_quotes(spark, data_dir),
        output or new_scratch_path(spark, "segment-model"),
    )


def common_move_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top three PCA factors of intraday moves and save the instruments' exposures."""
    model = fit_factor_model(_read_quotes(spark, data_dir))
    model.exposures.write.parquet(output or new_scratch_path(spark, "exposures"))
    return model.factors


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each published quote and rank the anomalies within each date."""
    return score_anomalies(
        _read_quotes(spark, data_dir),
        output or new_scratch_path(spark, "anomaly-profile"),
    )


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "staged_quotes")
