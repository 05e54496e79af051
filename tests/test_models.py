"""Tests for the ML models: holdout accuracy, no look-ahead bias, and parity with NumPy."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quotelake.analytics import queries
from quotelake.analytics.anomalies import score_anomalies
from quotelake.analytics.factors import fit_factor_model
from quotelake.analytics.forecasts import forecast_direction, forecast_volume
from quotelake.analytics.segments import SEGMENT_FEATURES, segment_instruments
from quotelake.operators.calendar import get_trading_days
from quotelake.schemas import INSTRUMENT_KEY, QUOTE_KEY, STAGING
from tests.support import (
    day,
    make_df,
    isin,
    build_intraday_return_matrix,
    make_quote,
    values,
)


@pytest.fixture(scope="module")
def held_out(many_quotes):
    """Return quotes from the latest 20% of dates that have a prior quote for the same instrument."""
    quotes_pdf = many_quotes.toPandas().sort_values(QUOTE_KEY)
    quotes_pdf["last_volume"] = quotes_pdf.groupby(
        INSTRUMENT_KEY
    ).trading_volume.shift()
    dates = sorted(set(quotes_pdf.base_date))
    return quotes_pdf[
        quotes_pdf.last_volume.notna()
        & (quotes_pdf.base_date >= dates[-math.ceil(len(dates) / 5)])
    ]


def test_direction_model_beats_base_rate(many_quotes, held_out, tmp_path):
    scores, metrics = forecast_direction(many_quotes, str(tmp_path))
    predictions = scores.toPandas().sort_values(QUOTE_KEY)
    opened_quotes = held_out[held_out.open_price > 0]
    assert (
        predictions[QUOTE_KEY].values.tolist()
        == opened_quotes[QUOTE_KEY].values.tolist()
    )
    assert (
        predictions.went_up.tolist()
        == (opened_quotes.close_price > opened_quotes.open_price).tolist()
    )
    assert predictions.up_probability.between(0, 1, inclusive="neither").all()
    log_loss = -np.log(
        predictions.up_probability.where(
            predictions.went_up, 1 - predictions.up_probability
        )
    ).mean()
    assert (
        metrics["log_loss"] == pytest.approx(log_loss)
        and log_loss < metrics["baseline_log_loss"] - 0.01
    )


def test_volume_model_beats_naive_baseline(many_quotes, held_out, tmp_path):
    scores, metrics = forecast_volume(many_quotes, str(tmp_path))
    predictions = scores.toPandas().sort_values(QUOTE_KEY)
    np.testing.assert_allclose(
        predictions.log_volume, np.log1p(held_out.trading_volume)
    )
    np.testing.assert_allclose(
        predictions.naive_log_volume, np.log1p(held_out.last_volume)
    )
    assert predictions.predicted_log_volume.between(0, 50).all()
    mse = ((predictions.predicted_log_volume - predictions.log_volume) ** 2).mean()
    assert metrics["squared_error"] == pytest.approx(mse)
    assert mse < 0.95 * metrics["baseline_squared_error"]


@pytest.mark.parametrize(
    "forecast, column",
    [(forecast_direction, "up_probability"), (forecast_volume, "predicted_log_volume")],
)
def test_forecast_has_no_same_day_leakage(many_quotes, tmp_path, forecast, column):
    quotes = many_quotes.where("feed_id = 5")
    is_last_day = F.col("base_date") == get_trading_days(quotes)[-1]
    numeric_columns = [
        "open_price",
        "close_price",
        "high_price",
        "low_price",
        "trading_volume",
        "trading_value",
    ]
    perturbed = quotes.withColumns(
        {
            name: F.col(name) * F.when(is_last_day, factor).otherwise(1)
            for factor, name in enumerate(numeric_columns, 2)
        }
    )
    before, after = (
        [
            row[-1]
            for row in values(
                forecast(df, str(tmp_path / name)).scores, *QUOTE_KEY, column
            )
        ]
        for name, df in [("before", quotes), ("after", perturbed)]
    )
    assert before and after == pytest.approx(before)


def test_forecasts_handle_constant_input(spark, tmp_path):
    quotes = make_df(
        spark, STAGING, [make_quote(1, day(offset)) for offset in range(10)]
    )
    probabilities = values(
        forecast_direction(quotes, str(tmp_path / "direction")).scores, "up_probability"
    )
    assert len(probabilities) == 2 and all(
        0.99 < probability < 1 for probability in probabilities
    )
    volumes = values(
        forecast_volume(quotes, str(tmp_path / "volume")).scores, "predicted_log_volume"
    )
    assert volumes == pytest.approx([math.log(11)] * 2)


def test_forecasts_fall_back_to_baselines_without_training_data(spark, tmp_path):
    rows = [
        make_quote(number, day(offset), trading_volume=number + offset)
        for number in (3, 900)
        for offset in (0, 1)
    ]
    quotes = make_df(spark, STAGING, rows)
    assert values(
        forecast_direction(quotes, str(tmp_path / "direction")).scores, "up_probability"
    ) == [0.5, 0.5]
    volumes = values(
        forecast_volume(quotes, str(tmp_path / "volume")).scores, "predicted_log_volume"
    )
    assert volumes == pytest.approx([math.log(4), math.log(901)], abs=1e-3)


def test_queries_save_model_artifacts_to_given_path(spark, data_root, tmp_path):
    queries.next_day_volume_forecast(
        spark, f"{data_root}/sf0.01", str(tmp_path / "volume")
    )
    queries.common_move_factors(
        spark, f"{data_root}/sf0.01", str(tmp_path / "exposures")
    )
    assert sorted(path.name for path in (tmp_path / "volume").iterdir()) == [
        "errors",
        "model",
    ]
    assert (
        spark.read.parquet(str(tmp_path / "exposures")).select("exposure_3").count() > 0
    )


def test_segmentation_produces_compact_clusters_and_saves_model(many_quotes, tmp_path):
    segments = segment_instruments(many_quotes, str(tmp_path / "model")).toPandas()
    features = segments[list(SEGMENT_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == segments.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(segments)), segments.segment].sum()
        <= 0.6 * (scaled.to_numpy() ** 2).sum()
    )
    _, scaler, cluster_model = PipelineModel.load(str(tmp_path / "model")).stages
    np.testing.assert_allclose(scaler.mean, features.mean())
    assert len(cluster_model.clusterCenters()) == 5


def test_too_few_instruments_yield_a_segment_but_no_factors(spark, tmp_path):
    quotes = make_df(
        spark,
        STAGING,
        [
            make_quote(number, day(offset))
            for number in (1, 2)
            for offset in range(21 - number)
        ],
    )
    assert values(
        segment_instruments(quotes, str(tmp_path / "one")), "isin_code", "segment"
    ) == [(isin(1), 0)]
    assert segment_instruments(quotes.limit(0), str(tmp_path / "none")).isEmpty()
    for name in ("one", "none"):
        assert (
            len(PipelineModel.load(str(tmp_path / name)).stages[-1].clusterCenters())
            == 1
        )
    assert all(df.isEmpty() for df in fit_factor_model(quotes))


def test_factors_match_principal_components(many_quotes):
    returns = build_intraday_return_matrix(many_quotes)
    centred = (returns - returns.mean()).to_numpy()
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    model = fit_factor_model(many_quotes)
    factors = model.factors.toPandas()
    factor_matrix = factors.pivot(
        index="factor_no", columns="base_date", values="factor_value"
    ).to_numpy()
    np.testing.assert_allclose(
        np.abs(factor_matrix @ components[:3].T), np.eye(3), atol=1e-6
    )
    explained_variance_ratios = singular_values**2 / (singular_values**2).sum()
    np.testing.assert_allclose(
        factors.groupby("factor_no").explained_share.first(),
        explained_variance_ratios[:3],
    )
    exposures = model.exposures.toPandas().set_index(INSTRUMENT_KEY).loc[returns.index]
    np.testing.assert_allclose(exposures, centred @ factor_matrix.T, atol=1e-9)


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng = random.Random(8)

    def make_normal_quote(number, offset):
        close = rng.randint(980, 1020)
        volume = rng.randint(500, 1500)
        overrides = {
            "trading_volume": volume,
            "trading_value": volume * close,
            "market_cap": 5000 * close,
        }
        return make_quote(number, day(offset), close_price=close, **overrides)

    rows = {
        (number, offset): make_normal_quote(number, offset)
        for number in range(30)
        for offset in range(20)
    }
    rows[3, 9]["trading_value"] *= 1000
    rows[4, 9]["market_cap"] //= 10
    rows[5, 12]["high_price"] *= 10
    rows[6, 12].update(
        open_price=0, high_price=0, low_price=0, trading_volume=0, trading_value=0
    )
    scores = score_anomalies(
        make_df(spark, STAGING, rows.values()), str(tmp_path / "profile")
    )
    assert scores.count() == len(rows)
    anomalies = scores.where("review_rank IS NOT NULL")
    assert values(
        anomalies, "base_date", "review_rank", "isin_code", "leading_signal"
    ) == [
        (day(9), 1, isin(3), "value_per_share"),
        (day(9), 2, isin(4), "cap_per_share"),
        (day(12), 1, isin(5), "day_range"),
    ]
