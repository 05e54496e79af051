"""Next-day forecasting models, trained on earlier dates and evaluated on the latest 20% of dates.

All features are computed as of the instrument's previous quote to avoid look-ahead leakage.
If no examples precede the holdout dates, the model is fitted to reproduce its baseline instead.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.functions.dates import is_in_dates
from quotelake.operators.calendar import get_trading_days
from quotelake.operators.series import rolling_expr, lag_expr, cumulative_expr
from quotelake.schemas import QUOTE_KEY
from quotelake.storage.scratch import materialize, write_once

logger = logging.getLogger(__name__)

HOLDOUT_DIVISOR = 5

_MIN_PROBABILITY = 1e-6


class Forecast(NamedTuple):
    """Predictions for the holdout dates, with error metrics for the model and its baseline."""

    scores: DataFrame
    errors: dict[str, float]


def forecast_direction(quotes: DataFrame, folder: str) -> Forecast:
    """Predict the probability that a quote closes above its open, using logistic regression.

    Features are the last three moves scaled by the instrument's mean absolute move, the sign of the
    last move, and the rates of up and flat days. The baseline is the positive rate in the training set.
    The model and its log loss are saved under ``folder``.
    """
    moves = quotes.select(
        "*",
        *named_columns(
            move="IF(open_price > 0, (close_price - open_price) / open_price, 0)"
        ),
    )
    history = moves.select(
        "*",
        *named_columns(
            scaled=f"tanh(move / (3 * {cumulative_expr('avg(abs(move))')} + 1e-9))"
        ),
    )
    features = [
        "scaled",
        f"coalesce({lag_expr('scaled')}, 0)",
        f"coalesce({lag_expr('scaled', 2)}, 0)",
        "signum(move)",
        f"({cumulative_expr('count_if(move > 0)')} + 5) / ({cumulative_expr('count(*)')} + 10)",
        f"{cumulative_expr('count_if(close_price = open_price)')} / ({cumulative_expr('count(*)')} + 10)",
    ]
    examples = _build_examples(
        history,
        features,
        "IF(open_price > 0, CAST(close_price > open_price AS double), NULL)",
    )
    baseline_examples = [(label, [0] * len(features)) for label in (0, 1)]
    train_df, test_df = _split_train_test(examples, quotes, baseline_examples)
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    model = _train_and_reload(
        LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4), train_df, folder
    )

    predictions = model.transform(test_df).withColumn(
        "chance", vector_to_array("probability")[1]
    )
    scores = predictions.select(
        *QUOTE_KEY,
        *named_columns(went_up="label = 1", up_probability=_clip_probability("chance")),
    )
    probabilities = {
        "log_loss": "up_probability",
        "baseline_log_loss": _clip_probability(f"{positive_rate}D"),
    }
    metric_exprs = {
        name: f"avg(-ln(IF(went_up, {prob}, 1 - {prob})))"
        for name, prob in probabilities.items()
    }
    return Forecast(scores, _report_metrics(scores, metric_exprs, folder))


def forecast_volume(quotes: DataFrame, folder: str) -> Forecast:
    """Predict ``ln(1 + volume)`` using linear regression.

    Features are the last value, rolling mean and cumulative mean of log volume on traded days. Separate
    weights apply after a day without trades, because halts tend to persist. The baseline repeats the
    last volume. The model and its mean squared error are saved under ``folder``.
    """
    history = quotes.select(
        "*",
        *named_columns(traded="IF(trading_volume > 0, ln(1D + trading_volume), NULL)"),
    )
    mean_log_volume = cumulative_expr("avg(traded)")
    features = [
        "coalesce(traded, 0)",
        f"IF(traded IS NULL, 0, {rolling_expr('avg(traded)', 5)})",
        f"IF(traded IS NULL, 0, {mean_log_volume})",
        "IF(traded IS NULL, 1, 0)",
        f"IF(traded IS NULL, coalesce({mean_log_volume}, 0), 0)",
    ]
    baseline_examples = [
        (log_volume, [log_volume] + [0] * (len(features) - 1))
        for log_volume in (0, 20, 40)
    ]
    train_df, test_df = _split_train_test(
        _build_examples(history, features, "coalesce(traded, 0)"),
        quotes,
        baseline_examples,
    )
    model = _train_and_reload(
        LinearRegression(solver="normal", regParam=1e-6), train_df, folder
    )

    scores = model.transform(test_df).select(
        *QUOTE_KEY,
        *named_columns(
            log_volume="label",
            naive_log_volume="inputs[0]",
            predicted_log_volume="greatest(prediction, 0)",
        ),
    )
    metric_exprs = {
        "squared_error": "avg(pow(predicted_log_volume - log_volume, 2))",
        "baseline_squared_error": "avg(pow(naive_log_volume - log_volume, 2))",
    }
    return Forecast(scores, _report_metrics(scores, metric_exprs, folder))


def _build_examples(
    history: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Pair each quote's label with the features of the previous quote."""
    features_df = history.select(
        *QUOTE_KEY, *named_columns(label=label, known=f"array({', '.join(features)})")
    )
    examples = features_df.select(
        *QUOTE_KEY, "label", *named_columns(inputs=lag_expr("known"))
    )
    valid_examples = materialize(
        examples.filter("label IS NOT NULL AND inputs IS NOT NULL"), "examples"
    )
    return valid_examples.withColumn("features", array_to_vector("inputs"))


def _split_train_test(
    examples: DataFrame,
    quotes: DataFrame,
    baseline_examples: Sequence[tuple[int, list[int]]],
) -> tuple[DataFrame, DataFrame]:
    """Split examples by date. An empty training set falls back to the (label, inputs) pairs in ``baseline_examples``."""
    dates = get_trading_days(quotes)
    is_holdout = F.expr(
        is_in_dates("base_date", dates[-math.ceil(len(dates) / HOLDOUT_DIVISOR) :])
    )
    train_df = examples.filter(~is_holdout)
    if train_df.isEmpty():
        rows = ", ".join(
            f"({label}D, array{tuple(inputs)})" for label, inputs in baseline_examples
        )
        train_df = quotes.sparkSession.sql(f"VALUES {rows} AS baseline (label, inputs)")
        train_df = train_df.withColumn("features", array_to_vector("inputs"))
    return train_df, examples.filter(is_holdout)


def _train_and_reload(estimator: Estimator, train_df: DataFrame, folder: str) -> Model:
    """Fit, save and reload the model, so that the reported metrics come from the saved copy."""
    model = estimator.fit(train_df)
    model.save(f"{folder}/model")
    return type(model).load(f"{folder}/model")


def _clip_probability(probability: str) -> str:
    return (
        f"least(greatest({probability}, {_MIN_PROBABILITY}D), 1 - {_MIN_PROBABILITY}D)"
    )


def _report_metrics(
    scores: DataFrame, metric_exprs: dict[str, str], folder: str
) -> dict[str, float]:
    metrics = (
        write_once(
            scores.agg(*named_columns(examples="count(*)", **metric_exprs)),
            f"{folder}/errors",
        )
        .first()
        .asDict()
    )
    logger.info("held-out errors of %s: %s", folder, metrics)
    return metrics
