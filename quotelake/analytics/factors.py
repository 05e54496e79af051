"""PCA factor model of intraday moves."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.vectors import build_move_vectors
from quotelake.operators.calendar import get_trading_days
from quotelake.schemas import INSTRUMENT_KEY
from quotelake.storage.scratch import materialize

NUM_FACTORS = 3

_FACTOR_SCHEMA = (
    "factor_no int, base_date date, factor_value double, explained_share double"
)


class FactorModel(NamedTuple):
    """Factor values per date and factor exposures (``exposure_<n>``) per instrument."""

    factors: DataFrame
    exposures: DataFrame


def fit_factor_model(quotes: DataFrame, count: int = NUM_FACTORS) -> FactorModel:
    """Fit PCA on the instruments' move vectors, with factors in descending order of explained variance.

    The date-by-date covariance matrix is aggregated across the cluster. Only that matrix, whose size
    is bounded by the calendar, is decomposed on the driver. Both results are empty unless there are
    more instruments and more dates than factors.
    """
    spark = quotes.sparkSession
    dates = get_trading_days(quotes)
    vectors = materialize(build_move_vectors(quotes, dates), "vectors").withColumn(
        "features", array_to_vector("moves")
    )
    if len(dates) <= count or vectors.count() <= count:
        empty_exposures = vectors.limit(0).selectExpr(
            *INSTRUMENT_KEY, *(f"0D AS exposure_{n + 1}" for n in range(count))
        )
        return FactorModel(spark.createDataFrame([], _FACTOR_SCHEMA), empty_exposures)

    model = PCA(k=count, inputCol="features", outputCol="projected").fit(vectors)
    components = model.pc.toArray()
    explained_variance = np.nan_to_num(model.explainedVariance.toArray())
    factors = [
        (factor + 1, day, components[day_index, factor], explained_variance[factor])
        for factor in range(count)
        for day_index, day in enumerate(dates)
    ]
    # Spark's PCA does not center vectors before projecting, so subtract the projected mean afterwards.
    projected_mean = (
        vectors.agg(Summarizer.mean(F.col("features"))).first()[0].toArray()
        @ components
    )
    exposures = [
        (vector_to_array("projected")[factor] - float(projected_mean[factor])).alias(
            f"exposure_{factor + 1}"
        )
        for factor in range(count)
    ]
    return FactorModel(
        spark.createDataFrame(pd.DataFrame(factors), _FACTOR_SCHEMA),
        model.transform(vectors).select(*INSTRUMENT_KEY, *exposures),
    )
