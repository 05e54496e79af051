"""Instrument segmentation by size, liquidity and volatility."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.schemas import INSTRUMENT_KEY
from quotelake.storage.scratch import materialize

NUM_SEGMENTS = 5
MIN_QUOTES = 20

SEGMENT_FEATURES = {
    "log_cap": "avg(ln(1D + market_cap))",
    "log_value": "avg(ln(1D + trading_value))",
    "abs_move": "avg(abs(close_price - open_price) / open_price)",
}


def segment_instruments(
    quotes: DataFrame, model_path: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Run k-means on the standardized features of instruments that have enough quotes with a positive open.

    The scaler and centroids are saved to ``model_path`` as one Spark ML pipeline model, which can
    assign new instruments. It has a single segment if all instruments are identical or there are none.
    """
    features = (
        quotes.filter("open_price > 0")
        .groupBy(*INSTRUMENT_KEY)
        .agg(*named_columns(**SEGMENT_FEATURES, quote_count="count(*)"))
        .filter(f"quote_count >= {MIN_QUOTES}")
        .drop("quote_count")
    )
    features = materialize(features, "traits")
    # Spark's KMeans fails on a single distinct point; BisectingKMeans gives the equivalent single segment.
    estimator = (
        KMeans(tol=0.01)
        if len(features.select(*SEGMENT_FEATURES).distinct().take(2)) == 2
        else BisectingKMeans()
    )
    stages = [
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        estimator.setParams(
            k=num_segments, predictionCol="segment", maxIter=50, seed=1
        ),
    ]
    placeholder_df = quotes.sparkSession.range(1).select(
        *named_columns(**dict.fromkeys(SEGMENT_FEATURES, "0D"))
    )
    model = Pipeline(stages=stages).fit(
        placeholder_df if features.isEmpty() else features
    )
    model.save(model_path)
    return model.transform(features).drop("traits", "features")
