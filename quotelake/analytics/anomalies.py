"""Anomaly detection for errors that pass validation, such as misplaced digits, swapped fields or stale prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.ranking import RankingSpec, with_dense_ranks
from quotelake.operators.series import prior_rolling_expr, lag_expr
from quotelake.schemas import QUOTE_KEY
from quotelake.storage.scratch import materialize, write_once

ANOMALY_THRESHOLD = 8.0


def _log_ratio(numerator: str, denominator: str) -> str:
    return f"ln((1D + {numerator}) / (1D + {denominator}))"


# All signals are log ratios, so they are comparable across instruments at different price levels.
SIGNALS = {
    "price_jump": _log_ratio("close_price", lag_expr("close_price")),
    "intraday_move": f"IF(open_price > 0, {_log_ratio('close_price', 'open_price')}, NULL)",
    "day_range": f"IF(low_price > 0, {_log_ratio('high_price', 'low_price')}, NULL)",
    "volume_surge": f"ln(trading_volume) - {prior_rolling_expr('avg(ln(trading_volume))', 10)}",
    "value_per_share": f"IF(trading_volume > 0, {_log_ratio('trading_value / trading_volume', 'close_price')}, NULL)",
    "cap_per_share": _log_ratio("market_cap", "1D * listed_share_count * close_price"),
}

# Some signals are exact identities with zero spread; with this floor, a 1% deviation scores 1.
_MIN_SPREAD = 0.01

# Interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def score_anomalies(
    quotes: DataFrame, profile_path: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each quote by the largest absolute robust z-score among its signals.

    Signals are standardized per market using the median and interdecile range, which are robust to
    outliers. This profile is saved to ``profile_path``. Quotes scoring at least ``threshold`` get a
    ``review_rank`` within their date, highest score first.
    """
    signals = materialize(
        quotes.select(*QUOTE_KEY, "market_category", *named_columns(**SIGNALS)),
        "signals",
    )
    deciles = {
        f"{name}_deciles": f"percentile_approx({name}, array(0.1, 0.5, 0.9), 1000)"
        for name in SIGNALS
    }
    profile = write_once(
        signals.groupBy("market_category").agg(*named_columns(**deciles)), profile_path
    )

    def z_score_expr(name: str) -> str:
        spread = f"greatest(({name}_deciles[2] - {name}_deciles[0]) / {_NORMAL_INTERDECILE_RANGE}, {_MIN_SPREAD})"
        return f"struct(coalesce(abs({name} - {name}_deciles[1]) / {spread}, 0) AS score, '{name}' AS signal)"

    scored = (
        signals.join(profile, "market_category")
        .select(
            *QUOTE_KEY,
            *named_columns(
                furthest=f"greatest({', '.join(map(z_score_expr, SIGNALS))})"
            ),
        )
        .select(
            *QUOTE_KEY,
            *named_columns(
                anomaly_score="furthest.score", leading_signal="furthest.signal"
            ),
        )
    )
    review_rank_spec = RankingSpec(
        "review_rank", f"IF(anomaly_score >= {threshold}, anomaly_score, NULL)"
    )
    return with_dense_ranks(scored, "base_date", [review_rank_spec])
