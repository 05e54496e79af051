"""Entity resolution for companies across ISIN and short code changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.components import connected_components
from quotelake.operators.skew import skew_join
from quotelake.schemas import INSTRUMENT_KEY
from quotelake.storage.scratch import materialize


def build_identity_chains(quotes: DataFrame) -> DataFrame:
    """Assign each instrument to an identity chain: the ISINs in its feed connected by shared short codes.

    Each ISIN is linked only to the smallest ISIN with the same short code. This gives the same
    connected components as linking all pairs, with only one edge per ISIN and short code.
    """
    short_code_key = ["feed_id", "short_code"]
    date_range_aggs = named_columns(
        first_date="min(base_date)", last_date="max(base_date)"
    )
    code_history = materialize(
        quotes.groupBy(*INSTRUMENT_KEY, "short_code").agg(*date_range_aggs), "code-uses"
    )
    edges = skew_join(
        code_history,
        code_history.groupBy(*short_code_key).agg(
            *named_columns(least_isin="min(isin_code)")
        ),
        short_code_key,
    )
    roots = connected_components(
        edges, ["feed_id"], "isin_code", "least_isin"
    ).withColumnRenamed("node", "isin_code")
    members = (
        code_history.groupBy(*INSTRUMENT_KEY)
        .agg(*named_columns(first_date="min(first_date)", last_date="max(last_date)"))
        .join(roots, INSTRUMENT_KEY, "left")
        .selectExpr("*", "coalesce(root, isin_code) AS chain")
    )
    chains = members.groupBy("feed_id", "chain").agg(
        *named_columns(
            current_isin_code="min(struct(-unix_date(last_date), isin_code)).isin_code",
            chain_size="count(*)",
            chain_first_date="min(first_date)",
        )
    )
    enriched = skew_join(members, chains, ["feed_id", "chain"])
    return enriched.select(
        *INSTRUMENT_KEY, "current_isin_code", "chain_size", "chain_first_date"
    )
