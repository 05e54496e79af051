"""Tests that compare graph, sketch and similarity algorithms with brute-force results."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from quotelake.analytics import sketches
from quotelake.analytics.correlation import (
    find_correlated_pairs,
    group_correlated_instruments,
)
from quotelake.analytics.identity import build_identity_chains
from quotelake.analytics.similarity import (
    COSINE_THRESHOLD,
    TARGET_RECALL,
    choose_lsh_params,
    find_similar_instruments,
)
from quotelake.analytics.smoothing import compute_moving_averages
from quotelake.schemas import INSTRUMENT_KEY, STAGING
from tests.support import (
    day,
    make_df,
    isin,
    build_intraday_return_matrix,
    make_quote,
    values,
)


def test_identity_chains_span_multiple_code_changes(spark):
    code_changes = [
        make_quote(20 - step // 2, day(step), short_code=f"{(step + 1) // 2:06d}")
        for step in range(24)
    ]
    unrelated = [
        make_quote(50),
        make_quote(20, feed_id=2, short_code="000000"),
        make_quote(21, feed_id=2, short_code="000000"),
    ]
    chains = build_identity_chains(make_df(spark, STAGING, code_changes + unrelated))
    assert Counter(
        values(chains, "feed_id", "current_isin_code", "chain_size", "chain_first_date")
    ) == {
        (1, isin(9), 12, day(0)): 12,
        (1, isin(50), 1, day(0)): 1,
        (2, isin(20), 2, day(0)): 2,
    }


@pytest.mark.parametrize("tile_rows", [1024, 7, 2])
def test_correlated_pairs_are_exact_for_any_tile_size(spark, tile_rows):
    rng = np.random.default_rng(4)
    factors = rng.normal(0, 0.02, (3, 60))
    closes = {
        number: 10_000 * np.cumprod(1 + factors[number % 3] + rng.normal(0, 0.012, 60))
        for number in range(24)
    }
    closes[24] = closes[25] = np.r_[np.full(40, 500), np.arange(501, 521)]
    closes[26] = closes[27] = 2.0 ** np.arange(60)
    closes[28] = np.where(np.arange(60) % 9, closes[0], 0)
    quoted_days = {
        number: [offset for offset in range(60) if number > 23 or rng.random() > 0.1]
        for number in closes
    }
    quoted_days[1], quoted_days[4] = range(21), range(30)
    rows = [
        make_quote(number, day(offset), close_price=int(closes[number][offset]))
        for number in closes
        for offset in quoted_days[number]
    ]

    prices = pd.DataFrame(rows).replace({"close_price": {0: np.nan}})
    prices["gain"] = (
        prices.close_price / prices.groupby("isin_code").close_price.shift() - 1
    )
    returns = prices.pivot(index="base_date", columns="isin_code", values="gain")
    expected = [
        (a, b, len(returns[[a, b]].dropna()), pytest.approx(correlation))
        for (a, b), correlation in returns.corr(min_periods=20).stack().items()
        if a < b and correlation >= 0.7
    ]
    other_feed_rows = [
        row | {"feed_id": 2} for row in rows if row["isin_code"] == isin(0)
    ]
    pairs = find_correlated_pairs(
        make_df(spark, STAGING, rows + other_feed_rows), tile_rows=tile_rows
    )
    assert len(expected) > 10
    assert values(pairs.drop("feed_id")) == expected


def test_correlation_groups_are_connected_components_per_feed(spark):
    pairs = make_df(
        spark,
        "feed_id bigint, isin_a string, isin_b string",
        [(1, "B", "C"), (1, "A", "C"), (2, "C", "D")],
    )
    assert values(group_correlated_instruments(pairs)) == [
        (1, "A", "A", 3, 1),
        (1, "B", "A", 3, 1),
        (1, "C", "A", 3, 2),
        (2, "C", "C", 2, 1),
        (2, "D", "C", 2, 1),
    ]


def test_moving_averages_match_recursive_ema_over_long_history(spark):
    rng = random.Random(6)
    closes = [
        rng.choice([0, 2**63 - 1]) if offset % 1500 == 7 else rng.randint(1, 10**6)
        for offset in range(13_000)
    ]
    rows = [(1, day(offset), "A", close) for offset, close in enumerate(closes)]
    quotes = make_df(
        spark,
        "feed_id bigint, base_date date, isin_code string, close_price bigint",
        rows,
    )
    averages = (
        compute_moving_averages(quotes, spans=(2, 12, 26))
        .orderBy("base_date")
        .toArrow()
    )
    for span in (2, 12, 26):
        expected = pd.Series(closes, dtype=float).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(averages[f"ema_{span}"], expected, rtol=1e-11)


def test_quantile_rank_error_is_within_half_a_percent(many_quotes):
    opened_quotes = many_quotes.where("open_price > 0").toPandas()
    rates = (
        (opened_quotes.close_price - opened_quotes.open_price)
        / opened_quotes.open_price
        * 100
    ).groupby(opened_quotes.base_date)
    estimates = sketches.estimate_rate_quantiles(many_quotes.repartition(5)).collect()
    assert len(estimates) == rates.ngroups
    for row in estimates:
        sorted_rates = np.sort(rates.get_group(row.base_date))
        assert row.rate_count == len(sorted_rates)
        for name, quantile in sketches.QUANTILES.items():
            lower_idx = math.floor((quantile - 0.005) * len(sorted_rates)) - 1
            upper_idx = math.ceil((quantile + 0.005) * len(sorted_rates))
            assert (
                sorted_rates[max(lower_idx, 0)]
                <= row[name]
                <= sorted_rates[min(upper_idx, len(sorted_rates) - 1)]
            )


def test_active_instruments_are_estimated_within_five_percent(spark):
    quotes = spark.range(300_000).selectExpr(
        "id % 11 AS feed_id",
        "CAST(pmod(xxhash64(id), 20000) AS string) AS isin_code",
        "date_add(DATE'2024-01-01', element_at(array(0, 1, 29, 30, 31, 90), CAST(id % 6 AS int) + 1)) AS base_date",
        "IF(id < 20, 'THIN', 'BROAD') AS market_category",
        "id % 7 AS trading_volume",
    )
    traded = quotes.where("trading_volume > 0").toPandas()
    estimates = sketches.estimate_active_instruments(
        sketches.build_daily_activity_sketches(quotes)
    ).collect()
    assert len(estimates) == 12
    for row in estimates:
        category_quotes = traded[traded.market_category == row.market_category]
        age_days = (
            pd.Timestamp(row.base_date) - pd.to_datetime(category_quotes.base_date)
        ).dt.days
        assert row.traded_count == (age_days == 0).sum()
        assert row.active_30d == pytest.approx(
            len(
                category_quotes[age_days.between(0, 29)].drop_duplicates(INSTRUMENT_KEY)
            ),
            rel=0.05,
        )


@pytest.mark.parametrize("tasks", [1, 5])
def test_heavy_hitter_error_bounds_hold_when_sketch_capacity_is_exceeded(spark, tasks):
    quotes = spark.range(500_000, numPartitions=tasks).selectExpr(
        "id % 2 AS feed_id",
        "CAST(floor(pow(60000, pmod(xxhash64(id), 100000) / 100000)) AS string) AS isin_code",
        "add_months(DATE'2024-01-31', CAST(id % 3 AS int)) AS base_date",
        "CASE id % 3 WHEN 0 THEN 9000000000000000000 WHEN 1 THEN id % 100 ELSE 0 END AS trading_value",
    )
    exact_values = Counter()
    monthly_totals = Counter()
    for feed_id, isin_code, base_date, value in zip(
        *quotes.toArrow().to_pydict().values()
    ):
        exact_values[base_date.replace(day=1), feed_id, isin_code] += value
        monthly_totals[base_date.replace(day=1)] += value
    heavy_hitters = {
        tuple(row[:3]): row
        for row in sketches.find_value_heavy_hitters(quotes).collect()
    }
    assert {
        key
        for key, value in exact_values.items()
        if 1000 * value >= monthly_totals[key[0]] > 0
    } <= set(heavy_hitters)
    assert any(
        row.estimated_value < exact_values[key] for key, row in heavy_hitters.items()
    )
    for key, row in heavy_hitters.items():
        assert 0 < row.month_value == monthly_totals[key[0]] <= 2000 * exact_values[key]
        assert 0 <= 4000 * (exact_values[key] - row.estimated_value) <= row.month_value


@pytest.mark.parametrize("tile_rows", [1024, 40])
def test_similarity_search_has_exact_scores_and_high_recall(many_quotes, tile_rows):
    returns = build_intraday_return_matrix(many_quotes)
    unit_vectors = returns.to_numpy() / np.linalg.norm(returns, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(returns))
    true_peers = {
        (idx, peer)
        for idx, row in enumerate(cosines)
        for peer in np.argsort(-row)[:5]
        if row[peer] >= 0.8
    }
    index_by_key = {key: idx for idx, key in enumerate(returns.index)}
    rows = values(find_similar_instruments(many_quotes, tile_rows=tile_rows))
    actual = {(index_by_key[row[:2]], index_by_key[row[2:4]]): row[4] for row in rows}
    assert (
        len(actual) == len(rows)
        and max(Counter(idx for idx, _ in actual).values()) <= 5
    )
    assert all(
        similarity >= 0.8 and similarity == pytest.approx(cosines[pair])
        for pair, similarity in actual.items()
    )
    assert len(true_peers & set(actual)) >= 0.95 * len(true_peers) > 0


def test_similarity_search_keeps_recall_when_signatures_cannot_rank_near_duplicates(
    spark,
):
    rng = np.random.default_rng(3)
    closes = (
        10**6 + rng.integers(-30_000, 30_000, 24) + rng.integers(-60, 60, (400, 24))
    )
    rows = [
        make_quote(n, day(offset), open_price=10**6, close_price=int(close))
        for (n, offset), close in np.ndenumerate(closes)
    ]
    unit_vectors = (closes - 10**6) / np.linalg.norm(
        closes - 10**6, axis=1, keepdims=True
    )
    true_peers = {
        (isin(idx), isin(peer))
        for idx, row in enumerate(unit_vectors @ unit_vectors.T)
        for peer in np.argsort(-row)[1:6]
    }
    actual = values(
        find_similar_instruments(make_df(spark, STAGING, rows), tile_rows=128),
        "isin_code",
        "peer_isin_code",
    )
    assert len(true_peers & set(actual)) >= 0.95 * len(true_peers)


@pytest.mark.parametrize("loners, families", [(1000, 0), (60, 150)])
def test_similarity_search_keeps_recall_for_loose_cluster_with_narrow_buckets(
    spark, loners, families
):
    """Check recall for standalone instruments (``loners``) with many peers near cosine similarity 0.85.

    Those peers may belong to groups of six near-duplicates (``families``), whose own peers are easy to find.
    """
    rng = np.random.default_rng(4)
    idiosyncratic_changes = rng.normal(0, 4800, (loners + families, 99)).repeat(
        [1] * loners + [6] * families, axis=0
    )
    price_changes = (
        rng.choice([-10_000, 10_000], 99)
        + idiosyncratic_changes
        + rng.normal(0, 500, idiosyncratic_changes.shape)
    ).astype(int)
    rows = [
        (1, isin(n), day(offset), 10**6, 10**6 + int(change))
        for (n, offset), change in np.ndenumerate(price_changes)
    ]
    cluster = make_df(
        spark,
        "feed_id long, isin_code string, base_date date, open_price long, close_price long",
        rows,
    )
    # Add enough unrelated instruments to require an 11-bit LSH hash.
    unrelated = spark.range(16_000 * 20).selectExpr(
        "2L",
        "string(id DIV 20)",
        f"date_add(DATE'{day(0)}', int(id % 20))",
        "1000L",
        "1001L",
    )
    assert (
        choose_lsh_params(
            len(price_changes) + 16_000, COSINE_THRESHOLD, TARGET_RECALL, 16
        )[0]
        == 11
    )

    unit_vectors = price_changes / np.linalg.norm(price_changes, axis=1, keepdims=True)
    cosines = enumerate(unit_vectors[:loners] @ unit_vectors.T)
    true_peers = {
        (isin(idx), isin(peer)): row[peer]
        for idx, row in cosines
        for peer in np.argsort(-row)[1:6]
    }
    assert 0.8 < min(true_peers.values()) < max(true_peers.values()) < 0.92
    actual = values(
        find_similar_instruments(cluster.union(unrelated), tile_rows=32).where(
            "feed_id = 1"
        ),
        "isin_code",
        "peer_isin_code",
    )
    recall = len(true_peers.keys() & actual) / len(true_peers)
    assert recall >= TARGET_RECALL


def test_similarity_search_breaks_ties_by_lowest_key(spark):
    rows = [
        make_quote(number, day(offset), close_price=1001 + offset % 7)
        for number in range(300)
        for offset in range(20)
    ]
    ineligible_rows = [
        make_quote(
            999,
            day(offset),
            close_price=1001 + offset % 7,
            open_price=1000 if offset else 0,
        )
        for offset in range(20)
    ]
    expected = [
        (isin(number), isin(peer), 1.0)
        for number in range(300)
        for peer in [peer for peer in range(6) if peer != number][:5]
    ]
    actual = find_similar_instruments(make_df(spark, STAGING, rows + ineligible_rows))
    assert values(actual, "isin_code", "peer_isin_code", "similarity") == expected


def test_lsh_cost_scales_subquadratically():
    (baseline_bits, baseline_tables), (bits, tables) = (
        choose_lsh_params(count, 0.8, 0.98, 512) for count in (10**6, 10**9)
    )
    assert bits == baseline_bits + 10 and tables < 12 * baseline_tables
