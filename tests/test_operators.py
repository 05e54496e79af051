"""Tests for the generic operators against brute-force results, using skewed inputs."""

import random
from collections import defaultdict

import pytest

from quotelake.operators.as_of import forward_fill
from quotelake.operators.bands import magnitude_bucket
from quotelake.operators.components import connected_components
from quotelake.operators.ordering import with_neighbour
from quotelake.operators.ranking import RankingSpec, get_top_ranked, with_dense_ranks
from quotelake.operators.skew import (
    GROUP_LIMIT_SETTING,
    skew_join,
    get_earliest_per_key,
    has_oversized_group,
    get_latest_per_key,
    find_oversized_dates,
)
from tests.support import DAY, day, make_df, values

SCORE_SCHEMA = "id int, base_date date, side string, score bigint"


@pytest.fixture
def scores(configure):
    """Return skewed rows where about half share one date and a third share one score."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    edge_case_scores = [None, 0, -(2**63), 2**63 - 1, 2**63 - 2]
    return [
        (
            row_id,
            day(rng.choice([0, rng.randint(1, 9)])),
            rng.choice("ab"),
            rng.choice([150, rng.randint(0, 200), rng.choice(edge_case_scores)]),
        )
        for row_id in range(1500)
    ]


def reference_dense_ranks(rows, group_key):
    scores_by_group = defaultdict(set)
    for row in rows:
        scores_by_group[group_key(row)].add(row[3])
    return [
        (
            None
            if row[3] is None
            else sum(
                score is not None and score >= row[3]
                for score in scores_by_group[group_key(row)]
            )
        )
        for row in rows
    ]


@pytest.mark.parametrize("limit, split_dates", [(10_000, 0), (300, 1), (1, 10)])
def test_dense_ranks_do_not_depend_on_which_dates_are_split(
    spark, configure, scores, limit, split_dates
):
    configure(GROUP_LIMIT_SETTING, str(limit))
    df = make_df(spark, SCORE_SCHEMA, scores)
    assert len(find_oversized_dates(df, "base_date")) == split_dates
    assert has_oversized_group(df, ["base_date"]) == (split_dates > 0)
    ranked_df = with_dense_ranks(
        df,
        "base_date",
        [RankingSpec("in_side", "score", ("side",)), RankingSpec("in_date", "score")],
    )
    side_ranks = reference_dense_ranks(scores, lambda row: row[1:3])
    date_ranks = reference_dense_ranks(scores, lambda row: row[1])
    expected = zip(range(len(scores)), side_ranks, date_ranks)
    assert values(ranked_df, "id", "in_side", "in_date") == list(expected)


@pytest.mark.parametrize("limit", [100, 5, 3])
def test_dense_ranks_handle_nulls_consistently_on_window_and_skew_paths(
    spark, configure, limit
):
    configure(GROUP_LIMIT_SETTING, str(limit))
    cases = [
        (DAY, "a", 5),
        (DAY, "a", 5),
        (DAY, None, 9),
        (DAY, None, 2),
        (DAY, "a", None),
        (DAY, "a", 1),
    ]
    cases += [(None, "a", 3), (None, "a", 4), (None, None, 4), (None, "a", None)]
    df = make_df(
        spark, SCORE_SCHEMA, [(row_id, *case) for row_id, case in enumerate(cases)]
    )
    ranked_df = with_dense_ranks(
        df, "base_date", [RankingSpec("place", "score", ("side",))]
    )
    assert values(ranked_df, "id", "place") == list(
        enumerate([1, 1, 1, 2, None, 2, 2, 1, 1, None])
    )


def test_get_top_ranked_keeps_ties(spark, scores):
    top_df = get_top_ranked(
        make_df(spark, SCORE_SCHEMA, scores),
        "base_date",
        RankingSpec("place", "score", ("side",)),
        8,
    )
    ranks = enumerate(reference_dense_ranks(scores, lambda row: row[1:3]))
    assert values(top_df, "id", "place") == [
        (row_id, rank) for row_id, rank in ranks if rank and rank <= 8
    ]


@pytest.mark.parametrize("spread", [False, True])
@pytest.mark.parametrize("step", [-1, 1])
def test_with_neighbour_adds_row_number_and_lag_or_lead(spark, scores, spread, step):
    expected = []
    for base_date in {row[1] for row in scores}:
        id_by_position = dict(
            enumerate(
                (
                    row[0]
                    for row in sorted(scores, key=lambda row: row[2])
                    if row[1] == base_date
                ),
                1,
            )
        )
        expected += [
            (row_id, position, id_by_position.get(position + step))
            for position, row_id in id_by_position.items()
        ]
    result_df = with_neighbour(
        make_df(spark, SCORE_SCHEMA, scores),
        ["base_date"],
        ["side", "id"],
        "id",
        step,
        spread=spread,
    )
    assert values(result_df, "id", "position", "neighbour") == sorted(expected)


def test_earliest_and_latest_per_key_return_whole_rows(spark):
    df = make_df(
        spark, SCORE_SCHEMA, [(2, DAY, "a", None), (1, DAY, "b", 5), (3, DAY, "a", 7)]
    )
    assert values(
        get_earliest_per_key(df, ["base_date"], ["side", "id"]), "id", "score"
    ) == [(2, None)]
    assert values(
        get_latest_per_key(df, ["base_date"], ["side", "id"]), "id", "score"
    ) == [(1, 5)]


def test_skew_join_accepts_narrower_join_key_type(spark):
    left_df = make_df(
        spark, "key bigint, name string", [(1, "a"), (2, "b"), (None, "c")]
    )
    right_df = make_df(spark, "key int, fact string", [(1, "x"), (None, "y")])
    assert values(skew_join(left_df, right_df, ["key"], "left"), "name", "fact") == [
        ("a", "x"),
        ("b", None),
        ("c", None),
    ]


def test_magnitude_bucket_is_monotonic(spark):
    numbers = {
        sign * (2**bits + offset)
        for sign in (-1, 1)
        for bits in range(63)
        for offset in (-1, 0, 1)
    }
    bucketed_rows = values(
        make_df(spark, "value bigint", [(number,) for number in numbers]),
        "value",
        magnitude_bucket("value"),
    )
    buckets = [bucket for _, bucket in bucketed_rows]
    assert buckets == sorted(buckets) and len(set(buckets)) > 126


def test_forward_fill_stops_at_next_row_or_lookback_limit(spark):
    df = make_df(
        spark, "feed_id bigint, base_date date", [(1, day(0)), (1, day(1)), (1, day(9))]
    )
    filled_rows = values(
        forward_fill(df, ["feed_id"], 3), "reference_date", "base_date"
    )
    expected_offsets = [(1, 0), (2, 1), (3, 1), (4, 1), (10, 9), (11, 9), (12, 9)]
    assert filled_rows == [
        (day(reference_offset), day(base_offset))
        for reference_offset, base_offset in expected_offsets
    ]
    with pytest.raises(ValueError, match="at least one day"):
        forward_fill(df, ["feed_id"], 0)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [("chain", node, node + 1) for node in range(100)] + [
        ("hub", 500, node) for node in range(500)
    ]
    edges += [
        ("random", rng.randrange(300), rng.randrange(300)) for _ in range(200)
    ] * 2
    component_by_node = {}
    for graph, src, dst in edges:
        if src != dst:
            merged = component_by_node.get((graph, src), {src}) | component_by_node.get(
                (graph, dst), {dst}
            )
            component_by_node.update({(graph, node): merged for node in merged})
    result_df = connected_components(
        make_df(spark, "graph string, one int, other int", edges),
        ["graph"],
        "one",
        "other",
    )
    assert values(result_df) == sorted(
        (*node, min(component)) for node, component in component_by_node.items()
    )
