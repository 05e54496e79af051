"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from quotelake.analytics import queries as analytics
from quotelake.ingest import queries as ingest
from quotelake.operators.daily_rankings import with_rankings
from quotelake.operators.skew import GROUP_LIMIT_SETTING, skew_join
from quotelake.plans.mart import build_mart
from quotelake.quality import queries as quality
from quotelake.reports import queries as reports
from quotelake.reports.market import recent_trend
from quotelake.storage.datasets import read_dataset

SHUFFLE_PATTERN = r"Exchange (?:hash|range)partitioning"


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")
    configure("spark.sql.maxMetadataStringLength", "10000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def small_rows_count_as_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.shuffle.partitions", "64")


def test_all_three_ranks_share_one_shuffle(spark, data_dir, plan_of):
    plan = plan_of(with_rankings(read_dataset(spark, data_dir, "staged_quotes")))
    assert len(re.findall(SHUFFLE_PATTERN, plan)) == 1 and plan.count("Window [") == 3


def test_oversized_date_uses_skew_join_instead_of_rank_window(
    spark, configure, plan_of, small_rows_count_as_large
):
    configure(GROUP_LIMIT_SETTING, "1000")
    quotes_df = spark.range(90_000, numPartitions=8).selectExpr(
        "sha(CAST(id AS string)) AS isin_code",
        "DATE'2024-01-02' AS base_date",
        "100000L AS open_price",
        "id AS close_price",
        "IF(id % 3 = 0, 0, id) AS trading_volume",
        "id AS trading_value",
    )
    ranked_df = with_rankings(quotes_df)
    assert ranked_df.toArrow().num_rows == 90_000
    plan = plan_of(ranked_df)
    assert "skew=true" in plan and "dense_rank" not in plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, plan_of, small_rows_count_as_large
):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS text"
    )
    summary_df = (
        skew_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key", "count")
        .agg({"text": "max"})
    )
    summary_df.toArrow()
    assert "skew=true" in plan_of(summary_df)


@pytest.mark.parametrize(
    "query",
    [
        ingest.response_triage,
        ingest.standardize_quotes,
        quality.raw_page_audit,
        quality.raw_run_gate,
    ],
)
def test_pages_are_parsed_once_without_python_udfs(spark, data_dir, plan_of, query):
    df = query(spark, data_dir)
    plan = plan_of(
        df.filter(" AND ".join(f"{column} IS NOT NULL" for column in df.columns))
    )
    assert plan.count("from_json(StructField(framed,ArrayType(StructType") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.page_gaps_and_repeats,
        quality.staging_orphans,
        quality.staging_table_contract,
    ],
)
def test_metadata_queries_prune_payload_column(
    spark, data_dir, plan_of, monkeypatch, query
):
    monkeypatch.setattr("quotelake.quality.snapshots.materialize", lambda df, _: df)
    plan = plan_of(query(spark, data_dir))
    assert "raw_pages" in plan and "payload" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.instrument_history,
        reports.movement_streaks,
        reports.trading_halt_spells,
        reports.rolling_quote_stats,
        reports.reported_change_check,
        analytics.smoothed_price_trend,
    ],
)
def test_instrument_reports_shuffle_once(spark, data_dir, plan_of, query):
    assert re.findall(
        rf"{SHUFFLE_PATTERN}\((\w+)#\w+, (\w+)#", plan_of(query(spark, data_dir))
    ) == [("feed_id", "isin_code")]


def test_top_n_limit_is_applied_before_first_shuffle(spark, data_dir, plan_of):
    plan = plan_of(reports.top_volume(spark, data_dir))
    assert re.search(
        r"WindowGroupLimit .* Partial", re.split(SHUFFLE_PATTERN, plan)[-1]
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_recent_trend_prunes_mart_partitions(spark, data_dir, lake, plan_of):
    mart_df = build_mart(lake.mart, read_dataset(spark, data_dir, "staged_quotes"))
    assert re.search(
        r"PartitionFilters: \[base_date#\d+ IN \(",
        plan_of(recent_trend(mart_df, days=2)),
    )
