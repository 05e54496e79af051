"""Report query entry points that read their input datasets from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.daily_rankings import VALUE, VOLUME
from quotelake.reports import instruments, market, top_lists
from quotelake.storage.datasets import read_dataset, read_page_history


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten intraday gainers and top ten losers."""
    return top_lists.get_top_movers(read_dataset(spark, data_dir, "staged_quotes"))


def top_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten instruments by trading volume."""
    return top_lists.get_most_traded(
        read_dataset(spark, data_dir, "staged_quotes"), VOLUME
    )


def top_traded_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten instruments by traded value."""
    return top_lists.get_most_traded(
        read_dataset(spark, data_dir, "staged_quotes"), VALUE
    )


def top_list_regulars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each instrument's monthly appearances on the four daily top-ten leaderboards."""
    return top_lists.count_monthly_appearances(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def top_list_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each daily leaderboard against the market over the next 1, 5 and 20 trading days."""
    return top_lists.backtest_leaderboards(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quote's traded-value rank with the previous trading day and flag new top-ten entries."""
    return top_lists.compute_value_rank_changes(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def period_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekly and monthly OHLC bars by price movement and by traded value."""
    return top_lists.rank_period_bars(read_dataset(spark, data_dir, "staged_quotes"))


def daily_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancing, declining and unchanged counts and turnover, per market and in total."""
    return market.compute_market_overview(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def recent_trading_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market breadth and turnover for the latest 20 trading days."""
    return market.recent_trend(read_dataset(spark, data_dir, "staged_quotes"))


def traded_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each day's traded value in the most traded instruments."""
    return market.compute_value_concentration(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def market_cap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a capitalization-weighted index for each market."""
    return market.compute_market_cap_index(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def instrument_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 instrument table that tracks changes to short code, name and market."""
    return instruments.build_instrument_versions(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments added or removed between a feed's consecutive snapshots."""
    return instruments.find_listing_changes(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose reported change contradicts the stored closes (splits, missing days, restatements)."""
    return instruments.find_misreported_changes(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volume for later splits so that they are comparable across dates."""
    return instruments.adjust_prices_for_splits(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def close_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest available close as of each calendar day, with a 14-day lookback."""
    return instruments.get_closes_as_of(read_dataset(spark, data_dir, "staged_quotes"))


def movement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each instrument's up or down streaks of three or more consecutive trading days."""
    return instruments.find_streaks(read_dataset(spark, data_dir, "staged_quotes"))


def trading_halt_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an instrument was quoted but not traded, with the resumption date and open price."""
    return instruments.find_trading_halts(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def rolling_quote_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, 20-quote closing highs and lows, and a volume-spike flag for each quote."""
    return instruments.compute_rolling_stats(
        read_dataset(spark, data_dir, "staged_quotes")
    )


def instrument_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's volatility, beta and maximum drawdown."""
    return instruments.compute_risk_profiles(
        read_dataset(spark, data_dir, "staged_quotes")
    )
