"""DuckDB SQL reference implementations of the reports, used by the tests to verify results."""

from __future__ import annotations

from quotelake.ingest.sql import RUN, quotes_of
from quotelake.plans.sql import (
    BUILD_DAILY_RANKINGS,
    DIRECTION,
    IS_LATEST_RUN,
    CHANGE_RATE,
    STORED_RUNS,
    build_leaderboards_sql,
)
from quotelake.schemas import QUOTE

BREADTH = """count(*) AS instrument_count, count(*) FILTER (close_price > open_price) AS up_count,
    count(*) FILTER (close_price < open_price) AS down_count, count(*) FILTER (close_price = open_price) AS flat_count,
    sum(trading_volume)::DECIMAL(38,0) AS total_volume, sum(trading_value)::DECIMAL(38,0) AS total_value"""

HISTORY_WINDOW = (
    "WINDOW history AS (PARTITION BY feed_id, isin_code ORDER BY base_date)"
)

RETURNS = f"""
SELECT *, nullif(close_price, 0) / nullif(lag(close_price) OVER history, 0) - 1 AS gain,
    lag(market_cap) OVER history AS weight, max(close_price) OVER history AS peak
FROM staged_quotes {HISTORY_WINDOW}"""


def _build_islands_sql(state_expr: str) -> str:
    """Build a gaps-and-islands query that gives consecutive quotes in the same state one ``island`` number."""
    return f"""
    SELECT *, {state_expr} AS state, lead(base_date) OVER history AS next_date, lead(open_price) OVER history AS next_open,
        row_number() OVER history - row_number() OVER (PARTITION BY feed_id, isin_code, {state_expr} ORDER BY base_date)
            AS island
    FROM staged_quotes {HISTORY_WINDOW}"""


TOP_MOVERS = f"""
SELECT feed_id, base_date, isin_code, item_name, open_price, close_price, movement_direction, intraday_change_rate,
    movement_rank
FROM ({BUILD_DAILY_RANKINGS}) WHERE movement_rank <= 10"""

TOP_VOLUME = f"""
SELECT feed_id, base_date, isin_code, item_name, market_category, trading_volume, trading_volume_rank
FROM ({BUILD_DAILY_RANKINGS}) WHERE trading_volume_rank <= 10"""

TOP_TRADED_VALUE = f"""
SELECT feed_id, base_date, isin_code, item_name, market_category, trading_value, trading_value_rank
FROM ({BUILD_DAILY_RANKINGS}) WHERE trading_value_rank <= 10"""

TOP_LIST_REGULARS = f"""
SELECT feed_id, isin_code, date_trunc('month', base_date)::DATE AS month_start,
    count(*) FILTER (movement_direction = 'UP' AND movement_rank <= 10) AS gainer_days,
    count(*) FILTER (movement_direction = 'DOWN' AND movement_rank <= 10) AS loser_days,
    count(*) FILTER (trading_volume_rank <= 10) AS volume_days,
    count(*) FILTER (trading_value_rank <= 10) AS value_days,
    count(*) AS listed_days
FROM ({BUILD_DAILY_RANKINGS})
WHERE least(movement_rank, trading_volume_rank, trading_value_rank) <= 10
GROUP BY ALL"""

RANK_CHANGES = f"""
WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY base_date) AS day_no FROM ({BUILD_DAILY_RANKINGS}))
SELECT q.feed_id, q.base_date, q.isin_code, q.trading_value_rank, p.trading_value_rank AS previous_rank,
    p.trading_value_rank - q.trading_value_rank AS rank_gain,
    q.trading_value_rank <= 10 AND coalesce(p.trading_value_rank > 10, true) AS entered_top_ten
FROM ranked q LEFT JOIN ranked p ON p.feed_id = q.feed_id AND p.isin_code = q.isin_code AND p.day_no = q.day_no - 1"""

PERIOD_RANKINGS = f"""
WITH bars AS (
    SELECT feed_id, isin_code, period_kind, date_trunc(period_kind, base_date)::DATE AS period_start,
        arg_min(open_price, base_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, base_date) AS close_price, count(*) AS quote_count,
        sum(trading_volume)::DECIMAL(38,0) AS total_volume, sum(trading_value)::DECIMAL(38,0) AS total_value
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM staged_quotes WHERE open_price > 0)
    GROUP BY ALL
)
SELECT *,
    if(movement_direction = 'FLAT', NULL, dense_rank() OVER (
        PARTITION BY period_kind, period_start, movement_direction ORDER BY abs(period_change_rate) DESC
    )) AS movement_rank,
    dense_rank() OVER (PARTITION BY period_kind, period_start ORDER BY total_value DESC) AS value_rank
FROM (SELECT *, {CHANGE_RATE} AS period_change_rate, {DIRECTION} AS movement_direction FROM bars)"""

DAILY_MARKET_OVERVIEW = f"""
SELECT base_date, {BREADTH}, market_category, false AS is_total FROM staged_quotes GROUP BY base_date, market_category
UNION ALL
SELECT base_date, {BREADTH}, 'ALL', true FROM staged_quotes GROUP BY base_date"""

RECENT_TRADING_DAY_TREND = f"""
SELECT *, (row_number() OVER (ORDER BY base_date DESC))::INT AS recency,
    total_value - lag(total_value) OVER (ORDER BY base_date) AS value_change
FROM (SELECT base_date, {BREADTH} FROM staged_quotes GROUP BY base_date)
QUALIFY recency <= 20"""

TRADED_VALUE_CONCENTRATION = """
SELECT base_date, count(*) AS traded_count, sum(trading_value)::DECIMAL(38,0) AS total_value,
    min(place) FILTER (running * 2 >= total) AS count_for_half,
    min(place) FILTER (running * 10 >= total * 9) AS count_for_90pct,
    sum(trading_value) FILTER (place <= 10) / sum(trading_value) AS top_ten_share
FROM (
    SELECT base_date, trading_value, row_number() OVER largest_first AS place,
        sum(trading_value) OVER largest_first AS running, sum(trading_value) OVER (PARTITION BY base_date) AS total
    FROM staged_quotes
    WHERE trading_value > 0
    WINDOW largest_first AS (PARTITION BY base_date ORDER BY trading_value DESC, feed_id, isin_code)
)
GROUP BY base_date"""

MARKET_CAP_INDEX = f"""
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY market_category ORDER BY base_date) AS index_level
FROM (
    SELECT market_category, base_date, count(gain) FILTER (weight > 0) AS member_count,
        1 + coalesce(sum(gain * weight) / sum(weight) FILTER (weight > 0 AND gain IS NOT NULL), 0) AS daily_factor
    FROM ({RETURNS})
    GROUP BY ALL
)"""

INSTRUMENT_HISTORY = f"""
SELECT feed_id, isin_code, (row_number() OVER versions)::INT AS version_no, short_code, item_name, market_category,
    valid_from, lead(valid_from) OVER versions AS valid_to, last_seen, quote_count
FROM (
    SELECT feed_id, isin_code, short_code, item_name, market_category, island,
        min(base_date) AS valid_from, max(base_date) AS last_seen, count(*) AS quote_count
    FROM ({_build_islands_sql("[short_code, item_name, market_category]")})
    GROUP BY ALL
)
WINDOW versions AS (PARTITION BY feed_id, isin_code ORDER BY valid_from)"""

LISTING_CHANGES = """
WITH steps AS (
    SELECT feed_id, base_date, lag(base_date) OVER (PARTITION BY feed_id ORDER BY base_date) AS previous_date
    FROM (SELECT DISTINCT feed_id, base_date FROM staged_quotes)
    QUALIFY previous_date IS NOT NULL
)
SELECT s.feed_id, s.base_date, isin_code, previous_date,
    if(max(q.base_date) = s.base_date, 'appeared', 'disappeared') AS change_kind,
    max(item_name) AS item_name, max(market_category) AS market_category
FROM steps s JOIN staged_quotes q ON q.feed_id = s.feed_id AND q.base_date IN (s.base_date, s.previous_date)
GROUP BY s.feed_id, s.base_date, isin_code, previous_date
HAVING count(*) = 1"""

REPORTED_CHANGE_CHECK = f"""
SELECT feed_id, base_date, isin_code, lag(base_date) OVER history AS previous_date,
    lag(close_price) OVER history AS previous_close, close_price, price_change,
    close_price - previous_close AS computed_change,
    listed_share_count <> lag(listed_share_count) OVER history AS shares_changed
FROM staged_quotes {HISTORY_WINDOW}
QUALIFY price_change <> computed_change"""

CLOSE_PRICE_AS_OF = """
SELECT feed_id, isin_code, base_date + age::INT AS reference_date, base_date, close_price, age::INT AS age_days
FROM (SELECT *, unnest(range(1, 15)) AS age FROM staged_quotes)
WHERE reference_date <= (SELECT max(base_date) + 1 FROM staged_quotes)
QUALIFY age = min(age) OVER (PARTITION BY feed_id, isin_code, reference_date)"""

MOVEMENT_STREAKS = f"""
SELECT feed_id, isin_code, min(base_date) AS start_date, max(base_date) AS end_date, state AS movement_direction,
    count(*) AS quote_count, arg_min(open_price, base_date) AS first_open, arg_max(close_price, base_date) AS last_close
FROM ({_build_islands_sql(f"if(open_price = 0, 'UNOPENED', {DIRECTION})")})
WHERE state IN ('UP', 'DOWN')
GROUP BY feed_id, isin_code, state, island
HAVING count(*) >= 3"""

TRADING_HALT_SPELLS = f"""
SELECT feed_id, isin_code, min(base_date) AS start_date, max(base_date) AS end_date, count(*) AS quote_count,
    arg_max(close_price, base_date) AS last_close, last(next_date ORDER BY base_date) AS resume_date,
    last(next_open ORDER BY base_date) AS resume_open
FROM ({_build_islands_sql("(open_price = 0 AND trading_volume = 0)")})
WHERE state
GROUP BY feed_id, isin_code, island"""

ROLLING_QUOTE_STATS = f"""
SELECT feed_id, base_date, isin_code,
    if(len(closes) >= 5, list_avg(closes[-5:]), NULL) AS avg_close_5,
    if(len(closes) = 20, list_avg(closes), NULL) AS avg_close_20,
    if(len(closes) = 20, list_max(closes), NULL) AS max_close_20,
    if(len(closes) = 20, list_min(closes), NULL) AS min_close_20,
    if(len(volumes) = 20, list_avg(volumes), NULL) AS prior_avg_volume_20,
    coalesce(prior_avg_volume_20 > 0 AND trading_volume::HUGEINT * 4 >= list_sum(volumes), false) AS volume_spike
FROM (
    SELECT *, list(close_price) OVER (history ROWS 19 PRECEDING) AS closes,
        list(trading_volume) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS volumes
    FROM staged_quotes {HISTORY_WINDOW}
)"""

INSTRUMENT_RISK_PROFILE = f"""
SELECT feed_id, isin_code, count(gain) AS return_count, stddev_samp(gain) AS volatility,
    if(count(DISTINCT market) FILTER (gain IS NOT NULL) > 1, regr_slope(gain, market), NULL) AS beta,
    max(1 - nullif(close_price, 0) / nullif(peak, 0)) AS max_drawdown
FROM (SELECT *, avg(gain) OVER (PARTITION BY base_date) AS market FROM ({RETURNS}))
GROUP BY ALL
HAVING count(gain) >= 20"""

_LATEST_PUBLISHED_RUNS = (
    f"FROM ({STORED_RUNS}) WHERE status = 'published' QUALIFY {IS_LATEST_RUN}"
)

WINNING_RUNS = f"""
SELECT feed_id, requested_base_date, count(*) AS run_count,
    count(*) FILTER (r.status = 'published') AS publishable_count,
    w.run_id AS winning_run_id, w.run_at AS winning_at, w.total_count::BIGINT AS item_count,
    count(*) FILTER (r.run_at > w.run_at OR (r.run_at = w.run_at AND r.run_id > w.run_id)) AS newer_ignored_count
FROM ({STORED_RUNS}) r LEFT JOIN ({_LATEST_PUBLISHED_RUNS}) w USING (feed_id, requested_base_date)
GROUP BY ALL"""

_CHANGED_COLUMNS = ", ".join(
    f"if(o.{column} IS DISTINCT FROM n.{column}, '{column}', NULL)"
    for column in sorted(QUOTE)
)

RESTATEMENT_DIFF = f"""
WITH winners AS (SELECT {RUN}, requested_base_date AS base_date FROM ({_LATEST_PUBLISHED_RUNS})),
o AS (FROM staged_quotes JOIN winners USING (feed_id, base_date)),
n AS (FROM ({quotes_of("raw_pages")}) SEMI JOIN o USING ({RUN}))
SELECT feed_id, base_date, isin_code, run_id,
    CASE WHEN o.isin_code IS NULL THEN 'added' WHEN n.isin_code IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    if(change_kind = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    o.close_price AS old_close_price, n.close_price AS new_close_price
FROM o FULL JOIN n USING (feed_id, base_date, isin_code, run_id)
WHERE changed_columns IS DISTINCT FROM ''"""

QUOTE_LINEAGE = """
SELECT q.feed_id, base_date, isin_code, source_response_id, run_id, requested_base_date, page_no, collected_at
FROM staged_quotes q JOIN (FROM archived_pages UNION ALL BY NAME FROM raw_pages) ON response_id = source_response_id"""

SNAPSHOT_VERSIONS = """
SELECT feed_id, base_date, (row_number() OVER versions)::INT AS version_no, run_id,
    expected_row_count::BIGINT AS row_count, published_at AS valid_from, lead(published_at) OVER versions AS valid_to
FROM (
    FROM publish_log
    WHERE expected_row_count > 0
    QUALIFY run_id IS DISTINCT FROM lag(run_id) OVER (PARTITION BY feed_id, base_date ORDER BY published_at, publish_id)
)
WINDOW versions AS (PARTITION BY feed_id, base_date ORDER BY published_at, publish_id)"""

TABLE_FRESHNESS = """
SELECT (SELECT count(*) FROM staged_quotes) AS staging_row_count,
    (SELECT count(*) FROM mart_entries) AS mart_row_count,
    (SELECT max(base_date) FROM staged_quotes) AS staging_newest_date,
    (SELECT max(base_date) FROM mart_entries) AS mart_newest_date"""

LATEST_AVAILABLE_DATE = """
WITH calendar AS (
    SELECT feed_id, first_day + unnest(range(1, last_day - first_day + 2))::INT AS reference_date
    FROM (
        SELECT feed_id, min(requested_base_date) AS first_day, max(requested_base_date) AS last_day
        FROM archived_pages GROUP BY ALL
    )
)
SELECT c.feed_id, reference_date, max(requested_base_date) AS base_date, (reference_date - base_date)::INT AS days_back
FROM calendar c
LEFT JOIN (FROM archived_pages WHERE result_code = '00' AND response_total_count > 0) p
    ON p.feed_id = c.feed_id AND requested_base_date BETWEEN reference_date - 14 AND reference_date - 1
GROUP BY c.feed_id, reference_date"""

COLLECTION_CALENDAR = """
WITH calendar AS (
    SELECT feed_id, first_day + unnest(range(last_day - first_day + 1))::INT AS base_date
    FROM (SELECT feed_id, min(base_date) AS first_day, max(base_date) AS last_day FROM publish_log GROUP BY ALL)
)
SELECT feed_id, base_date,
    CASE
        WHEN count(isin_code) > 0 THEN 'published'
        WHEN max(expected_row_count) > 0 THEN 'lost'
        WHEN count(run_id) > 0 THEN 'empty'
        ELSE 'never_collected'
    END AS state,
    count(DISTINCT run_id) AS run_count, count(DISTINCT isin_code) AS staged_row_count
FROM calendar LEFT JOIN publish_log USING (feed_id, base_date) LEFT JOIN staged_quotes USING (feed_id, base_date)
GROUP BY feed_id, base_date"""

COLLECTION_LAG = f"""
WITH runs AS (
    SELECT {RUN}, timezone('Asia/Seoul', max(collected_at))::DATE - requested_base_date AS days
    FROM archived_pages WHERE response_total_count > 0 GROUP BY {RUN}
)
SELECT feed_id, count(*) AS day_count, count(*) FILTER (run_count > 1) AS recollected_day_count,
    (list(first_lag ORDER BY first_lag)[(count(*) + 1) // 2])::INT AS median_first_lag,
    max(first_lag)::INT AS max_first_lag, max(last_lag)::INT AS max_lag
FROM (
    SELECT feed_id, requested_base_date, count(*) AS run_count, min(days) AS first_lag, max(days) AS last_lag
    FROM runs GROUP BY ALL
)
GROUP BY feed_id"""

SPLIT_ADJUSTED_PRICES = f"""
WITH events AS (
    SELECT feed_id, isin_code, base_date AS event_date, base / last_close AS ratio
    FROM (
        SELECT *, close_price::HUGEINT - price_change AS base, lag(close_price) OVER history AS last_close,
            lag(listed_share_count) OVER history AS last_count
        FROM staged_quotes {HISTORY_WINDOW}
    )
    WHERE listed_share_count <> last_count AND base > 0 AND last_close > 0 AND base <> last_close
),
factors AS (
    SELECT feed_id, base_date, isin_code, count(*) FILTER (event_date = base_date) > 0 AS is_event,
        coalesce(product(ratio) FILTER (event_date > base_date), 1) AS adjustment_factor
    FROM staged_quotes LEFT JOIN events USING (feed_id, isin_code)
    GROUP BY ALL
)
SELECT factors.*, open_price * adjustment_factor AS adjusted_open, high_price * adjustment_factor AS adjusted_high,
    low_price * adjustment_factor AS adjusted_low, close_price * adjustment_factor AS adjusted_close,
    trading_volume / adjustment_factor AS adjusted_volume
FROM staged_quotes JOIN factors USING (feed_id, base_date, isin_code)"""

TOP_LIST_BACKTEST = f"""
WITH prices AS (FROM ({SPLIT_ADJUSTED_PRICES}) WHERE adjusted_close > 0),
spans AS (
    SELECT *, lead(base_date, horizon) OVER (PARTITION BY horizon ORDER BY base_date) AS end_date
    FROM (SELECT DISTINCT base_date, unnest([1, 5, 20]) AS horizon FROM staged_quotes)
    QUALIFY end_date IS NOT NULL
),
growths AS (
    SELECT feed_id, base_date, isin_code, horizon, end_close / adjusted_close AS growth
    FROM prices JOIN spans USING (base_date)
    JOIN (SELECT feed_id, isin_code, base_date AS end_date, adjusted_close AS end_close FROM prices)
        USING (feed_id, isin_code, end_date)
)
SELECT base_date, board, horizon, end_date, count(*) AS member_count, count(growth) AS priced_count,
    avg(growth) AS mean_growth, market_growth
FROM ({build_leaderboards_sql(BUILD_DAILY_RANKINGS)}) JOIN spans USING (base_date)
LEFT JOIN growths USING (feed_id, base_date, isin_code, horizon)
LEFT JOIN (SELECT base_date, horizon, avg(growth) AS market_growth FROM growths GROUP BY ALL) USING (base_date, horizon)
GROUP BY ALL"""
