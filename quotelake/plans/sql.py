"""DuckDB SQL reference implementations of the jobs, used by the tests to compute expected results."""

from __future__ import annotations

from quotelake.ingest.sql import (
    COLLECTED_PAGES,
    COLLECTED_RUNS,
    PAGE_PLAN,
    QUOTE_COLUMNS,
    RESPONSE_TRIAGE,
    RUN,
    quotes_of,
    classify_responses_sql,
)
from quotelake.quality.sql import (
    QUOTE_ROW_AUDIT,
    RAW_RUN_GATE,
    STAGING_TABLE_CONTRACT,
    build_quote_findings_sql,
)

DIRECTION = "CASE WHEN close_price > open_price THEN 'UP' WHEN close_price < open_price THEN 'DOWN' ELSE 'FLAT' END"

# Truncating to seven decimal places keeps enough precision to round correctly to six.
_WIDE_CHANGE_RATE = """if(open_price = 0, NULL, round(
    (((close_price::HUGEINT - open_price) * 1000000000) // open_price)::DECIMAL(30,0) * 0.0000001, 6
))"""

CHANGE_RATE = f"{_WIDE_CHANGE_RATE}::DECIMAL(18,6)"

IS_LATEST_RUN = "row_number() OVER (PARTITION BY feed_id, requested_base_date ORDER BY run_at DESC, run_id DESC) = 1"

_STAGING_COLUMNS = f"feed_id, {QUOTE_COLUMNS}, source_response_id"


def build_rankings_sql(quotes_relation: str) -> str:
    return f"""
    SELECT feed_id, base_date, isin_code, short_code, item_name, market_category, open_price, close_price,
        close_price - open_price AS intraday_price_change, rate AS intraday_change_rate, side AS movement_direction,
        if(side = 'FLAT' OR rate IS NULL, NULL,
            dense_rank() OVER (PARTITION BY base_date, side ORDER BY abs(rate) DESC NULLS LAST)) AS movement_rank,
        trading_volume, trading_value,
        dense_rank() OVER (PARTITION BY base_date ORDER BY trading_volume DESC) AS trading_volume_rank,
        dense_rank() OVER (PARTITION BY base_date ORDER BY trading_value DESC) AS trading_value_rank
    FROM (SELECT *, {CHANGE_RATE} AS rate, {DIRECTION} AS side FROM {quotes_relation})"""


def build_leaderboards_sql(rankings_sql: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{board}' AS board, feed_id, base_date, isin_code, {rank_column} AS board_rank, item_name, market_category,
            close_price, intraday_change_rate, trading_volume, trading_value
        FROM ({rankings_sql}) WHERE {rank_column} <= 10 AND {predicate}"""
        for board, rank_column, predicate in [
            ("gainers", "movement_rank", "movement_direction = 'UP'"),
            ("losers", "movement_rank", "movement_direction = 'DOWN'"),
            ("volume", "trading_volume_rank", "true"),
            ("value", "trading_value_rank", "true"),
        ]
    )


def _build_updated_staging_sql(quotes_sql: str, valid_runs_sql: str) -> str:
    return f"""
    WITH replacements AS (
        SELECT {_STAGING_COLUMNS} FROM ({quotes_sql}) SEMI JOIN (FROM ({valid_runs_sql}) QUALIFY {IS_LATEST_RUN}) USING ({RUN})
    )
    SELECT {_STAGING_COLUMNS} FROM staged_quotes ANTI JOIN replacements USING (feed_id, base_date)
    UNION ALL
    FROM replacements"""


def _build_rate_overflows_sql(raw_relation: str) -> str:
    return (
        f"FROM ({quotes_of(raw_relation)}) WHERE {_WIDE_CHANGE_RATE} >= 1000000000000"
    )


def _parse_date_sql(column: str) -> str:
    return f"if(regexp_full_match({column}, '[0-9]{{8}}'), try_strptime({column}, '%Y%m%d')::DATE, NULL)"


BUILD_DAILY_RANKINGS = build_rankings_sql("staged_quotes")

COLLECT_RAW_RUNS = f"SELECT * EXCLUDE (run_at) FROM ({COLLECTED_RUNS})"

_PAGE_COLUMNS = f"""{RUN}, page_no, requested_num_of_rows, response_total_count, returned_item_count, http_status,
    result_code, result_message, collected_at"""

APPEND_RAW_HISTORY = f"""
SELECT {_PAGE_COLUMNS}, 'existing' AS origin, response_id AS existing_response_id FROM raw_pages
UNION ALL
SELECT {_PAGE_COLUMNS}, 'appended', NULL FROM ({COLLECTED_PAGES}) ANTI JOIN raw_pages USING ({RUN}, page_no)"""

STORED_RUNS = f"""
SELECT {RUN}, run_at, page_count, total_count, CASE
    WHEN verdict <> 'ok' THEN 'raw_failed'
    WHEN total_count = 0 THEN 'skipped_empty_source'
    WHEN ({RUN}) IN (SELECT ({RUN}) FROM ({QUOTE_ROW_AUDIT})) THEN 'quotes_failed'
    WHEN ({RUN}) IN (SELECT ({RUN}) FROM ({_build_rate_overflows_sql("raw_pages")})) THEN 'mart_failed'
    ELSE 'published'
END AS status
FROM ({RAW_RUN_GATE}) JOIN (SELECT {RUN}, max(collected_at) AS run_at FROM raw_pages GROUP BY ALL) USING ({RUN})"""

PUBLISH_RUN_SUMMARY = f"""
SELECT {RUN}, page_count AS raw_page_count, if(status = 'raw_failed', NULL, total_count::BIGINT) AS raw_item_count,
    status, if(status LIKE '%failed', NULL, total_count::BIGINT) AS staging_row_count,
    staging_row_count AS mart_row_count, if(status = 'published', 0::BIGINT, NULL) AS key_mismatch_count,
    CASE status WHEN 'published' THEN 'verified' WHEN 'skipped_empty_source' THEN status END AS verification_status
FROM ({STORED_RUNS})"""

PUBLISH_SNAPSHOTS = _build_updated_staging_sql(
    quotes_of("raw_pages"), f"FROM ({STORED_RUNS}) WHERE status = 'published'"
)

RESTART_INTERRUPTED_PUBLISH = build_rankings_sql(f"({PUBLISH_SNAPSHOTS})")

_LAST_STAGES = f"""
SELECT {RUN}, run_at, raw_page_count, raw_item_count, CASE
    WHEN status <> 'stored' THEN status
    WHEN ({RUN}) IN (SELECT ({RUN}) FROM ({build_quote_findings_sql("collected")})) THEN 'quotes_failed'
    WHEN ({RUN}) IN (SELECT ({RUN}) FROM ({_build_rate_overflows_sql("collected")})) THEN 'mart_failed'
    WHEN raw_item_count = 0 THEN 'skipped_empty_source'
    ELSE 'published'
END AS last_stage
FROM ({COLLECTED_RUNS})"""

_RUN_OUTCOMES = f"SELECT *, if(last_stage LIKE '%failed', 'failed', last_stage) AS outcome FROM ({_LAST_STAGES})"

_WITH_RUN_OUTCOMES = f"""
WITH collected AS ({COLLECTED_PAGES}), outcomes AS ({_RUN_OUTCOMES}),
winners AS (FROM outcomes WHERE outcome = 'published' QUALIFY {IS_LATEST_RUN})"""

RESPONSES_TO_RANKINGS = f"""
WITH collected AS ({COLLECTED_PAGES}),
staging AS ({_build_updated_staging_sql(quotes_of("collected"), f"FROM ({_RUN_OUTCOMES}) WHERE outcome = 'published'")})
{build_rankings_sql("staging")}"""

DAILY_JOB_SUMMARY = f"""{_WITH_RUN_OUTCOMES}
SELECT {RUN}, raw_page_count, raw_item_count,
    if(outcome = 'published' AND won IS NULL, 'superseded', last_stage) AS status,
    if(status IN ('published', 'skipped_empty_source'), raw_item_count, NULL) AS staging_row_count,
    staging_row_count AS mart_row_count, if(status = 'published', 0::BIGINT, NULL) AS key_mismatch_count,
    CASE status WHEN 'published' THEN 'verified' WHEN 'skipped_empty_source' THEN status END AS verification_status
FROM outcomes LEFT JOIN (SELECT {RUN}, true AS won FROM winners) USING ({RUN})"""

RUN_FAILURE_CAUSES = f"""{_WITH_RUN_OUTCOMES},
answers AS (
    FROM ({classify_responses_sql("api_responses")}) JOIN (SELECT fetch_id, detail FROM ({RESPONSE_TRIAGE})) USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY {RUN}, page_no ORDER BY fetched_at, fetch_id) = 1
),
planned AS (
    FROM (SELECT {RUN}, page_no FROM ({PAGE_PLAN}) UNION SELECT {RUN}, 1 FROM api_responses)
    LEFT JOIN answers USING ({RUN}, page_no)
),
faults ({RUN}, last_stage, cause, stage, page_no, item_pos) AS (
    SELECT {RUN}, 'fetch_failed', nullif(coalesce(outcome, 'no_answer'), 'ok'), 0, page_no, NULL::INT FROM planned
    UNION ALL
    SELECT {RUN}, 'quality_failed', CASE
        WHEN stated_total < 0 THEN 'bad_total_count'
        WHEN badly_shaped THEN 'bad_item_shape'
        WHEN json_exists(doc, '$.response.body.pageNo') AND stated_page_no IS DISTINCT FROM page_no
            THEN 'page_no_mismatch'
    END, 0, page_no, NULL FROM planned
    UNION ALL
    SELECT {RUN}, 'pagination_failed', if(count(DISTINCT stated_total) > 1, 'total_varies', 'item_sum'), 0, NULL, NULL
    FROM planned GROUP BY {RUN}
    UNION ALL
    SELECT {RUN}, 'quotes_failed', rule,
        CASE rule WHEN 'unparsable' THEN 1 WHEN 'wrong_date' THEN 3 WHEN 'bad_format' THEN 4 ELSE 2 END,
        page_no, item_pos
    FROM ({build_quote_findings_sql("collected")}) WHERE rule <> 'duplicate_key' OR copy_no > 1
    UNION ALL
    SELECT {RUN}, 'mart_failed', 'rate_overflow', 0, page_no, item_pos FROM ({_build_rate_overflows_sql("collected")})
)
SELECT {RUN}, last_stage AS status, cause,
    CASE
        WHEN status = 'fetch_failed' THEN 'source'
        WHEN status = 'pagination_failed' OR cause = 'duplicate_key' THEN 'pagination'
        ELSE 'quality'
    END AS error_class,
    page_no, item_pos, http_status, detail
FROM faults SEMI JOIN outcomes USING ({RUN}, last_stage) LEFT JOIN answers USING ({RUN}, page_no)
WHERE cause IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY {RUN}
    ORDER BY stage, page_no, item_pos, list_position(['missing', 'duplicate_key', 'negative', 'high_below_low'], cause)
)"""

STEPWISE_PUBLISH_LOG = f"""{_WITH_RUN_OUTCOMES},
entries AS (
    SELECT feed_id, base_date, run_id, expected_page_count, expected_row_count, 'existing' AS origin,
        NULL::VARCHAR AS verification_status, published_at AS moment, publish_id
    FROM publish_log
    UNION ALL
    SELECT {RUN}, raw_page_count::INT, raw_item_count::INT, 'appended', replace(outcome, 'published', 'verified'),
        run_at, 0
    FROM (FROM winners UNION ALL FROM outcomes WHERE outcome = 'skipped_empty_source')
    WHERE ({RUN}) NOT IN (SELECT (feed_id, base_date, run_id) FROM publish_log)
)
SELECT feed_id, base_date,
    row_number() OVER (PARTITION BY feed_id, base_date ORDER BY origin DESC, moment, publish_id, run_id)::INT
        AS entry_no,
    * EXCLUDE (feed_id, base_date, moment, publish_id)
FROM entries"""

LOAD_QUOTE_BATCHES = _build_updated_staging_sql(
    "FROM quote_batches",
    f"""SELECT {RUN}, max(transformed_at) AS run_at
    FROM quote_batches ANTI JOIN ({STAGING_TABLE_CONTRACT}) USING ({RUN})
    GROUP BY ALL""",
)

UPSERT_DAILY_RANKINGS = f"""
SELECT fresh.*, if(calculated_at IS NULL, 'inserted', 'updated') AS action
FROM ({BUILD_DAILY_RANKINGS}) fresh LEFT JOIN mart_entries USING (feed_id, base_date, isin_code)
UNION ALL
SELECT *, 'kept' FROM ({build_rankings_sql("mart_entries")}) ANTI JOIN staged_quotes USING (feed_id, base_date, isin_code)"""

RECOVER_TORN_DATES = """
SELECT base_date,
    count(*) FILTER (calculated_at IS NULL) AS missing_count,
    count(*) FILTER (processed_at IS NULL) AS extra_count,
    count(*) FILTER (
        calculated_at <> processed_at OR s.short_code <> m.short_code OR s.item_name <> m.item_name
        OR s.market_category <> m.market_category OR s.open_price <> m.open_price OR s.close_price <> m.close_price
        OR s.trading_volume <> m.trading_volume OR s.trading_value <> m.trading_value
    ) AS stale_count,
    count(calculated_at) AS rows_before,
    count(processed_at) AS rows_after
FROM staged_quotes s FULL JOIN mart_entries m USING (feed_id, base_date, isin_code)
GROUP BY base_date
HAVING missing_count + extra_count + stale_count > 0"""

_NEWEST_RANKINGS = f"FROM ({BUILD_DAILY_RANKINGS}) WHERE base_date = (SELECT max(base_date) FROM staged_quotes)"

READ_RANKINGS_FOR_DATE = f"""
SELECT row_number() OVER (ORDER BY isin_code, feed_id) AS row_no, * FROM ({_NEWEST_RANKINGS}) ORDER BY row_no"""

REFRESH_DASHBOARD_TABLES = build_leaderboards_sql(_NEWEST_RANKINGS)

SERVE_MART_BY_NAME = " UNION ALL ".join(
    f"""(
    WITH mart AS ({rankings_sql})
    SELECT '{phase}' AS phase, board AS relation_name, base_date, count(*) AS row_count,
        sum(trading_volume)::DECIMAL(38,0) AS total_volume, sum(trading_value)::DECIMAL(38,0) AS total_value
    FROM (FROM ({build_leaderboards_sql("FROM mart")}) UNION ALL BY NAME SELECT 'rankings' AS board, * FROM mart)
    GROUP BY ALL)"""
    for phase, rankings_sql in [
        ("before", BUILD_DAILY_RANKINGS),
        ("after", RESTART_INTERRUPTED_PUBLISH),
    ]
)

CHECK_BACKFILL_ARGUMENTS = f"""
SELECT request_id, feed_id, {_parse_date_sql("base_date_arg")} AS first_date,
    if(end_date_arg IS NULL, first_date, {_parse_date_sql("end_date_arg")}) AS last_date,
    coalesce(num_of_rows, 100) AS page_size,
    CASE
        WHEN first_date IS NULL OR last_date IS NULL THEN 'bad_date'
        WHEN page_size < 1 THEN 'bad_page_size'
        WHEN last_date < first_date THEN 'reversed_range'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', (last_date - first_date + 1)::INT, NULL) AS day_count
FROM backfill_requests"""

_REQUESTED_DAYS = f"""
SELECT request_id, feed_id, last_date, first_date + unnest(range(day_count))::INT AS requested_base_date
FROM ({CHECK_BACKFILL_ARGUMENTS})"""

_WITH_DAY_OUTCOMES = f"WITH collected AS ({COLLECTED_PAGES}), outcomes AS (FROM ({_RUN_OUTCOMES}) QUALIFY {IS_LATEST_RUN})"

BACKFILL_DATE_RANGES = f"""{_WITH_DAY_OUTCOMES}
SELECT request_id, requested_base_date AS base_date, feed_id,
    if(earlier_failures > 0, 'not_reached', coalesce(outcome, 'failed')) AS status,
    if(earlier_failures > 0, NULL, run_id) AS run_id,
    if(status = 'published', raw_item_count, 0) AS row_count
FROM (
    SELECT *, count(*) FILTER (coalesce(outcome, 'failed') = 'failed') OVER (
        PARTITION BY request_id ORDER BY requested_base_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_failures
    FROM ({_REQUESTED_DAYS}) LEFT JOIN outcomes USING (feed_id, requested_base_date)
)"""

DAILY_REFRESH = f"""{_WITH_DAY_OUTCOMES},
candidates AS (
    SELECT trigger_id, feed_id, base_date_arg IS NULL AS searching, attempt::INT AS attempt,
        if(searching, timezone('Asia/Seoul', logical_at)::DATE - attempt::INT, {_parse_date_sql("base_date_arg")})
            AS requested_base_date
    FROM (SELECT *, unnest(range(1, if(base_date_arg IS NULL, 15, 2))) AS attempt FROM refresh_triggers)
    WHERE coalesce(num_of_rows, 100) >= 1 AND requested_base_date IS NOT NULL
),
endings AS (
    SELECT trigger_id, attempt, requested_base_date, raw_item_count,
        if(searching AND outcome = 'skipped_empty_source', 'no_trading_day', coalesce(outcome, 'failed')) AS ending
    FROM candidates LEFT JOIN outcomes USING (feed_id, requested_base_date)
    WHERE ending <> 'no_trading_day' OR attempt = 14
    QUALIFY row_number() OVER (PARTITION BY trigger_id ORDER BY attempt) = 1
)
SELECT trigger_id, feed_id, coalesce(ending, 'rejected') AS status,
    if(ending = 'no_trading_day', NULL, requested_base_date) AS base_date, coalesce(attempt, 0) AS days_tried,
    if(ending = 'published', raw_item_count, 0) AS row_count
FROM refresh_triggers LEFT JOIN endings USING (trigger_id)"""

BACKFILL_RESUME_POINTS = f"""
SELECT request_id, feed_id, count(*) AS day_count, count(*) FILTER (finished) AS finished_count,
    min(requested_base_date) FILTER (NOT finished) AS resume_date,
    coalesce(max(last_date) - resume_date + 1, 0) AS remaining_count
FROM (
    SELECT *, (feed_id, requested_base_date) IN (SELECT (feed_id, base_date) FROM publish_log) AS finished
    FROM ({_REQUESTED_DAYS})
)
GROUP BY request_id, feed_id"""

RESUME_STOPPED_BACKFILLS = f"""{_WITH_RUN_OUTCOMES},
successes AS (
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id, requested_base_date ORDER BY run_at, run_id) AS attempt
        FROM outcomes
    )
    WHERE attempt <= 3 AND outcome <> 'failed'
    QUALIFY attempt = min(attempt) OVER (PARTITION BY feed_id, requested_base_date)
),
days AS (
    SELECT *, (feed_id, requested_base_date) IN (SELECT (feed_id, base_date) FROM publish_log) AS finished
    FROM ({_REQUESTED_DAYS}) LEFT JOIN successes USING (feed_id, requested_base_date)
)
SELECT request_id, requested_base_date AS base_date, feed_id,
    if(finished, 'already_finished', if(tried, coalesce(outcome, 'failed'), 'not_reached')) AS status,
    if(tried, coalesce(attempt, 3), 0)::INT AS attempt_count, if(tried, run_id, NULL) AS run_id,
    if(tried, coalesce(raw_item_count, 0), 0) AS row_count
FROM (
    SELECT *, NOT finished AND 0 = count(*) FILTER (NOT finished AND outcome IS NULL) OVER (
        PARTITION BY request_id ORDER BY requested_base_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS tried
    FROM days
)"""

SCHEDULED_BACKFILL_PLAN = f"""
WITH available AS (
    SELECT feed_id, requested_base_date AS day FROM ({classify_responses_sql("api_responses")})
    WHERE page_no = 1 AND outcome = 'ok' AND stated_total > 0
),
starts AS (
    SELECT request_id, requested_base_date AS run_date, feed_id,
        timezone('Asia/Seoul', requested_base_date + TIME '19:00') AS logical_at,
        (
            SELECT max(day) FROM available a
            WHERE a.feed_id = d.feed_id AND day BETWEEN requested_base_date - 14 AND requested_base_date - 1
        ) AS base_date
    FROM ({_REQUESTED_DAYS}) d
)
SELECT *, count(base_date) OVER (PARTITION BY request_id, base_date ORDER BY run_date) > 1 AS is_repeat FROM starts"""
