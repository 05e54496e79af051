"""DuckDB batch reference queries that tests compare against the streaming jobs' final results."""

from __future__ import annotations

from quotelake.ingest.sql import (
    COLLECTED_PAGES,
    RUN,
    is_blank_sql,
    classify_responses_sql,
)
from quotelake.plans.sql import PUBLISH_SNAPSHOTS, build_rankings_sql
from quotelake.reports.sql import BREADTH

STREAM_RAW_INGEST = f"""
SELECT {RUN}, page_no, response_id AS fetch_id, response_total_count, returned_item_count, collected_at
FROM ({COLLECTED_PAGES})"""

STREAM_INCREMENTAL_PUBLISH = build_rankings_sql(f"({PUBLISH_SNAPSHOTS})")

STREAM_RUN_PROGRESS = f"""
SELECT {RUN}, count(*) AS pages_seen, coalesce(sum(returned_item_count), 0)::BIGINT AS items_seen,
    max(response_total_count) FILTER (page_no = 1) AS items_expected, max(collected_at) AS last_page_at,
    list(page_no ORDER BY page_no) = range(1, pages_seen + 1) AND coalesce(items_seen = items_expected, false)
        AS is_complete
FROM (
    FROM raw_pages
    WHERE result_code = '00' AND page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY {RUN}, page_no ORDER BY collected_at, response_id) = 1
)
GROUP BY {RUN}"""

STREAM_SOURCE_HEALTH = f"""
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS call_count,
    count(*) FILTER (outcome = 'ok') AS ok_count,
    count(*) FILTER (outcome = 'timeout') AS timeout_count,
    count(*) FILTER (outcome = 'http_error') AS http_error_count,
    count(*) FILTER (outcome = 'non_json') AS non_json_count,
    count(*) FILTER (outcome = 'malformed') AS malformed_count,
    count(*) FILTER (outcome = 'api_error') AS api_error_count
FROM ({classify_responses_sql("(SELECT DISTINCT * FROM api_responses)")})
GROUP BY ALL"""

STREAM_LATEST_QUOTES = f"""
SELECT feed_id, isin_code, base_date, close_price, trading_volume, run_id, transformed_at
FROM quote_batches
WHERE NOT {is_blank_sql("isin_code")} AND base_date = requested_base_date AND close_price >= 0 AND trading_volume >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed_id, isin_code
    ORDER BY base_date DESC, transformed_at DESC, run_id DESC, close_price DESC, trading_volume DESC
)"""

STREAM_MARKET_OVERVIEW = f"""
SELECT base_date, {BREADTH},
    first(feed_id ORDER BY trading_value DESC, feed_id, isin_code) AS leader_feed_id,
    first(isin_code ORDER BY trading_value DESC, feed_id, isin_code) AS leader_isin_code
FROM staged_quotes
GROUP BY base_date"""

STREAM_PAGE_RECONCILIATION = """
SELECT source_response_id, count(*) AS quote_count, returned_item_count,
    coalesce(['short', 'matched', 'surplus'][2 + sign(quote_count - returned_item_count)], 'no_page') AS state
FROM quote_batches LEFT JOIN archived_pages ON response_id = source_response_id
WHERE source_response_id IS NOT NULL
GROUP BY source_response_id, returned_item_count"""
