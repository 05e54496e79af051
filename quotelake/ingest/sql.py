"""DuckDB SQL reference implementations of the ingest outputs, used as expected results in tests.

Each dataset must be registered as a view with the same name.
"""

from __future__ import annotations

import re

from quotelake.schemas import QUOTE_FIELDS

RUN = "feed_id, requested_base_date, run_id"

_SPACE = r"[\t-\r\x{85}\p{Z}]"


def is_blank_sql(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '{_SPACE}*'), true)"


def _cast_if(expr: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


def _extract_count(key: str) -> str:
    return _cast_if(
        f"json_extract_string(doc, '$.response.body.{key}')", "[+-]?[0-9]+", "INT"
    )


def decode_pages_sql(table: str, json_column: str) -> str:
    """Build a query that adds the fields parsed from ``json_column`` to each row of ``table``."""
    return f"""
    SELECT *,
        coalesce(json_extract(doc, '$.response.header.resultCode')::VARCHAR = '"00"', false) AS succeeded,
        json_extract_string(doc, '$.response.header.resultMsg') AS message,
        {_extract_count("pageNo")} AS stated_page_no,
        {_extract_count("totalCount")} AS stated_total,
        CASE
            WHEN json_type(node) = 'ARRAY' THEN json_extract(node, '$[*]')
            WHEN json_type(node) = 'OBJECT' AND len(json_keys(node)) > 0 THEN [node]
            ELSE []
        END AS items,
        coalesce(
            json_type(node) NOT IN ('ARRAY', 'OBJECT', 'NULL') AND node::VARCHAR NOT IN ('""', '0', '0.0', 'false'),
            false
        ) AS badly_shaped
    FROM (
        SELECT *, json_extract(doc, '$.response.body.items.item') AS node
        FROM (SELECT *, try_cast({json_column} AS JSON) AS doc FROM {table})
    )"""


def classify_responses_sql(table: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN doc IS NULL THEN 'non_json'
        WHEN json_extract_string(doc, '$.response.header.resultCode') IS NULL THEN 'malformed'
        WHEN NOT succeeded THEN 'api_error'
        WHEN message IS NULL OR stated_total IS NULL THEN 'malformed'
        ELSE 'ok'
    END AS outcome
    FROM ({decode_pages_sql(table, "body")})"""


def page_items_sql(raw_table: str) -> str:
    fields = ", ".join(
        f"json_extract_string(item, '$.{field.source}') AS {field.source}"
        for field in QUOTE_FIELDS
    )
    return f"""
    SELECT {RUN}, page_no, response_id AS source_response_id, item_pos::INT AS item_pos, {fields}
    FROM (
        SELECT *, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS item_pos
        FROM ({decode_pages_sql(raw_table, "payload")})
        WHERE result_code = '00'
    )"""


def quotes_of(raw_table: str) -> str:
    def cast_field(source: str, sql_type: str) -> str:
        trimmed = f"regexp_replace({source}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
        return {
            "string": source,
            "date": f"if(regexp_full_match({trimmed}, '[0-9]{{8}}'), try_strptime({trimmed}, '%Y%m%d')::DATE, NULL)",
            "bigint": _cast_if(trimmed, "[+-]?[0-9]+", sql_type),
            "decimal(38,18)": _cast_if(
                trimmed, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", sql_type
            ),
        }[sql_type]

    columns = ", ".join(
        f"{cast_field(source, sql_type)} AS {column}"
        for source, column, sql_type in QUOTE_FIELDS
    )
    unparsable = ", ".join(
        f"if({column} IS NULL AND NOT {is_blank_sql(source)}, '{column}', NULL)"
        for source, column, _ in sorted(QUOTE_FIELDS, key=lambda field: field.column)
    )
    return f"""
    SELECT *, concat_ws(',', {unparsable}) AS unparsable_columns
    FROM (SELECT *, {columns} FROM ({page_items_sql(raw_table)}))"""


RESPONSE_TRIAGE = f"""
SELECT DISTINCT fetch_id, {RUN}, page_no, outcome, coalesce(content_type, 'unknown') AS content_type,
    CASE outcome
        WHEN 'http_error' THEN http_status::VARCHAR
        WHEN 'api_error' THEN message
        WHEN 'non_json' THEN if(length(line) > 200, line[:200] || '...', line)
    END AS detail
FROM (
    SELECT *, trim(regexp_replace(coalesce(body, ''), '{_SPACE}+', ' ', 'g'), ' ') AS line
    FROM ({classify_responses_sql("api_responses")})
)"""

PLANNED_ANSWERS = f"""
WITH answers AS (
    FROM ({classify_responses_sql("api_responses")})
    QUALIFY row_number() OVER (PARTITION BY {RUN}, page_no ORDER BY fetched_at, fetch_id) = 1
),
plans AS (
    SELECT {RUN}, stated_total AS run_total, greatest(1, ceil(stated_total / requested_num_of_rows))::INT AS page_count
    FROM answers
    WHERE page_no = 1 AND outcome = 'ok'
)
FROM answers JOIN plans USING ({RUN}) WHERE page_no <= page_count"""

PAGE_PLAN = f"""
SELECT {RUN}, number::INT AS page_no, page_count,
    greatest(0, least(requested_num_of_rows, run_total - (number - 1) * requested_num_of_rows))::INT
        AS expected_item_count,
    ({RUN}, number) IN (SELECT ({RUN}, page_no::BIGINT) FROM api_responses) AS answered
FROM (SELECT *, unnest(range(1, page_count + 1)) AS number FROM ({PLANNED_ANSWERS}) WHERE page_no = 1)"""

COLLECTED_RUNS = f"""
WITH judged AS (
    SELECT {RUN}, page_count, run_total, CASE
        WHEN count(*) FILTER (outcome = 'ok') < page_count THEN 'fetch_failed'
        WHEN bool_or(
            stated_total < 0 OR badly_shaped
            OR (json_exists(doc, '$.response.body.pageNo') AND stated_page_no IS DISTINCT FROM page_no)
        ) THEN 'quality_failed'
        WHEN count(DISTINCT stated_total) > 1 OR sum(len(items)) <> run_total THEN 'pagination_failed'
        ELSE 'stored'
    END AS verdict
    FROM ({PLANNED_ANSWERS})
    GROUP BY {RUN}, page_count, run_total
)
SELECT {RUN}, run_at, coalesce(verdict, 'fetch_failed') AS status,
    if(verdict = 'stored', page_count::BIGINT, NULL) AS raw_page_count,
    if(verdict = 'stored', run_total::BIGINT, NULL) AS raw_item_count
FROM (SELECT {RUN}, max(fetched_at) AS run_at FROM api_responses GROUP BY ALL) LEFT JOIN judged USING ({RUN})"""

COLLECTED_PAGES = f"""
SELECT fetch_id AS response_id, {RUN}, page_no, requested_num_of_rows, stated_total AS response_total_count,
    len(items)::INT AS returned_item_count, http_status, '00' AS result_code, message AS result_message,
    fetched_at AS collected_at, body AS payload
FROM ({PLANNED_ANSWERS}) SEMI JOIN (FROM ({COLLECTED_RUNS}) WHERE status = 'stored') USING ({RUN})"""

COLLECTION_RETRY_OUTCOMES = f"""
SELECT feed_id, requested_base_date,
    CASE WHEN statuses[used] = 'stored' THEN 'succeeded' WHEN used = 3 THEN 'exhausted' ELSE 'retry_due' END AS outcome,
    used::INT AS attempts_used, ids[used] AS last_run_id, statuses[used] AS last_status,
    len(ids) - used AS later_run_count
FROM (
    SELECT *, coalesce(list_position(statuses[:3], 'stored'), len(statuses[:3])) AS used
    FROM (
        SELECT feed_id, requested_base_date,
            list(status ORDER BY run_at, run_id) AS statuses, list(run_id ORDER BY run_at, run_id) AS ids
        FROM ({COLLECTED_RUNS})
        GROUP BY ALL
    )
)"""

FLATTEN_PAGE_ITEMS = f"""
SELECT source_response_id, item_pos,
    {", ".join(f"{field.source} AS {re.sub('(?=[A-Z])', '_', field.source).lower()}" for field in QUOTE_FIELDS)}
FROM ({page_items_sql("raw_pages")})"""

QUOTE_COLUMNS = ", ".join(field.column for field in QUOTE_FIELDS)

STANDARDIZE_QUOTES = f"""
SELECT source_response_id, item_pos, {QUOTE_COLUMNS}, unparsable_columns FROM ({quotes_of("raw_pages")})"""

_FIRST_PAGES = f"""
SELECT {RUN}, response_id, response_total_count FROM raw_pages WHERE result_code = '00'
QUALIFY row_number() OVER (PARTITION BY {RUN} ORDER BY page_no NULLS LAST, response_id) = 1"""

REPLAY_RAW_TO_QUOTES = f"""
SELECT {RUN}, source_response_id, item_pos, {QUOTE_COLUMNS}
FROM ({quotes_of("raw_pages")}) JOIN ({_FIRST_PAGES}) USING ({RUN})
WINDOW run AS (PARTITION BY {RUN})
QUALIFY count(*) OVER run = response_total_count AND max(unparsable_columns) OVER run = ''"""

UNREPLAYABLE_RUNS = f"""
SELECT {RUN},
    CASE
        WHEN count(response_id) = 0 THEN 'no_pages'
        WHEN max(unparsable_columns) <> '' THEN 'unparsable'
        WHEN count(item_pos) IS DISTINCT FROM max(response_total_count) THEN 'item_count'
    END AS reason,
    if(reason = 'item_count', 'pagination', 'quality') AS error_class
FROM (SELECT DISTINCT {RUN} FROM raw_pages)
LEFT JOIN ({_FIRST_PAGES}) USING ({RUN})
LEFT JOIN ({quotes_of("raw_pages")}) USING ({RUN})
GROUP BY {RUN}
HAVING reason IS NOT NULL"""
