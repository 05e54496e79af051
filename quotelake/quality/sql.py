"""The audits stated a second time, in DuckDB's SQL, for the tests to compare with."""

from __future__ import annotations

from quotelake.ingest.sql import (
    QUOTE_COLUMNS,
    RUN,
    is_blank_sql,
    decode_pages_sql,
    quotes_of,
)
from quotelake.schemas import QUOTE_FIELDS, RAW

_REQUIRED_FIELDS = [
    field
    for field in QUOTE_FIELDS
    if field.column not in ("price_change", "change_rate")
]

_VALUE_CHECKS = [
    *(
        ("negative", field.column, f"{field.column} < 0")
        for field in _REQUIRED_FIELDS
        if field.type == "bigint"
    ),
    ("high_below_low", "high_price", "high_price < low_price"),
    ("wrong_date", "base_date", "base_date <> requested_base_date"),
    *(
        (
            "bad_format",
            code,
            f"NOT {is_blank_sql(code)} AND NOT regexp_full_match({code}, '{pattern}')",
        )
        for code, pattern in [
            ("short_code", "[A-Z0-9]{6}"),
            ("isin_code", "[A-Z]{2}[A-Z0-9]{9}[0-9]"),
        ]
    ),
    (
        "duplicate_key",
        "isin_code",
        f"copy_count > 1 AND base_date IS NOT NULL AND NOT {is_blank_sql('isin_code')}",
    ),
]

_QUOTE_KEY_WINDOW = f"PARTITION BY {RUN}, base_date, isin_code"


def _build_violations_sql(rows: str, checks: list[tuple[str, str, str]]) -> str:
    """Each row once per ``(rule, column, condition)`` that holds for it."""
    found = ", ".join(
        f"if({condition}, ['{rule}', '{column}'], NULL)"
        for rule, column, condition in checks
    )
    return f"""
    SELECT *, finding[1] AS rule, finding[2] AS column_name
    FROM (SELECT *, unnest([{found}]) AS finding FROM ({rows}))
    WHERE finding IS NOT NULL"""


def build_quote_findings_sql(raw: str) -> str:
    rows = f"""
    SELECT *, count(*) OVER ({_QUOTE_KEY_WINDOW}) AS copy_count,
        row_number() OVER ({_QUOTE_KEY_WINDOW} ORDER BY page_no, item_pos) AS copy_no
    FROM ({quotes_of(raw)})"""
    unparsable = [
        ("unparsable", name, f"{name} IS NULL AND NOT {is_blank_sql(source)}")
        for source, name, _ in QUOTE_FIELDS
    ]
    missing = [
        ("missing", field.column, is_blank_sql(field.source))
        for field in _REQUIRED_FIELDS
    ]
    return _build_violations_sql(rows, [*unparsable, *missing, *_VALUE_CHECKS])


_PAGES = f"""
SELECT *, coalesce(
    json_type(doc, '$.response.header') = 'OBJECT' AND json_type(doc, '$.response.body') = 'OBJECT', false
) AS enveloped
FROM ({decode_pages_sql("raw_pages", "payload")})
WHERE result_code = '00'"""

_PAGE_CHECKS = {
    "bad_page_no": "coalesce(page_no, 0) < 1",
    "bad_total_count": "coalesce(response_total_count, -1) < 0",
    "bad_item_count": "coalesce(returned_item_count, -1) < 0",
    "bad_envelope": "NOT enveloped",
    "bad_result_code": "enveloped AND NOT succeeded",
    "bad_item_shape": "enveloped AND badly_shaped",
    "item_count_mismatch": "enveloped AND NOT badly_shaped AND len(items) IS DISTINCT FROM returned_item_count",
    "page_no_mismatch": """enveloped AND json_exists(doc, '$.response.body.pageNo')
        AND coalesce(stated_page_no <> page_no, true)""",
    "total_count_mismatch": """enveloped AND json_exists(doc, '$.response.body.totalCount')
        AND coalesce(stated_total <> response_total_count, true)""",
}

RAW_PAGE_AUDIT = f"""
SELECT response_id, rule, {RUN}
FROM ({_build_violations_sql(_PAGES, [(rule, "", broken) for rule, broken in _PAGE_CHECKS.items()])})"""

RAW_RUN_GATE = f"""
WITH profiles AS (
    SELECT {RUN}, count(*) AS pages, max(page_no) AS max_page_no, max(response_total_count) AS total_count,
        sum(returned_item_count)::BIGINT AS item_count,
        bool_or(response_id IN (SELECT response_id FROM ({RAW_PAGE_AUDIT}))) AS has_bad_page,
        count(DISTINCT response_total_count) AS totals, list(page_no ORDER BY page_no) AS numbers
    FROM raw_pages
    WHERE result_code = '00'
    GROUP BY {RUN}
)
SELECT {RUN}, coalesce(pages, 0) AS page_count, max_page_no, total_count, item_count,
    CASE
        WHEN pages IS NULL THEN 'no_pages'
        WHEN has_bad_page THEN 'bad_page'
        WHEN totals > 1 THEN 'total_varies'
        WHEN numbers <> range(1, max_page_no + 1) THEN 'page_sequence'
        WHEN item_count <> total_count THEN 'item_sum'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict IN ('no_pages', 'bad_page') THEN 'quality' WHEN verdict <> 'ok' THEN 'pagination' END
        AS error_class
FROM (SELECT DISTINCT {RUN} FROM raw_pages) LEFT JOIN profiles USING ({RUN})"""

PAGE_GAPS_AND_REPEATS = f"""
WITH pages AS (
    SELECT {RUN}, page_no, count(*) AS copies, lag(page_no, 1, 0) OVER (PARTITION BY {RUN} ORDER BY page_no) AS before
    FROM raw_pages
    WHERE result_code = '00' AND page_no >= 1
    GROUP BY {RUN}, page_no
)
SELECT {RUN}, before + 1 AS first_page_no, page_no - 1 AS last_page_no, 'missing' AS problem, 0::BIGINT AS copies
FROM pages WHERE page_no > before + 1
UNION ALL
SELECT {RUN}, page_no, page_no, 'repeated', copies FROM pages WHERE copies > 1"""

_RAW_CONSTRAINTS = [
    *(("not_null", column, f"{column} IS NULL") for column in RAW),
    *(
        ("out_of_range", column, f"{column} < 1")
        for column in ("page_no", "requested_num_of_rows")
    ),
    *(
        ("out_of_range", column, f"{column} < 0")
        for column in ("response_total_count", "returned_item_count")
    ),
    ("out_of_range", "http_status", "http_status < 100 OR http_status > 599"),
    ("not_json", "payload", "NOT json_valid(payload)"),
    ("duplicate_page", "page_no", "copy_count > 1"),
]

RAW_TABLE_CONTRACT = f"""
WITH counted AS (SELECT *, count(page_no) OVER (PARTITION BY {RUN}, page_no) AS copy_count FROM raw_pages)
SELECT response_id, rule, column_name FROM ({_build_violations_sql("FROM counted", _RAW_CONSTRAINTS)})"""

QUOTE_ROW_AUDIT = f"""
SELECT source_response_id, item_pos, rule, column_name,
    if(rule = 'duplicate_key', 'pagination', 'quality') AS error_class, {RUN}
FROM ({build_quote_findings_sql("raw_pages")})"""

QUOTE_RUN_GATE = f"""
WITH findings AS ({build_quote_findings_sql("raw_pages")}),
bad_items AS (SELECT {RUN}, count(DISTINCT (source_response_id, item_pos)) AS bad FROM findings GROUP BY ALL),
first_findings AS (
    SELECT {RUN}, rule, page_no, item_pos FROM findings
    WHERE rule <> 'duplicate_key' OR copy_no > 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {RUN}
        ORDER BY CASE rule WHEN 'unparsable' THEN 1 WHEN 'wrong_date' THEN 3 WHEN 'bad_format' THEN 4 ELSE 2 END,
            page_no, item_pos, list_position(['missing', 'duplicate_key', 'negative', 'high_below_low'], rule)
    )
)
SELECT {RUN}, item_count, coalesce(bad, 0) AS bad_item_count,
    if(item_count = 0, 'empty', coalesce(rule, 'ok')) AS verdict, page_no, item_pos,
    coalesce(rule = 'duplicate_key', false) AS retryable
FROM (FROM ({RAW_RUN_GATE}) WHERE verdict = 'ok')
LEFT JOIN bad_items USING ({RUN})
LEFT JOIN first_findings USING ({RUN})"""

QUALITY_SCORECARD = f"""
WITH findings AS (
    SELECT {RUN}, 'page' AS layer, rule, response_id, 0 AS item_pos FROM ({RAW_PAGE_AUDIT})
    UNION
    SELECT {RUN}, 'quote', rule, source_response_id, item_pos FROM ({QUOTE_ROW_AUDIT})
),
checked AS (SELECT requested_base_date, count(*) AS pages, sum(len(items)) AS items FROM ({_PAGES}) GROUP BY ALL)
SELECT requested_base_date, layer, rule, count(*) AS bad_count, count(DISTINCT (feed_id, run_id)) AS run_count,
    count(DISTINCT feed_id) AS feed_count, max(if(layer = 'page', pages, items))::BIGINT AS checked_count,
    bad_count / checked_count AS bad_share
FROM findings JOIN checked USING (requested_base_date)
GROUP BY requested_base_date, layer, rule"""

DUPLICATE_QUOTE_KEYS = f"""
SELECT {RUN}, base_date, isin_code, count(*) AS copies, count(DISTINCT source_response_id) AS page_count,
    count(DISTINCT json_array({QUOTE_COLUMNS}, change_rate::VARCHAR)) > 1 AS conflicting
FROM quote_batches
WHERE base_date IS NOT NULL AND NOT {is_blank_sql("isin_code")}
GROUP BY ALL
HAVING count(*) > 1"""

_KNOWN_PAGES = (
    "SELECT response_id FROM archived_pages UNION ALL SELECT response_id FROM raw_pages"
)

_BATCH_CHECKS = [
    *(
        ("missing", field.column, is_blank_sql(f"{field.column}::VARCHAR"))
        for field in _REQUIRED_FIELDS
    ),
    ("missing", "source_response_id", "source_response_id IS NULL"),
    (
        "unknown_source",
        "source_response_id",
        "source_response_id IS NOT NULL AND NOT is_known",
    ),
    *_VALUE_CHECKS,
]

STAGING_TABLE_CONTRACT = f"""
WITH counted AS (
    SELECT *, count(*) OVER ({_QUOTE_KEY_WINDOW}) AS copy_count, source_response_id IN ({_KNOWN_PAGES}) AS is_known
    FROM quote_batches
)
SELECT {RUN}, rule, column_name, count(*) AS row_count FROM ({_build_violations_sql("FROM counted", _BATCH_CHECKS)}) GROUP BY ALL"""

QUOTE_KEY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, base_date, count(*) AS row_count,
        count(DISTINCT json_array(feed_id, isin_code)) AS unique_key_count,
        count(DISTINCT source_response_id) AS source_page_count
    FROM {table} WHERE base_date IS NOT NULL GROUP BY base_date"""
    for table in ("staged_quotes", "quote_batches")
)

_IS_LATEST_PUBLISH = "row_number() OVER (PARTITION BY feed_id, base_date ORDER BY published_at DESC, publish_id DESC) = 1"

STAGING_LOAD_AUDIT = f"""
SELECT feed_id, base_date, expected_row_count::BIGINT AS expected_row_count,
    expected_page_count::BIGINT AS expected_page_count, count(isin_code) AS row_count,
    count(DISTINCT isin_code) AS unique_isin_count, count(DISTINCT source_response_id) AS source_page_count,
    CASE
        WHEN row_count <> expected_row_count THEN 'row_count_mismatch'
        WHEN unique_isin_count <> row_count THEN 'duplicate_isin'
        WHEN source_page_count <> expected_page_count THEN 'page_count_mismatch'
        ELSE 'ok'
    END AS verdict
FROM (FROM publish_log WHERE expected_row_count > 0 QUALIFY {_IS_LATEST_PUBLISH})
LEFT JOIN staged_quotes USING (feed_id, base_date)
GROUP BY feed_id, base_date, expected_row_count, expected_page_count"""

_STAGING_MART_JOIN = (
    "staged_quotes FULL JOIN mart_entries USING (feed_id, base_date, isin_code)"
)

VERIFY_PUBLISHED_SNAPSHOTS = f"""
SELECT feed_id, base_date, run_id, expected_row_count::BIGINT AS expected_row_count,
    if(expected_row_count = 0, 0, count(processed_at)) AS staging_row_count,
    if(expected_row_count = 0, 0, count(calculated_at)) AS mart_row_count,
    if(expected_row_count = 0, NULL, count(*) FILTER ((processed_at IS NULL) <> (calculated_at IS NULL)))
        AS key_mismatch_count,
    CASE
        WHEN expected_row_count = 0 THEN 'skipped_empty_source'
        WHEN staging_row_count <> expected_row_count THEN 'staging_count_mismatch'
        WHEN mart_row_count <> expected_row_count THEN 'mart_count_mismatch'
        WHEN key_mismatch_count > 0 THEN 'key_mismatch'
        ELSE 'verified'
    END AS verification_status
FROM (FROM publish_log QUALIFY {_IS_LATEST_PUBLISH})
LEFT JOIN (SELECT feed_id, base_date, processed_at, calculated_at FROM {_STAGING_MART_JOIN}) USING (feed_id, base_date)
GROUP BY feed_id, base_date, run_id, expected_row_count"""

SNAPSHOT_KEY_MISMATCHES = f"""
SELECT feed_id, base_date, isin_code, if(calculated_at IS NULL, 'staging_only', 'mart_only') AS side,
    count(processed_at) OVER snapshot = 0 OR count(calculated_at) OVER snapshot = 0 AS whole_snapshot
FROM {_STAGING_MART_JOIN}
WINDOW snapshot AS (PARTITION BY feed_id, base_date)
QUALIFY processed_at IS NULL OR calculated_at IS NULL"""

STAGING_ORPHANS = f"""
SELECT feed_id, base_date, isin_code, source_response_id
FROM staged_quotes
WHERE source_response_id NOT IN ({_KNOWN_PAGES})"""
