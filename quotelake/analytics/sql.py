"""Brute-force DuckDB SQL for the exact analytics queries, used as reference implementations in tests."""

from __future__ import annotations

from quotelake.reports.sql import HISTORY_WINDOW, RETURNS

INSTRUMENT_IDENTITY_CHAINS = """
WITH RECURSIVE codes AS (SELECT DISTINCT feed_id, isin_code, short_code FROM staged_quotes),
links AS (SELECT feed_id, a.isin_code, b.isin_code AS other FROM codes a JOIN codes b USING (feed_id, short_code)),
reached AS (
    FROM links
    UNION
    SELECT r.feed_id, r.isin_code, l.other
    FROM reached r JOIN links l ON l.feed_id = r.feed_id AND l.isin_code = r.other
)
SELECT r.feed_id, r.isin_code, first(other ORDER BY base_date DESC, other) AS current_isin_code,
    count(DISTINCT other) AS chain_size, min(base_date) AS chain_first_date
FROM reached r JOIN staged_quotes q ON q.feed_id = r.feed_id AND q.isin_code = r.other
GROUP BY ALL"""

CORRELATED_INSTRUMENT_PAIRS = f"""
WITH gains AS (SELECT feed_id, base_date, isin_code, gain FROM ({RETURNS}) WHERE gain IS NOT NULL)
SELECT feed_id, a.isin_code AS isin_a, b.isin_code AS isin_b, count(*) AS shared_days,
    corr(a.gain, b.gain) AS correlation
FROM gains a JOIN gains b USING (feed_id, base_date)
WHERE a.isin_code < b.isin_code
GROUP BY ALL
HAVING shared_days >= 20 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain) AND correlation >= 0.7"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE pairs AS ({CORRELATED_INSTRUMENT_PAIRS}),
links AS (SELECT feed_id, unnest([isin_a, isin_b]) AS isin_code, unnest([isin_b, isin_a]) AS other FROM pairs),
reached AS (
    FROM links
    UNION
    SELECT r.feed_id, r.isin_code, l.other
    FROM reached r JOIN links l ON l.feed_id = r.feed_id AND l.isin_code = r.other
)
FROM (SELECT feed_id, isin_code, min(other) AS group_isin_code, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN (SELECT feed_id, isin_code, count(*) AS link_count FROM links GROUP BY ALL) USING (feed_id, isin_code)"""

SMOOTHED_PRICE_TREND = f"""
SELECT feed_id, base_date, isin_code,
    list_reduce(closes, lambda average, price: average + 2 / 13 * (price - average)) AS ema_12,
    list_reduce(closes, lambda average, price: average + 2 / 27 * (price - average)) AS ema_26
FROM (SELECT *, list(close_price::DOUBLE) OVER history AS closes FROM staged_quotes {HISTORY_WINDOW})"""
