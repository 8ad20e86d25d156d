"""DuckDB reference queries that the tests use to verify the data quality reports."""

from quotelake.sources.sql import (
    feed,
    measure_columns,
    nan_to_null_columns,
    responses,
    rule_counts,
    stored_bars_cte,
)

QUOTE_QUALITY_REPORT_SQL = f"""
SELECT trade_date, count(*) AS stored_rows, count(*) - count(DISTINCT symbol) AS surplus_rows,
       {rule_counts},
       isodow(trade_date) > 5 AS is_weekend,
       NOT is_weekend AND surplus_rows + incomplete_rows + non_positive_rows + inverted_rows
                          + out_of_range_rows + negative_volume_rows = 0 AS passed
FROM (SELECT * REPLACE ({nan_to_null_columns}) FROM stock_prices)
GROUP BY trade_date
"""

STALE_QUOTE_RUNS_SQL = f"""
WITH {stored_bars_cte}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY trade_date) AS run
    FROM stored_bars
    WHERE isfinite(close) AND close > 0
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars, close
FROM numbered
GROUP BY symbol, close, run
HAVING bars >= 3
"""

FEED_STORE_RECONCILIATION_SQL = f"""
WITH {feed}, {stored_bars_cte}, compared AS (
    SELECT symbol, trade_date, theirs, ours,
           CASE WHEN isfinite(theirs.close) AND isfinite(ours.close) THEN abs(theirs.close - ours.close) END AS gap
    FROM (SELECT symbol, trade_date, struct_pack({measure_columns}) AS theirs FROM final_bars)
    FULL JOIN (SELECT symbol, trade_date, struct_pack({measure_columns}) AS ours
               FROM (SELECT * REPLACE ({nan_to_null_columns}) FROM stored_bars)) USING (symbol, trade_date)
)
SELECT trade_date, count(*) - count(ours) AS only_feed, count(*) - count(theirs) AS only_stored,
       count(*) FILTER (theirs IS NOT DISTINCT FROM ours) AS matching,
       count(*) - only_feed - only_stored - matching AS differing,
       max(gap) AS max_close_gap, first(symbol ORDER BY gap DESC, symbol) FILTER (gap > 0) AS worst_symbol
FROM compared
GROUP BY trade_date
"""

MISSING_SESSION_RANGES_SQL = f"""
WITH {feed}, sessions AS (
    SELECT market, trade_date, row_number() OVER (PARTITION BY market ORDER BY trade_date) AS session_no
    FROM usable JOIN listings USING (symbol)
    WHERE trade_date <= (SELECT max(trade_date) FROM stock_prices)
    GROUP BY market, trade_date
), missing AS (
    SELECT *, session_no - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS run
    FROM listings JOIN sessions USING (market) ANTI JOIN stock_prices USING (symbol, trade_date)
    WHERE trade_date BETWEEN coalesce(listed_on, trade_date) AND coalesce(delisted_on, trade_date)
)
SELECT symbol, market, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS sessions
FROM missing
GROUP BY symbol, market, run
"""

MARKET_HOLIDAYS_SQL = f"""
WITH {feed}, sessions AS (
    SELECT DISTINCT market, trade_date AS session FROM usable JOIN listings USING (symbol)
), days AS (
    SELECT market, unnest(generate_series(min(session), max(session), INTERVAL 1 DAY))::DATE AS trade_date
    FROM sessions
    GROUP BY market
)
SELECT market, trade_date, max(session) FILTER (session < trade_date) AS last_session,
       min(session) FILTER (session > trade_date) AS next_session
FROM days JOIN sessions USING (market)
WHERE isodow(trade_date) <= 5
GROUP BY market, trade_date
HAVING NOT bool_or(session = trade_date)
"""

PROVIDER_RELIABILITY_SQL = f"""
WITH {responses}, judged AS (
    SELECT response_id, verdict IN ('empty', 'wide', 'flat') AS is_readable FROM verdicts
)
SELECT received_at::DATE AS day, count(*) AS calls, count(error_text) AS errors,
       count(*) FILTER (error_text IS NULL AND NOT is_readable) AS unreadable,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (attempt > 1 AND is_readable) AS answered_retries
FROM feed_responses JOIN judged USING (response_id)
GROUP BY day
"""

DUPLICATE_LANDED_FILES_SQL = """
SELECT file_id, landed_at, file_format, ticker,
       first(file_id) OVER copies AS original_id, first(landed_at) OVER copies AS first_landed_at
FROM feed_files
WHERE body <> ''
WINDOW copies AS (PARTITION BY file_format, ticker, body ORDER BY landed_at, file_id)
QUALIFY file_id <> original_id
"""

FEED_DELIVERY_LAG_SQL = f"""
WITH {feed}, zones AS (
    SELECT symbol, time_zone AS zone FROM listings WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), arrivals AS (
    SELECT symbol, trade_date, timezone(coalesce(min(zone), 'UTC'), timezone('UTC', min(received_at))) AS arrived
    FROM usable LEFT JOIN zones USING (symbol)
    GROUP BY symbol, trade_date
)
SELECT coalesce(market, '(unlisted)') AS market, (arrived::DATE - trade_date)::INT AS lag_days,
       hour(arrived)::INT AS local_hour, count(*) AS bars
FROM arrivals LEFT JOIN listings USING (symbol)
GROUP BY ALL
"""

BAR_REVISION_HISTORY_SQL = f"""
WITH {feed}, marked AS (
    SELECT *, ({measure_columns}) IS DISTINCT FROM lag(({measure_columns})) OVER in_order AS starts
    FROM usable
    WINDOW in_order AS (PARTITION BY symbol, trade_date ORDER BY received_at, bar_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY symbol, trade_date ORDER BY received_at, bar_id) AS version_no
    FROM marked
), versions AS (
    SELECT symbol, trade_date, version_no::INT AS version_no, {measure_columns},
           count(*) AS deliveries, min(received_at) AS valid_from
    FROM numbered
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY symbol, trade_date ORDER BY version_no) AS valid_to FROM versions
"""
