"""DuckDB reference queries that the tests use to verify the planning queries."""

from quotelake.sources.sql import quote_columns, requests

NORMALIZE_REQUESTS_SQL = f"""
WITH {requests}
SELECT request_id, coalesce(ticker_no, 0)::INT AS ticker_no, symbol, r.day AS trade_date,
       r.day::VARCHAR AS fetch_start, (r.day + 7)::VARCHAR AS fetch_end,
       CASE WHEN r.day IS NULL THEN 'bad_date' WHEN symbol IS NULL THEN 'no_tickers' ELSE 'ok' END AS verdict
FROM requests r LEFT JOIN tickers USING (request_id)
"""

UNKNOWN_TICKERS_SQL = f"""
WITH {requests}
SELECT symbol, count(*) AS requests, min(submitted_at) AS first_asked, max(submitted_at) AS last_asked,
       EXISTS (FROM feed_bars f WHERE f.symbol = t.symbol) AS is_quoted
FROM tickers t JOIN requests USING (request_id) ANTI JOIN listings USING (symbol)
GROUP BY symbol
"""

REQUESTED_QUOTES_LOOKUP_SQL = f"""
WITH {requests}
SELECT request_id, {quote_columns}, loaded_at
FROM tickers JOIN stock_prices USING (symbol)
WHERE trade_date = day
"""

COUNT_EXISTING_SQL = f"""
WITH {requests}
SELECT request_id, day AS trade_date, count(s.symbol) AS existing_rows, existing_rows > 0 AS is_loaded
FROM tickers t LEFT JOIN stock_prices s ON s.symbol = t.symbol AND s.trade_date = day
WHERE day IS NOT NULL
GROUP BY request_id, day
"""

SKIP_IF_LOADED_SQL = f"""
WITH {requests}
SELECT request_id, day AS trade_date, t.symbol, count(s.symbol) OVER (PARTITION BY request_id) > 0 AS skipped
FROM tickers t LEFT JOIN stock_prices s ON s.symbol = t.symbol AND s.trade_date = day
WHERE day IS NOT NULL
QUALIFY s.symbol IS NULL
"""

WEEKDAY_REQUESTS_SQL = """
WITH expected AS (
    SELECT market, symbol, listed_on, delisted_on,
           unnest(generate_series(DATE '2025-05-05', DATE '2025-11-07', INTERVAL 1 DAY))::DATE AS trade_date
    FROM listings
)
SELECT market AS list_name, trade_date, count(DISTINCT symbol) FILTER (is_listed) AS tickers,
       count(DISTINCT s.symbol) FILTER (is_listed) AS stored_tickers,
       CASE WHEN count(s.symbol) = 0 THEN 'due' WHEN stored_tickers = tickers THEN 'complete'
            ELSE 'partial' END AS state
FROM (SELECT *, (trade_date < listed_on OR trade_date > delisted_on) IS NOT TRUE AS is_listed FROM expected)
LEFT JOIN stock_prices s USING (symbol, trade_date)
WHERE isodow(trade_date) <= 5
GROUP BY market, trade_date
"""

REPAIR_REQUESTS_SQL = """
WITH expected AS (
    SELECT symbol, day::DATE AS trade_date
    FROM listings JOIN generate_series(DATE '2025-05-05', DATE '2025-11-07', INTERVAL 1 DAY) AS d(day)
      ON day BETWEEN coalesce(listed_on, day) AND coalesce(delisted_on, day)
    WHERE isodow(day) <= 5
), missing AS (
    SELECT *, (row_number() OVER (PARTITION BY trade_date ORDER BY symbol) + 99) // 100 AS batch_no
    FROM expected ANTI JOIN stock_prices USING (symbol, trade_date)
)
SELECT trade_date::VARCHAR AS trade_date, batch_no::INT AS batch_no,
       string_agg(symbol, ',' ORDER BY symbol) AS tickers, count(*)::INT AS ticker_count
FROM missing
GROUP BY ALL
"""
