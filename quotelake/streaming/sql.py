"""DuckDB reference queries that the tests use to verify the final output of each stream."""

from quotelake.sources.sql import feed, quote_columns

INCREMENTAL_INGEST_SQL = f"""
WITH {feed}
SELECT {quote_columns}
FROM usable ANTI JOIN stock_prices USING (symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at, bar_id) = 1
"""

STREAM_UPSERT_BARS_SQL = (
    f"WITH {feed} SELECT {quote_columns}, bar_id, received_at FROM final_bars"
)

STREAM_WEEKLY_BARS_SQL = f"""
WITH {feed}
SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start, arg_min(open, trade_date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS days
FROM final_bars
GROUP BY ALL
"""

# Expected contents of the streamed branch, excluding commit IDs, which depend on micro-batch boundaries.
USABLE_DELIVERIES_SQL = f"WITH {feed} SELECT bar_id, {quote_columns} FROM usable"

STREAM_ARRIVAL_MONITOR_SQL = f"""
WITH {feed}
SELECT date_trunc('hour', received_at) AS window_start, coalesce(channel, '(none)') AS channel,
       count(*) AS deliveries, count(*) FILTER (bar_id NOT IN (SELECT bar_id FROM usable)) AS unusable,
       count(*) FILTER (received_at::DATE - trade_date > 1) AS late
FROM deliveries
GROUP BY 1, 2
"""

STREAM_DELIVERY_BURSTS_SQL = """
WITH arrivals AS (
    SELECT coalesce(channel, '(none)') AS channel, received_at, date_trunc('minute', received_at) AS moment, bar_ts
    FROM feed_bars
), starts AS (
    SELECT channel, moment FROM (SELECT DISTINCT channel, moment FROM arrivals)
    QUALIFY coalesce(moment > lag(moment) OVER (PARTITION BY channel ORDER BY moment) + INTERVAL 30 MINUTES, true)
)
SELECT a.channel, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS feed_rows,
       max(bar_ts::DATE) AS newest_trade_date
FROM arrivals a ASOF JOIN starts s ON a.channel = s.channel AND a.moment >= s.moment
GROUP BY a.channel, s.moment
HAVING max(a.moment) + INTERVAL 30 MINUTES <= (SELECT max(moment) FROM arrivals) - INTERVAL 60 MINUTES
"""

STREAM_REQUEST_TIMEOUTS_SQL = """
WITH timely AS (
    SELECT * FROM ingest_requests JOIN feed_responses USING (request_id)
    WHERE received_at BETWEEN submitted_at AND submitted_at + INTERVAL 10 MINUTES
), answers AS (
    SELECT request_id, response_id, attempt, (epoch_us(received_at) - epoch_us(submitted_at)) // 1000000 AS wait_seconds
    FROM timely
    WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, response_id) = 1
)
SELECT request_id,
       CASE WHEN response_id IS NOT NULL THEN 'answered' WHEN calls > 0 THEN 'failed' ELSE 'timed_out' END AS status,
       coalesce(calls, 0) AS responses, response_id, attempt, wait_seconds
FROM ingest_requests
LEFT JOIN (SELECT request_id, count(*) AS calls FROM timely GROUP BY request_id) USING (request_id)
LEFT JOIN answers USING (request_id)
"""
