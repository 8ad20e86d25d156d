"""DuckDB reference queries used by the tests to verify ingestion results."""

from quotelake.sources.sql import (
    answer_ctes,
    parse_date_sql,
    feed,
    json_measures,
    measure_columns,
    nan_to_null_columns,
    provider_names,
    quote_columns,
    requests,
    parse_integer_sql,
    wide_feed_ctes,
)
from quotelake.versioning.sql import history

_outcomes_cte = f"""{answer_ctes},
figures AS (
    SELECT r.*, a.attempt, a.response_id,
           (SELECT count(*) FROM tickers t WHERE t.request_id = r.request_id) AS ticker_count,
           (SELECT count(*) FROM tickers t JOIN stock_prices s USING (symbol)
            WHERE t.request_id = r.request_id AND s.trade_date = t.day) AS existing_rows,
           (SELECT count(*) FROM feed_responses f WHERE f.request_id = r.request_id) AS responses,
           (SELECT count(DISTINCT symbol) FROM day_bars b WHERE b.request_id = r.request_id) AS fetched
    FROM requests r LEFT JOIN answers a USING (request_id)
), outcomes AS (
    SELECT *, CASE WHEN day IS NULL OR ticker_count = 0 THEN 'invalid'
                   WHEN existing_rows > 0 THEN 'skipped'
                   WHEN response_id IS NULL THEN 'failed'
                   WHEN fetched = 0 THEN 'empty'
                   ELSE 'loaded' END AS status
    FROM figures
)"""

DAILY_INGEST_SQL = f"""
WITH {_outcomes_cte}
SELECT {quote_columns}
FROM day_bars
WHERE request_id IN (SELECT request_id FROM outcomes WHERE status = 'loaded')
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY request_id, place) = 1
"""

BRANCH_DAILY_INGEST_SQL = f"""
WITH RECURSIVE {history}, stock_prices AS (FROM on_main)
SELECT * FROM ({DAILY_INGEST_SQL})
"""

FETCHED_NEW_KEYS_SQL = f"""
WITH RECURSIVE {history}, {answer_ctes}
SELECT DISTINCT symbol, trade_date FROM day_bars ANTI JOIN on_main USING (symbol, trade_date)
"""

INGEST_RUN_REPORT_SQL = f"""
WITH {_outcomes_cte}
SELECT request_id, status, ticker_count::INT AS ticker_count, existing_rows, responses,
       if(status IN ('loaded', 'empty'), attempt, NULL) AS attempt,
       if(status = 'loaded', fetched, 0)::INT AS fetched
FROM outcomes
"""

INGEST_SEQUENTIAL_REPLAY_SQL = f"""
WITH RECURSIVE {_outcomes_cte},
queue AS MATERIALIZED (
    SELECT request_id, day, row_number() OVER (PARTITION BY day ORDER BY submitted_at, request_id) AS turn,
           (SELECT list(symbol) FROM tickers t WHERE t.request_id = o.request_id) AS asked,
           (SELECT list(symbol) FROM day_bars b WHERE b.request_id = o.request_id) AS got
    FROM outcomes o
    WHERE status NOT IN ('invalid', 'skipped')
), run AS (
    SELECT DISTINCT day, 0::BIGINT AS turn, NULL::BIGINT AS request_id, false AS blocked, []::VARCHAR[] AS held
    FROM queue
    UNION ALL
    SELECT q.day, q.turn, q.request_id, list_has_any(held, asked),
           if(list_has_any(held, asked), held, list_concat(held, got))
    FROM run JOIN queue q ON q.day = run.day AND q.turn = run.turn + 1
)
SELECT request_id, if(blocked, 'skipped', o.status) AS status,
       if(NOT blocked AND o.status = 'loaded', fetched, 0)::INT AS rows_added
FROM outcomes o LEFT JOIN run USING (request_id)
"""

RESPONSE_WINDOW_HARVEST_SQL = f"""
WITH {answer_ctes}
SELECT {quote_columns}, response_id,
       count(DISTINCT response_id) OVER (PARTITION BY symbol, trade_date) AS sightings
FROM asked_bars ANTI JOIN stock_prices USING (symbol, trade_date)
WHERE trade_date >= day AND trade_date < day + 7
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY received_at DESC, response_id DESC, place) = 1
"""

SCHEDULED_WEEKDAY_INGEST_SQL = f"""
WITH {feed}, loaded AS (
    SELECT DISTINCT market, trade_date FROM stock_prices JOIN listings USING (symbol)
)
SELECT {quote_columns}
FROM final_bars JOIN listings USING (symbol) ANTI JOIN loaded USING (market, trade_date)
WHERE trade_date BETWEEN '2025-05-05' AND '2025-11-07' AND isodow(trade_date) <= 5
"""

GAP_FILL_INGEST_SQL = f"""
WITH {requests}, {feed}
SELECT {quote_columns}
FROM final_bars f ANTI JOIN stock_prices USING (symbol, trade_date)
WHERE EXISTS (FROM tickers t WHERE t.symbol = f.symbol AND t.day = f.trade_date)
"""

WIDE_FEED_INGEST_SQL = f"""
WITH {wide_feed_ctes}
SELECT {quote_columns}
FROM bars ANTI JOIN stock_prices USING (symbol, trade_date)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY fetched_at DESC, download_id DESC,
             open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC) = 1
"""

CONFORM_LONG_FEED_SQL = f"""
WITH {feed}
SELECT bar_id, {quote_columns},
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN trade_date IS NULL THEN 'no_date'
            WHEN coalesce({measure_columns}) IS NULL THEN 'no_measures'
            ELSE 'accepted' END AS verdict
FROM deliveries
"""

_lines_cte = r"""
lines AS (
    SELECT file_id, file_format, ticker, line_no, line
    FROM feed_files, unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY AS l(line, line_no)
)"""

_csv_lines_cte = f"""{_lines_cte},
cells AS (
    SELECT l.*, string_split(h.line, ',') AS names, string_split(l.line, ',') AS cell,
           if('Symbol' IN names, cell[list_position(names, 'Symbol')], l.ticker) AS symbol,
           {parse_date_sql("cell[list_position(names, 'Date')]")} AS trade_date
    FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.file_format = 'csv' AND l.line_no > 1 AND l.line <> ''
), numbers AS (
    SELECT *, list_transform({provider_names}, lambda name:
                  nullif(nullif(cell[list_position(names, name)], ''), 'NaN')) AS number
    FROM cells
), judged AS (
    SELECT *, {parse_integer_sql("number[6]")} AS volume,
           CASE WHEN 'Date' NOT IN names OR ('Symbol' NOT IN names AND coalesce(ticker, '') = '')
                    THEN 'missing_column'
                WHEN len(cell) <> len(names) THEN 'cell_count'
                WHEN symbol = '' THEN 'symbol'
                WHEN trade_date IS NULL THEN 'date'
                WHEN len(list_filter(number, lambda text: NOT regexp_full_match(
                         text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) > 0 THEN 'number'
                WHEN number[6] IS NOT NULL AND volume IS NULL THEN 'volume' END AS reason
    FROM numbers
)"""

CSV_FEED_LOAD_SQL = f"""
WITH {_csv_lines_cte}
SELECT file_id, trade_date, number[1]::DOUBLE AS open, number[2]::DOUBLE AS high, number[3]::DOUBLE AS low,
       number[4]::DOUBLE AS close, number[5]::DOUBLE AS adj_close, volume, symbol
FROM judged
WHERE reason IS NULL
"""

CSV_LINE_QUARANTINE_SQL = f"""
WITH {_csv_lines_cte}
SELECT file_id, line_no::INT AS line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""

_json_lines_cte = f"""{_lines_cte},
objects AS (
    SELECT *, try_cast(line AS JSON) AS bar FROM lines WHERE file_format = 'jsonl' AND line <> ''
), judged AS (
    SELECT *, {parse_date_sql("(bar ->> 'Date')")} AS trade_date, {json_measures("bar")},
           coalesce(bar ->> 'Symbol', ticker) AS symbol,
           CASE WHEN json_type(bar) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(bar, 'Symbol') NOT IN ('NULL', 'VARCHAR') OR coalesce(symbol, '') = '' THEN 'symbol'
                WHEN trade_date IS NULL THEN 'date'
                WHEN len(list_filter({provider_names}, lambda name: json_extract_string(bar, name) <> 'NaN'
                         AND json_type(json_extract(bar, name)) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) > 0
                    THEN 'number'
                WHEN (bar ->> 'Volume') <> 'NaN' AND volume IS NULL THEN 'volume' END AS reason
    FROM objects
)"""

JSONL_FEED_LOAD_SQL = f"""
WITH {_json_lines_cte}
SELECT file_id, trade_date, {nan_to_null_columns}, volume, symbol FROM judged WHERE reason IS NULL
"""

JSONL_LINE_QUARANTINE_SQL = f"""
WITH {_json_lines_cte}
SELECT file_id, line_no::INT AS line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""

SCHEDULED_PROVIDER_INGEST_SQL = f"""
WITH {feed}, days AS (
    SELECT day::DATE AS trade_date, day + to_days(if(isodow(day) = 5, 3, 1)) + INTERVAL 17 HOURS AS run_at
    FROM generate_series(DATE '2025-05-05', DATE '2025-11-07', INTERVAL 1 DAY) AS calendar(day) WHERE isodow(day) <= 5
), skipped AS (
    SELECT DISTINCT market, trade_date, true AS is_skipped FROM stock_prices JOIN listings USING (symbol)
), loaded AS (
    SELECT {quote_columns}, true AS is_loaded
    FROM usable JOIN days USING (trade_date) JOIN listings USING (symbol) ANTI JOIN skipped USING (market, trade_date)
    WHERE received_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, bar_id DESC) = 1
)
SELECT market, run_at, CASE WHEN is_skipped THEN 'skipped' WHEN is_loaded THEN 'loaded' ELSE 'no_bar' END AS status,
       {quote_columns}
FROM (FROM listings, days) LEFT JOIN skipped USING (market, trade_date) LEFT JOIN loaded USING (symbol, trade_date)
"""

PLAIN_TABLE_UPKEEP_SQL = f"""
WITH {feed}, differing AS (
    SELECT {quote_columns} FROM stock_prices EXCEPT SELECT {quote_columns} FROM final_bars
), changed AS (
    SELECT {quote_columns}, 'inserted' AS action FROM final_bars ANTI JOIN stock_prices USING (symbol, trade_date)
    UNION ALL
    SELECT {quote_columns}, 'updated' FROM final_bars SEMI JOIN differing USING (symbol, trade_date)
)
FROM changed UNION SELECT {quote_columns}, 'kept' FROM stock_prices ANTI JOIN changed USING (symbol, trade_date)
"""
