"""DuckDB reference SQL that the tests use to verify the source queries.

The lower-case names are CTEs and SQL fragments reused by other packages' statements.
"""

from quotelake.schema import PRICES

quote_columns = "trade_date, open, high, low, close, adj_close, volume, symbol"
measure_columns = "open, high, low, close, adj_close, volume"
nan_to_null_columns = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in PRICES
)


def parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast(left({expr}, 10) AS DATE) END"""


def parse_integer_sql(expr: str) -> str:
    number = f"try_cast({expr} AS DECIMAL(38, 15))"
    return f"CASE WHEN {number} = floor({number}) THEN try_cast({number} AS BIGINT) END"


def json_measures(bar: str) -> str:
    return f"""
        try_cast({bar} ->> 'Open' AS DOUBLE) AS open, try_cast({bar} ->> 'High' AS DOUBLE) AS high,
        try_cast({bar} ->> 'Low' AS DOUBLE) AS low, try_cast({bar} ->> 'Close' AS DOUBLE) AS close,
        try_cast({bar} ->> 'Adj Close' AS DOUBLE) AS adj_close,
        {parse_integer_sql(f"{bar} ->> 'Volume'")} AS volume"""


provider_names = "['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']"

# Violation count for each validation rule. Expects rows without NaN values.
rule_counts = f"""
    count(*) FILTER (list_count([{measure_columns}]) < 6) AS incomplete_rows,
    count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0) AS non_positive_rows,
    count(*) FILTER (low > high) AS inverted_rows,
    count(*) FILTER (open < low OR open > high OR close < low OR close > high) AS out_of_range_rows,
    count(*) FILTER (volume < 0) AS negative_volume_rows"""

# Defines requests(request_id, submitted_at, day) and tickers(request_id, day, symbol, ticker_no).
requests = r"""
requests AS (
    SELECT request_id, submitted_at,
           CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND trade_date NOT LIKE '0000%' THEN try_cast(trade_date AS DATE) END AS day
    FROM ingest_requests
), ticker_parts AS (
    SELECT request_id, place,
           upper(regexp_replace(part, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g')) AS symbol
    FROM ingest_requests, unnest(string_split(tickers, ',')) WITH ORDINALITY AS p(part, place)
), tickers AS (
    SELECT request_id, day, symbol,
           row_number() OVER (PARTITION BY request_id ORDER BY min(place)) AS ticker_no
    FROM ticker_parts JOIN requests USING (request_id)
    WHERE symbol <> ''
    GROUP BY request_id, day, symbol
)"""

# Defines deliveries (deduplicated, NaN replaced with NULL), usable (those with a key and at least
# one measure) and final_bars (the latest usable delivery per symbol and trade date).
feed = f"""
deliveries AS (
    SELECT DISTINCT * REPLACE ({nan_to_null_columns}), bar_ts::DATE AS trade_date FROM feed_bars
), usable AS (
    SELECT * FROM deliveries
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND coalesce({measure_columns}) IS NOT NULL
), final_bars AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, bar_id DESC) = 1
)"""

# Defines stored_bars (the most recently loaded version of each bar).
stored_bars_cte = """
stored_bars AS (
    SELECT * FROM stock_prices
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY loaded_at DESC) = 1
)"""

# Defines raw_bars (every bar of every response) and verdicts (one classification per response).
responses = f"""
bodies AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN try_cast(body AS JSON) END AS doc
    FROM feed_responses
), elements AS (
    SELECT response_id, place, element, {parse_date_sql("(element ->> 'Date')")} AS trade_date
    FROM bodies, unnest(json_extract(doc, '$[*]')) WITH ORDINALITY AS e(element, place)
), wide_bars AS (
    SELECT response_id, place, member.key AS ticker, member.value AS bar
    FROM elements, json_each(element) AS member
    WHERE member.type = 'OBJECT'
), raw_bars AS (
    SELECT response_id, place, trade_date, ticker, coalesce(bar, element) AS bar,
           json_type(element) IS NOT DISTINCT FROM 'OBJECT' AS is_object
    FROM elements LEFT JOIN wide_bars USING (response_id, place)
), verdicts AS (
    SELECT response_id, request_id, attempt, received_at,
           CASE WHEN any_value(body) IS NULL THEN 'no_body'
                WHEN any_value(doc) IS NULL OR NOT bool_and(is_object) THEN 'malformed'
                WHEN count(place) = 0 THEN 'empty'
                WHEN count(trade_date) < count(*) THEN 'no_date'
                WHEN bool_or(len(list_filter({provider_names}, lambda name:
                         json_type(json_extract(bar, name)) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) > 0)
                  OR count(bar ->> 'Volume') > count({parse_integer_sql("bar ->> 'Volume'")}) THEN 'bad_measure'
                WHEN count(ticker) > 0 THEN 'wide'
                ELSE 'flat' END AS verdict
    FROM bodies LEFT JOIN raw_bars USING (response_id)
    GROUP BY response_id, request_id, attempt, received_at
)"""

# Adds answers (the first valid response per request), asked_bars (bars with at least one measure for
# the requested tickers, from any valid response) and day_bars (each answer's bars for the requested date).
answer_ctes = f"""{requests}, {responses},
readable AS (
    SELECT * FROM verdicts WHERE verdict IN ('empty', 'wide', 'flat')
), answers AS (
    SELECT * FROM readable QUALIFY response_id = min(response_id) OVER (PARTITION BY request_id)
), asked_bars AS (
    SELECT request_id, response_id, received_at, place, day, trade_date, symbol, {json_measures("bar")}
    FROM raw_bars JOIN readable USING (response_id) JOIN tickers USING (request_id)
    WHERE (ticker = symbol OR (ticker IS NULL AND ticker_no = 1))
      AND coalesce({measure_columns}) IS NOT NULL
), day_bars AS (
    SELECT * FROM asked_bars SEMI JOIN answers USING (response_id) WHERE trade_date = day
)"""

# Defines bars (the unpivoted wide feed, with a rejection reason for each bar that cannot be loaded).
wide_feed_ctes = f"""
ticker_structs AS (
    SELECT download_id, fetched_at, bar_ts::DATE AS trade_date, upper(ticker) AS symbol, unnest(bar)
    FROM (UNPIVOT feed_wide ON COLUMNS(* EXCLUDE (download_id, fetched_at, bar_ts))
          INTO NAME ticker VALUE bar)
), cleaned AS (
    SELECT * REPLACE ({nan_to_null_columns}, if(isnan(volume), NULL, volume) AS volume) FROM ticker_structs
), bars AS (
    SELECT * REPLACE (try_cast(volume AS BIGINT) AS volume),
           CASE WHEN trade_date IS NULL THEN 'date'
                WHEN volume IS DISTINCT FROM try_cast(volume AS BIGINT) THEN 'volume' END AS reason
    FROM cleaned
    WHERE coalesce({measure_columns}) IS NOT NULL
)"""

UNPIVOT_WIDE_FEED_SQL = f"WITH {wide_feed_ctes} SELECT download_id, {quote_columns} FROM bars WHERE reason IS NULL"

WIDE_FEED_REJECTS_SQL = f"""
WITH {wide_feed_ctes}
SELECT download_id, trade_date, symbol, reason FROM bars WHERE reason IS NOT NULL
"""

PROVIDER_WINDOW_FETCH_SQL = f"""
WITH {requests}, {feed}
SELECT request_id, {quote_columns}
FROM tickers JOIN requests USING (request_id, day) JOIN usable USING (symbol)
WHERE trade_date >= day AND trade_date < day + 7 AND received_at <= submitted_at
QUALIFY row_number() OVER (
    PARTITION BY request_id, symbol, trade_date ORDER BY received_at DESC, bar_id DESC) = 1
"""

RESPONSE_SHAPE_AUDIT_SQL = f"""
WITH {responses}, shapes AS (
    SELECT response_id, count(DISTINCT trade_date)::INT AS days, count(*)::INT AS bars,
           concat_ws(',', if(bool_and(json_exists(bar, 'Open')), NULL, 'Open'),
                          if(bool_and(json_exists(bar, 'High')), NULL, 'High'),
                          if(bool_and(json_exists(bar, 'Low')), NULL, 'Low'),
                          if(bool_and(json_exists(bar, 'Close')), NULL, 'Close'),
                          if(bool_and(json_exists(bar, 'Adj Close')), NULL, 'Adj Close'),
                          if(bool_and(json_exists(bar, 'Volume')), NULL, 'Volume')) AS missing_fields
    FROM raw_bars JOIN verdicts USING (response_id)
    WHERE verdict IN ('wide', 'flat')
    GROUP BY response_id
)
SELECT response_id, verdict, days, bars, missing_fields FROM verdicts LEFT JOIN shapes USING (response_id)
"""
