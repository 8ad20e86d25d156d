"""DuckDB reference queries that the tests use to verify the analytics results."""

from quotelake.sources.sql import nan_to_null_columns, stored_bars_cte

# Defines the `returns` CTE: bars with a valid adjusted close, plus their row number and daily_return.
returns = f"""{stored_bars_cte},
returns AS MATERIALIZED (
    SELECT *, row_number() OVER series AS bar_no, lag(trade_date) OVER series AS previous_date,
           adj_close / lag(adj_close) OVER series AS ratio, ratio - 1 AS daily_return
    FROM stored_bars
    WHERE isfinite(adj_close) AND adj_close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
)"""

PERIOD_BARS_SQL = f"""
WITH {stored_bars_cte}, bars AS (
    SELECT * REPLACE ({nan_to_null_columns}), unnest(['week', 'month']) AS period FROM stored_bars
)
SELECT symbol, period, date_trunc(period, trade_date)::DATE AS period_start,
       arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
       arg_max(adj_close, trade_date) AS adj_close, sum(volume)::BIGINT AS volume, count(*) AS days
FROM bars
GROUP BY ALL
"""

DAILY_RETURNS_SQL = f"""
WITH {returns}
SELECT symbol, trade_date, adj_close, previous_date, daily_return AS simple_return, ln(ratio) AS log_return,
       adj_close / arg_min(adj_close, trade_date) OVER (PARTITION BY symbol) AS growth
FROM returns
"""

ROLLING_PRICE_STATS_SQL = f"""
WITH {returns}
SELECT symbol, trade_date,
       if(bar_no >= 5, avg(adj_close) OVER (series ROWS 4 PRECEDING), NULL) AS mean_5,
       if(bar_no >= 20, avg(adj_close) OVER (series ROWS 19 PRECEDING), NULL) AS mean_20,
       max(adj_close) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS high_28d,
       min(adj_close) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS low_28d,
       if(bar_no > 20, sqrt(252 * avg(daily_return ^ 2) OVER (series ROWS 19 PRECEDING)), NULL) AS volatility_20
FROM returns
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
"""

EXPONENTIAL_AVERAGES_SQL = f"""
WITH RECURSIVE {returns}, smoothed AS (
    SELECT symbol, trade_date, bar_no, adj_close AS ema_12, adj_close AS ema_26, NULL::DOUBLE AS variance
    FROM returns
    WHERE bar_no = 1
    UNION ALL
    SELECT r.symbol, r.trade_date, r.bar_no, 2 / 13 * adj_close + 11 / 13 * ema_12,
           2 / 27 * adj_close + 25 / 27 * ema_26,
           coalesce(0.94 * variance + 0.06 * daily_return ^ 2, daily_return ^ 2)
    FROM smoothed s JOIN returns r ON r.symbol = s.symbol AND r.bar_no = s.bar_no + 1
)
SELECT symbol, trade_date, ema_12, ema_26, sqrt(variance) AS volatility FROM smoothed
"""

MAX_DRAWDOWN_SQL = f"""
WITH {returns}, falls AS (
    SELECT *, max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak, 1 - adj_close / peak AS fall
    FROM returns
), troughs AS (
    SELECT symbol, peak, fall, if(fall > 0, trade_date, NULL) AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trade_date) = 1
)
SELECT symbol, fall AS max_drawdown,
       max(trade_date) FILTER (trade_date <= trough_date AND adj_close = peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND adj_close >= peak) AS recovery_date
FROM troughs JOIN returns USING (symbol)
GROUP BY ALL
"""

FORWARD_FILLED_CLOSES_SQL = f"""
WITH {stored_bars_cte}, closes AS (
    SELECT symbol, trade_date AS source_date, close FROM stored_bars WHERE isfinite(close) AND close > 0
), days AS (
    SELECT symbol, unnest(generate_series(min(source_date), max(source_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM closes
    GROUP BY symbol
)
SELECT days.*, close, source_date, (trade_date - source_date)::INT AS age_days
FROM days ASOF JOIN closes ON days.symbol = closes.symbol AND trade_date >= source_date
WHERE isodow(trade_date) <= 5
"""

ADJUSTMENT_EVENTS_SQL = f"""
WITH {stored_bars_cte}
SELECT symbol, trade_date, lag(trade_date) OVER series AS previous_date,
       lag(adj_close / close) OVER series AS previous_factor, adj_close / close AS factor,
       factor / previous_factor AS step
FROM stored_bars
WHERE isfinite(close) AND close > 0 AND isfinite(adj_close) AND adj_close > 0
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY step > 1.01 OR step < 0.99
"""

DAILY_TOP_MOVERS_SQL = f"""
WITH {returns}, moves AS (
    SELECT coalesce(market, '(unlisted)') AS market, trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
           symbol, daily_return
    FROM returns LEFT JOIN listings USING (symbol)
    WHERE daily_return <> 0
)
SELECT market, trade_date, side,
       row_number() OVER (PARTITION BY market, trade_date, side ORDER BY abs(daily_return) DESC, symbol)::INT AS place,
       symbol, daily_return
FROM moves
QUALIFY place <= 10
"""

MARKET_BREADTH_DASHBOARD_SQL = f"""
WITH {returns}, moves AS (
    SELECT returns.*, coalesce(market, '(unknown)') AS market_name, coalesce(sector, '(unknown)') AS sector_name
    FROM returns LEFT JOIN listings USING (symbol)
    WHERE daily_return IS NOT NULL
)
SELECT trade_date,
       CASE WHEN market_name IS NULL THEN 'total' WHEN sector_name IS NULL THEN 'market' ELSE 'sector' END AS level,
       coalesce(market_name, '(all)') AS market, coalesce(sector_name, '(all)') AS sector,
       count(*) FILTER (daily_return > 0) AS advancing, count(*) FILTER (daily_return < 0) AS declining,
       count(*) FILTER (daily_return = 0) AS unchanged, median(daily_return) AS median_return,
       coalesce(sum(close * volume) FILTER (isfinite(close) AND close > 0 AND volume > 0), 0) AS turnover
FROM moves
GROUP BY trade_date, ROLLUP (market_name, sector_name)
"""

INDEX_BETA_SQL = f"""
WITH {returns}, paired AS (
    SELECT s.symbol, i.daily_return AS x, s.daily_return AS y
    FROM returns s JOIN returns i USING (previous_date, trade_date)
    WHERE i.symbol = '^ZQX' AND s.symbol <> '^ZQX'
)
SELECT symbol, count(*) AS pairs, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM paired
GROUP BY symbol
HAVING count(*) >= 20
"""

WIDE_CLOSE_EXPORT_SQL = f"""
WITH {stored_bars_cte}, closes AS (
    SELECT symbol, trade_date, strftime(trade_date, 'm%Y_%m') AS month,
           if(isfinite(close) AND close > 0, close, NULL) AS close
    FROM stored_bars
)
PIVOT closes ON month IN ('m2025_05', 'm2025_06', 'm2025_07', 'm2025_08', 'm2025_09', 'm2025_10')
USING arg_max(close, trade_date)
GROUP BY symbol
"""
