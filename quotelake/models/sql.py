"""DuckDB reference query that the tests use to verify the feature table."""

from quotelake.versioning.sql import history

TAGGED_FEATURE_TABLE_SQL = f"""
WITH RECURSIVE {history}
SELECT symbol, trade_date, adj_close / lag(adj_close, 1) OVER series - 1 AS return_1,
       adj_close / lag(adj_close, 5) OVER series - 1 AS return_5,
       avg(volume) OVER (series ROWS 4 PRECEDING) AS mean_volume_5,
       lead(trade_date) OVER series AS target_date, lead(adj_close) OVER series / adj_close - 1 AS target_return
FROM current_bars
WHERE ref_name = 'train_v1' AND isfinite(adj_close) AND adj_close > 0
WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER series > 5 AND target_date IS NOT NULL
"""
