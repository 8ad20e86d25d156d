"""DuckDB reference queries that the tests use to verify the results of the table queries."""

from quotelake.sources.sql import (
    feed,
    measure_columns,
    nan_to_null_columns,
    quote_columns,
    stored_bars_cte,
)

QUOTE_TABLE_BOOTSTRAP_SQL = """
SELECT 'column' AS kind, name,
       CASE name WHEN 'trade_date' THEN 'date' WHEN 'volume' THEN 'bigint' WHEN 'symbol' THEN 'string'
                 ELSE 'double' END AS value,
       filled_rows
FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE loaded_at)) FROM stock_prices)
      ON COLUMNS(*) INTO NAME name VALUE filled_rows)
UNION ALL
VALUES ('property', 'write.format.default', 'parquet', NULL),
       ('property', 'commit.message', 'Initial table creation', NULL)
"""

SQL_OVER_VIEW_SQL = """
SELECT symbol, count(*) AS stored_rows, count(DISTINCT trade_date) AS days,
       min(trade_date) AS first_date, max(trade_date) AS last_date, sum(volume)::BIGINT AS total_volume,
       (max(max(trade_date)) OVER () - max(trade_date))::INT AS days_behind
FROM stock_prices
GROUP BY symbol
"""

# Expected partition statistics, excluding the file count, which depends on the writer.
PARTITION_FIGURES_SQL = f"""
SELECT trade_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       min(if(isnan(value), NULL, value)) AS lower_bound, max(if(isnan(value), NULL, value)) AS upper_bound,
       min(symbol) AS min_symbol, max(symbol) AS max_symbol
FROM stock_prices UNPIVOT INCLUDE NULLS (value FOR column_name IN ({measure_columns}))
GROUP BY ALL
"""

ORC_ROUNDTRIP_SQL = f"SELECT {quote_columns} FROM stock_prices"

SCHEMA_EVOLUTION_SQL = f"""
WITH batches AS (
    SELECT batch_id, 3 AS schema_version, unnest(schema_v3) FROM legacy_prices WHERE schema_v3 IS NOT NULL
    UNION ALL BY NAME
    SELECT * RENAME (vol AS volume), 2 AS schema_version
    FROM (SELECT batch_id, unnest(schema_v2) FROM legacy_prices WHERE schema_v2 IS NOT NULL)
    UNION ALL BY NAME
    SELECT * EXCLUDE (origin) RENAME (vol AS volume, ticker AS symbol), 1 AS schema_version
    FROM (SELECT batch_id, unnest(schema_v1) FROM legacy_prices WHERE schema_v1 IS NOT NULL)
)
SELECT batch_id, schema_version, {quote_columns}, origin FROM batches
"""

UPSERT_CORRECTIONS_SQL = f"""
WITH {feed}, {stored_bars_cte}, old AS (
    SELECT * REPLACE ({nan_to_null_columns}) FROM stored_bars
), changed AS (
    SELECT f.*, if(o.symbol IS NULL, 'inserted', 'updated') AS action
    FROM final_bars f LEFT JOIN old o ON o.symbol = f.symbol AND o.trade_date = f.trade_date
    WHERE o.symbol IS NULL OR (f.received_at > o.loaded_at
        AND (f.open, f.high, f.low, f.close, f.adj_close, f.volume)
            IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.adj_close, o.volume))
)
SELECT {quote_columns}, received_at AS loaded_at, action FROM changed
UNION ALL
SELECT {quote_columns}, loaded_at, 'kept' FROM old ANTI JOIN changed USING (symbol, trade_date)
"""

OVERWRITE_RESTATED_DAYS_SQL = f"""
WITH {feed}, restated AS (
    SELECT {quote_columns} FROM final_bars WHERE trade_date BETWEEN '2025-09-01' AND '2025-09-30'
)
SELECT * FROM restated
UNION ALL
SELECT {quote_columns} FROM stock_prices ANTI JOIN restated USING (trade_date)
"""

COMPACT_QUOTE_TABLE_SQL = f"""
WITH {stored_bars_cte}, counts AS (
    SELECT symbol, trade_date, count(*) AS stored_rows, count(DISTINCT loaded_at) AS loads
    FROM stock_prices
    GROUP BY ALL
)
SELECT {quote_columns}, loaded_at, stored_rows, loads FROM stored_bars JOIN counts USING (symbol, trade_date)
"""
