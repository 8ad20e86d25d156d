"""Helpers for building synthetic test data and collecting results."""

import json
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.operators.frames import create_local_dataframe
from quotelake.sources.dataset import table_schema

MONDAY = date(2025, 6, 2)
TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = (
    MONDAY + timedelta(days) for days in range(1, 6)
)
NOON = datetime(2025, 6, 2, 12)
NAN, INF = float("nan"), float("inf")


def make_df(spark: SparkSession, schema: StructType | str, *rows: dict) -> DataFrame:
    """Build a DataFrame from dicts keyed by column name. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def bar(
    symbol: str | None, day: date | None = MONDAY, close: float | None = 1.0, **more
) -> dict:
    return {"symbol": symbol, "trade_date": day, "close": close, **more}


def quotes(spark: SparkSession, *bars: dict) -> DataFrame:
    """Build a `stock_prices` DataFrame from bars."""
    return make_df(
        spark,
        table_schema("stock_prices"),
        *({"loaded_at": NOON} | bar for bar in bars)
    )


def feed(spark: SparkSession, *bars: dict) -> DataFrame:
    """Build a long-format `feed_bars` DataFrame from bars, received in `bar_id` order."""

    def to_feed_row(bar: dict) -> dict:
        bar_ts = bar["trade_date"] and datetime.combine(bar["trade_date"], time())
        return {
            "bar_ts": bar_ts,
            "received_at": NOON + timedelta(seconds=bar["bar_id"]),
        } | bar

    bars_with_ids = ({"bar_id": bar_id} | bar for bar_id, bar in enumerate(bars, 1))
    return make_df(spark, table_schema("feed_bars"), *map(to_feed_row, bars_with_ids))


def requests(
    spark: SparkSession, *request_args: tuple[date | str, str | None]
) -> DataFrame:
    """Build `ingest_requests` rows from (day, tickers) pairs, with IDs from 1, submitted a minute apart."""
    rows = (
        (request_id, NOON + timedelta(minutes=request_id), "manual", str(day), tickers)
        for request_id, (day, tickers) in enumerate(request_args, 1)
    )
    return create_local_dataframe(spark, rows, table_schema("ingest_requests"))


def responses(spark: SparkSession, *payloads: tuple[int, str | None]) -> DataFrame:
    """Build `feed_responses` rows from (request_id, body) pairs, with IDs from 1."""
    rows = (
        (response_id, request_id, 1, NOON, None, body)
        for response_id, (request_id, body) in enumerate(payloads, 1)
    )
    return create_local_dataframe(spark, rows, table_schema("feed_responses"))


def make_wide_response_body(day: date, **closes: float | None) -> str:
    return json.dumps(
        [
            {"Date": str(day)}
            | {ticker: {"Close": close} for ticker, close in closes.items()}
        ]
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or tuples for several (all by default). Nulls sort first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def closes(df: DataFrame) -> list[tuple]:
    return values(df, "symbol", "trade_date", "close")


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest index in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(index: int) -> int:
        while parents[index] != index:
            index = parents[index]
        return index

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [int(find_root(index)) for index in range(num_nodes)]
