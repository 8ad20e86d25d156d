"""Parse and validate load requests: a date and a ticker list submitted by a user or scheduler."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.binding import with_columns_computed_once
from quotelake.functions.dates import format_date, parse_request_date, utc_now
from quotelake.functions.tickers import split_tickers
from quotelake.operators.frames import create_local_dataframe
from quotelake.sources.dataset import table_schema

# Number of days to fetch from the provider, starting at the requested date.
FETCH_DAYS = 7


def single_request(
    spark: SparkSession, trade_date: date | str, tickers: Sequence[str] | str
) -> DataFrame:
    """Build a single-row request table from one run's arguments."""
    tickers_csv = tickers if isinstance(tickers, str) else ",".join(tickers)
    row = (1, utc_now(), "manual", str(trade_date), tickers_csv)
    return create_local_dataframe(spark, [row], table_schema("ingest_requests"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse `trade_date` into a date and `tickers` into an array, and add a `verdict`.

    The verdict is 'bad_date', 'no_tickers' or 'ok'. Other columns are preserved.
    """
    parsed = with_columns_computed_once(
        requests.withColumnsRenamed({"trade_date": "_date", "tickers": "_tickers"}),
        trade_date=parse_request_date(F.col("_date")),
        tickers=split_tickers(F.col("_tickers")),
    )
    verdict = (
        F.when(F.col("trade_date").isNull(), "bad_date")
        .when(F.size("tickers") == 0, "no_tickers")
        .otherwise("ok")
    )
    return parsed.drop("_date", "_tickers").withColumn("verdict", verdict)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed requests that have a valid date and at least one ticker."""
    return validate_requests(requests).filter("verdict = 'ok'").drop("verdict")


def requested_days(requests: DataFrame) -> DataFrame:
    """Parse each raw request's `trade_date` without reading its tickers."""
    return requests.select(parse_request_date(F.col("trade_date")).alias("trade_date"))


def requested_keys(parsed_requests: DataFrame) -> DataFrame:
    """Explode parsed requests into one (request_id, trade_date, symbol) row per ticker."""
    return parsed_requests.select(
        "request_id", "trade_date", F.explode("tickers").alias("symbol")
    )


def build_fetch_plan(requests: DataFrame) -> DataFrame:
    """Return the date range to fetch per request and ticker. `ticker_no` is 0 if there are no tickers."""
    trade_date = F.col("trade_date")
    return (
        validate_requests(requests)
        .select("*", F.posexplode_outer("tickers").alias("place", "symbol"))
        .select(
            "request_id",
            F.coalesce(F.col("place") + 1, F.lit(0)).alias("ticker_no"),
            "symbol",
            "trade_date",
            format_date(trade_date).alias("fetch_start"),
            format_date(F.date_add(trade_date, FETCH_DAYS)).alias("fetch_end"),
            "verdict",
        )
    )


def find_unlisted_tickers(
    requests: DataFrame, listings: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return requested tickers that have no listing, with request counts and first and last request times.

    A ticker that appears in the feed (`is_quoted`) is only missing its listing; any other is likely a typo.
    """
    request_stats = (
        validate_requests(requests)
        .withColumn("symbol", F.explode("tickers"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("requests"),
            F.min("submitted_at").alias("first_asked"),
            F.max("submitted_at").alias("last_asked"),
        )
    )
    quoted = feed.groupBy("symbol").agg(F.lit(True).alias("is_quoted"))
    return (
        request_stats.join(listings, "symbol", "left_anti")
        .join(quoted, "symbol", "left")
        .fillna({"is_quoted": False})
    )
