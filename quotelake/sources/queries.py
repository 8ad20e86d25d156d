"""Queries that read the provider data in a dataset directory as typed bars."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.frames import spread
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.dataset import read_with_inferred_schema, read_table
from quotelake.sources.providers import bars_from_feed, fetch_windows
from quotelake.sources.responses import audit_shapes
from quotelake.sources.wide_feed import unpivot_tickers

log = logging.getLogger(__name__)


def provider_window_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the bars available from the provider as of each request's submission time.

    Returns one row per request, ticker and date in the week starting on the requested date, using the latest
    delivery at submission time. Later corrections are excluded, so the result reflects a past load's input.
    """
    source = bars_from_feed(read_table(spark, sf_dir, "feed_bars"))
    return fetch_windows(read_table(spark, sf_dir, "ingest_requests"), source)


def unpivot_wide_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the wide feed into one typed row per download, date and ticker.

    Tickers are inferred from the feed's struct columns. Structs with no measures produce no rows. Bars
    with a missing date or a fractional volume are rejected, and the rejection counts are logged.
    """
    bars = unpivot_tickers(read_with_inferred_schema(spark, sf_dir, "feed_wide"))
    rejection_counts = dict(
        bars.filter("reason IS NOT NULL").groupBy("reason").count().collect()
    )
    if rejection_counts:
        log.warning(
            "rejected bars by reason: %s; wide_feed_rejects lists them",
            rejection_counts,
        )
    return bars.filter("reason IS NULL").select("download_id", *QUOTE_COLUMNS)


def wide_feed_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the bars rejected by `unpivot_wide_feed` so that they can be fetched again.

    The `reason` is 'date' or 'volume'.
    """
    bars = unpivot_tickers(read_with_inferred_schema(spark, sf_dir, "feed_wide"))
    return bars.filter("reason IS NOT NULL").select(
        "download_id", "trade_date", "symbol", "reason"
    )


def response_shape_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every stored response to detect provider schema drift.

    The `verdict` is the response shape (wide or flat) or the reason there are no bars to load. For responses
    with bars, also reports the date count, the bar count and the measures missing from any bar.
    """
    return audit_shapes(
        spread(read_table(spark, sf_dir, "feed_responses"), "response_id")
    )
