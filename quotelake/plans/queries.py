"""Load planning queries over a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.pruning import prune_by_dates
from quotelake.plans.guard import (
    is_loaded,
    lookup_quotes,
    find_missing_keys,
    with_existing_rows,
)
from quotelake.plans.repair import plan_repairs
from quotelake.plans.requests import (
    build_fetch_plan,
    filter_valid_requests,
    find_unlisted_tickers,
)
from quotelake.plans.schedule import schedule_coverage
from quotelake.sources.dataset import read_table
from quotelake.tables.catalog import write_scratch_table


def normalize_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's normalized arguments, with one row per ticker.

    Tickers are trimmed, uppercased and deduplicated. `fetch_start` and `fetch_end` give the date range to
    request from the provider. Invalid requests are kept, with the `verdict` 'bad_date' or 'no_tickers'.
    """
    return build_fetch_plan(read_table(spark, sf_dir, "ingest_requests"))


def unknown_tickers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find requested tickers that have no listing, which a load would silently skip.

    Returns one row per ticker, with its request count and first and last request times. A ticker that
    appears in the feed is only missing its listing; any other is most likely a typo.
    """
    requests = read_table(spark, sf_dir, "ingest_requests")
    listings = read_table(spark, sf_dir, "listings")
    return find_unlisted_tickers(
        requests, listings, read_table(spark, sf_dir, "feed_bars")
    )


def requested_quotes_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the stored quotes for all requests in a single join.

    Returns one row per request and stored row matching its date and tickers. Duplicate stored rows are
    all returned, each with its `loaded_at`.
    """
    return lookup_quotes(*_read_requests_and_quotes(spark, sf_dir))


def count_existing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run only the load's idempotency check, to show which requests would be sent to the provider.

    Returns one row per valid request, with its stored row count and whether it is considered loaded.
    """
    with_counts = with_existing_rows(*_read_requests_and_quotes(spark, sf_dir))
    return with_counts.select(
        "request_id", "trade_date", "existing_rows", is_loaded().alias("is_loaded")
    )


def skip_if_loaded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each request's bars that are not stored.

    Bars flagged `skipped` belong to a partially loaded request, so only a gap-filling load will add them.
    """
    return find_missing_keys(*_read_requests_and_quotes(spark, sf_dir))


def weekday_requests(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2025, 5, 5),
    end: date = date(2025, 11, 7),
) -> DataFrame:
    """Return the load schedule from `start` to `end`, with one row per market and weekday.

    `state` is 'due' if none of the market's symbols is stored, 'complete' if all symbols listed on that
    date are stored, and 'partial' otherwise.
    """
    listings = read_table(spark, sf_dir, "listings")
    return schedule_coverage(
        listings, read_table(spark, sf_dir, "stock_prices"), start, end
    )


def repair_requests(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2025, 5, 5),
    end: date = date(2025, 11, 7),
    batch_size: int = 100,
) -> DataFrame:
    """Plan a backfill and write it as a request table for the daily load.

    Each weekday's listed but missing symbols are sorted and batched into requests of up to `batch_size`.
    No request includes a stored bar, so the idempotency check skips none of them.
    """
    listings = read_table(spark, sf_dir, "listings")
    stored = read_table(spark, sf_dir, "stock_prices")
    requests = plan_repairs(listings, stored, start, end, batch_size)
    return write_scratch_table(requests, "repair_requests").read().drop("request_id")


def _read_requests_and_quotes(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = filter_valid_requests(read_table(spark, sf_dir, "ingest_requests"))
    return requests, prune_by_dates(read_table(spark, sf_dir, "stock_prices"), requests)
