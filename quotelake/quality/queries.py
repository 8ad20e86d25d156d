"""Data quality reports over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.frames import spread
from quotelake.quality.feed_checks import (
    arrival_histogram,
    daily_reliability,
    find_duplicate_files,
    revision_history,
)
from quotelake.quality.stored_checks import (
    closed_weekdays,
    find_missing_ranges,
    reconcile,
    find_stale_runs,
    validate_days,
)
from quotelake.sources.dataset import read_table
from quotelake.sources.stored import stored_bars
from quotelake.tables.catalog import write_scratch_table


def quote_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check every stored row against the validation rules and return counts per day.

    The rules detect duplicate rows, missing measures, non-positive prices, a low above the high, an open or
    close outside that range, and negative volumes. A day has `passed` if it is a weekday with no violations.
    """
    return validate_days(read_table(spark, sf_dir, "stock_prices"))


def stale_quote_runs(spark: SparkSession, sf_dir: str, min_bars: int = 3) -> DataFrame:
    """Find runs in which a symbol's close is unchanged, such as when a feed repeats a stale value.

    Returns one row per run of at least `min_bars` consecutive bars, using each bar's latest loaded version.
    """
    return find_stale_runs(stored_bars(spark, sf_dir), min_bars)


def feed_store_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the stored bars with the provider's latest versions and return counts per day.

    Each bar either matches, differs or exists on one side only. Each day's largest difference in close is
    reported with its symbol, as a starting point for investigation.
    """
    return reconcile(
        read_table(spark, sf_dir, "feed_bars"),
        read_table(spark, sf_dir, "stock_prices"),
    )


def missing_session_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each listed symbol's gaps in the stored table, as ranges of consecutive trading days.

    A market's trading days are those on which the feed has any of its symbols, so holidays neither count as
    gaps nor split them. Days before listing and after delisting are excluded.
    """
    listings = read_table(spark, sf_dir, "listings")
    feed = read_table(spark, sf_dir, "feed_bars")
    return find_missing_ranges(
        listings, feed, read_table(spark, sf_dir, "stock_prices")
    )


def market_holidays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each market's holidays from the feed, to distinguish expected empty loads from missing data.

    Returns one row per weekday that has no bars and falls between two of the market's sessions.
    """
    return closed_weekdays(
        read_table(spark, sf_dir, "listings"), read_table(spark, sf_dir, "feed_bars")
    )


def provider_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report provider reliability, with one row per day.

    Counts calls, errors, unparseable responses, retries and successful retries.
    """
    return daily_reliability(
        spread(read_table(spark, sf_dir, "feed_responses"), "response_id")
    )


def duplicate_landed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that landed again under a new ID, whose lines would be ingested twice.

    Returns one row per duplicate, with the original's ID and landing time.
    """
    return find_duplicate_files(read_table(spark, sf_dir, "feed_files"))


def feed_delivery_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each market's bars by lag in days and local hour of first arrival.

    A load scheduled before most of a market's bars have arrived will store partial days.
    """
    return arrival_histogram(
        read_table(spark, sf_dir, "feed_bars"), read_table(spark, sf_dir, "listings")
    )


def bar_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return every version of each bar delivered by the provider.

    A version is valid from `valid_from` until a delivery changes its measures; the current version has a
    null `valid_to`. This supports point-in-time backtests without look-ahead bias.
    """
    versions = revision_history(read_table(spark, sf_dir, "feed_bars"))
    return write_scratch_table(versions, "bar_versions").read()
