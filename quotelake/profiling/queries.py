"""Profiling queries over the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.requests import validate_requests, requested_keys
from quotelake.profiling import sketches
from quotelake.profiling.sampling import sample_per_symbol
from quotelake.sources.dataset import read_table
from quotelake.sources.stored import stored_bars
from quotelake.tables.catalog import write_scratch_table


def approx_feed_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the feed's distinct symbols and bars per arrival date, per month and overall ('all').

    The job stores daily sketches and merges them, so any other date range can be estimated without
    rescanning the feed. The error is about one percent.
    """
    daily_sketches = sketches.daily_feed_sketches(
        read_table(spark, sf_dir, "feed_bars")
    )
    return sketches.cardinality_by_period(
        write_scratch_table(daily_sketches, "feed_sketches").read()
    )


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 1st, 25th, 50th, 75th and 99th percentile of each stored measure per month.

    A shift in the tails indicates wrong units or bad loads. Non-finite values are ignored.
    """
    return sketches.monthly_quantiles(read_table(spark, sf_dir, "stock_prices"))


def approx_heavy_symbols(
    spark: SparkSession, sf_dir: str, one_in: int = 200
) -> DataFrame:
    """Find the symbols that account for at least 1/`one_in` of the feed rows or requested tickers.

    These are the hot keys that can cause skew. Candidates come from a sketch, but their counts are exact.
    """
    sources = {
        "feed": read_table(spark, sf_dir, "feed_bars"),
        "requests": requested_keys(
            validate_requests(read_table(spark, sf_dir, "ingest_requests"))
        ),
    }
    feed, requests = (
        sketches.find_heavy_hitters(df, one_in).select(
            F.lit(source_name).alias("origin"), "*"
        )
        for source_name, df in sources.items()
    )
    return feed.union(requests)


def notebook_sample(
    spark: SparkSession, sf_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample up to `size` bars per symbol, deterministically for a given `seed`.

    Each row has a `weight`, the number of bars it represents, so that totals can be estimated from the
    sample.
    """
    sample = sample_per_symbol(stored_bars(spark, sf_dir), size, seed)
    return sample.select("symbol", "draw_no", "trade_date", "close", "volume", "weight")
