"""The weekday schedule as a table, so that one job can load any date range.

Ticker lists are (list_name, symbol) rows rather than arrays, because one list may cover a whole market.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.dates import explode_weekdays
from quotelake.functions.tickers import split_tickers
from quotelake.operators.frames import deal_out, create_local_dataframe
from quotelake.operators.joins import broadcast_if_small, join_lookup, anti_join_keys
from quotelake.schema import KEY

RUN_KEY = ["list_name", "trade_date"]

# The time of day, in UTC, at which runs start.
RUN_HOUR = timedelta(hours=17)


def ticker_lists(spark: SparkSession, lists: Mapping[str, str]) -> DataFrame:
    """Parse named, comma-separated ticker lists into (list_name, symbol) rows."""
    raw_lists = create_local_dataframe(
        spark, lists.items(), "list_name string, tickers string"
    )
    return raw_lists.select(
        "list_name", F.explode(split_tickers(F.col("tickers"))).alias("symbol")
    )


def market_lists(listings: DataFrame) -> DataFrame:
    """Return one ticker list per market, containing all of its symbols."""
    return listings.select(F.col("market").alias("list_name"), "symbol")


def weekday_runs(lists: DataFrame, start: date, end: date) -> DataFrame:
    """Generate one run per ticker list and weekday from `start` to `end`, inclusive."""
    list_names = lists.select("list_name").distinct()
    return list_names.select("list_name", explode_weekdays(F.lit(start), F.lit(end)))


def due_runs(runs: DataFrame, lists: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the runs with no stored data. A single stored ticker excludes a run."""
    return anti_join_keys(runs, stored.join(lists, "symbol"), RUN_KEY)


def scheduled_run_time() -> Column:
    """Return the run's start time for a `trade_date`: the next weekday, by which time the bars are final."""
    next_weekday = F.date_add(
        "trade_date", F.when(F.weekday("trade_date") == 4, 3).otherwise(1)
    )
    return next_weekday.cast("timestamp_ntz") + F.lit(RUN_HOUR)


def build_run_requests(
    runs: DataFrame, lists: DataFrame, tickers_per_call: int
) -> DataFrame:
    """Split each run into valid, parsed requests of roughly `tickers_per_call` tickers.

    Request IDs are nondeterministic, so materialize the result to keep them stable.
    """
    batch_counts = lists.groupBy("list_name").agg(
        F.ceil(F.count("*") / tickers_per_call).alias("parts")
    )
    batches = (
        join_lookup(lists, batch_counts, ["list_name"])
        .groupBy("list_name", F.pmod(F.xxhash64("symbol"), "parts"))
        .agg(F.sort_array(F.collect_set("symbol")).alias("tickers"))
    )
    request_id = F.monotonically_increasing_id().alias("request_id")
    return batches.join(runs, "list_name").select(
        request_id, *RUN_KEY, scheduled_run_time().alias("submitted_at"), "tickers"
    )


def expand_run_symbols(runs: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one row per run and symbol in its list, partitioned for a join on symbol and trade date.

    Symbols are repartitioned before the join with `runs`, so a long list is spread across many tasks.
    `runs` is read more than once, so it should be materialized.
    """
    row_count = (
        runs.join(lists.groupBy("list_name").count(), "list_name")
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    return deal_out(
        deal_out(lists, ["symbol"], row_count).join(
            broadcast_if_small(runs), "list_name"
        ),
        KEY,
        row_count,
    )


def schedule_coverage(
    listings: DataFrame, stored: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each market's runs, with counts of listed `tickers` and `stored_tickers`, and a `state`.

    A run is 'due' if none of the market's symbols is stored, 'complete' if all symbols listed on that
    date are stored, and 'partial' otherwise.
    """
    trade_date = F.col("trade_date")
    is_stored = F.col("is_stored").isNotNull()
    is_listed = trade_date.between(
        F.coalesce("listed_on", trade_date), F.coalesce("delisted_on", trade_date)
    )
    expected = listings.select("*", explode_weekdays(F.lit(start), F.lit(end))).hint(
        "merge"
    )
    stored_keys = (
        stored.filter(trade_date.between(start, end))
        .groupBy(KEY)
        .agg(F.lit(True).alias("is_stored"))
    )
    listed_count = F.count_if(is_listed)
    stored_count = F.count_if(is_listed & is_stored)
    state = (
        F.when(~F.bool_or(is_stored), "due")
        .when(stored_count < listed_count, "partial")
        .otherwise("complete")
    )
    return (
        expected.join(stored_keys, KEY, "left")
        .groupBy(F.col("market").alias("list_name"), trade_date)
        .agg(
            listed_count.alias("tickers"),
            stored_count.alias("stored_tickers"),
            state.alias("state"),
        )
    )
