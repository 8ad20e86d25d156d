"""Validate stored quotes against data quality rules, the feed, and the trading calendar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.series import symbol_window
from quotelake.functions.dates import explode_weekdays, is_weekday
from quotelake.functions.measures import (
    measures,
    rule_violation_conditions,
    nullify_nan_prices,
)
from quotelake.functions.numbers import is_finite, is_finite_positive
from quotelake.plans.repair import with_stored_days
from quotelake.schema import KEY
from quotelake.sources.long_feed import final_bars, usable_deliveries
from quotelake.sources.stored import latest_loads
from quotelake.storage import materialize


def validate_days(stored: DataFrame) -> DataFrame:
    """Count duplicate rows and violations of each rule per trade date, and flag the dates that pass."""
    violations = rule_violation_conditions()
    weekday = is_weekday(F.col("trade_date"))
    daily_counts = (
        nullify_nan_prices(stored)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("stored_rows"),
            (F.count("*") - F.count_distinct("symbol")).alias("surplus_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
    is_clean = F.greatest("surplus_rows", *violations) == 0
    return daily_counts.withColumns(
        {"is_weekend": ~weekday, "passed": weekday & is_clean}
    )


def find_stale_runs(bars: DataFrame, min_bars: int) -> DataFrame:
    """Find each symbol's runs of at least `min_bars` consecutive usable bars with an unchanged close.

    `bars` has one row per symbol and date, so window partition size is bounded by the number of dates.
    """
    close = F.col("close")
    close_changed = ~close.eqNullSafe(F.lag(close).over(symbol_window()))
    return (
        bars.filter(is_finite_positive(close))
        .withColumn("has_moved", close_changed)
        .withColumn("run", F.count_if("has_moved").over(symbol_window()))
        .groupBy("symbol", "run")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("bars"),
            F.max(close).alias("close"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("run")
    )


def reconcile(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare stored bars with the latest feed bars, reporting daily counts and the largest close difference."""
    feed_bars = final_bars(usable_deliveries(feed)).select(
        *KEY, measures().alias("theirs")
    )
    stored_bars = nullify_nan_prices(latest_loads(stored)).select(
        *KEY, measures().alias("ours")
    )
    feed_measures = F.col("theirs")
    stored_measures = F.col("ours")
    close_diff = F.col("gap")
    is_comparable = is_finite(feed_measures["close"]) & is_finite(
        stored_measures["close"]
    )
    largest_mismatch = F.min(F.when(close_diff > 0, F.struct(-close_diff, "symbol")))
    return (
        feed_bars.join(stored_bars, KEY, "full")
        .withColumn(
            "gap",
            F.when(
                is_comparable, F.abs(feed_measures["close"] - stored_measures["close"])
            ),
        )
        .groupBy("trade_date")
        .agg(
            F.count_if(stored_measures.isNull()).alias("only_feed"),
            F.count_if(feed_measures.isNull()).alias("only_stored"),
            F.count_if(feed_measures == stored_measures).alias("matching"),
            F.count_if(feed_measures != stored_measures).alias("differing"),
            F.max(close_diff).alias("max_close_gap"),
            largest_mismatch["symbol"].alias("worst_symbol"),
        )
    )


def market_sessions(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the distinct (market, trade_date) pairs for which at least one symbol has a usable bar."""
    bars = usable_deliveries(feed).select(KEY).distinct().join(listings, "symbol")
    return bars.select("market", "trade_date").distinct()


def closed_weekdays(listings: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the weekdays between consecutive market sessions, with the previous and next session dates."""
    next_session = F.lead("trade_date").over(
        Window.partitionBy("market").orderBy("trade_date")
    )
    session_pairs = market_sessions(listings, feed).select(
        "market",
        F.col("trade_date").alias("last_session"),
        next_session.alias("next_session"),
    )
    closed_date = explode_weekdays(
        F.date_add("last_session", 1), F.date_sub("next_session", 1)
    )
    return session_pairs.select("market", closed_date, "last_session", "next_session")


def find_missing_ranges(
    listings: DataFrame, feed: DataFrame, stored: DataFrame
) -> DataFrame:
    """Find each listed symbol's ranges of consecutive missing sessions, up to the latest stored date.

    Dates are compared as arrays, bounded by the calendar length, so only a symbol's missing dates are
    exploded. Ranges use gaps-and-islands grouping: `session_no - missing_no` is constant within a range.
    """
    max_stored_date = stored.agg(F.max("trade_date")).scalar()
    calendars = materialize(
        market_sessions(listings, feed)
        .filter(F.col("trade_date") <= max_stored_date)
        .groupBy("market")
        .agg(F.sort_array(F.collect_list("trade_date")).alias("sessions"))
    )

    def is_listed(day: Column) -> Column:
        return day.between(F.coalesce("listed_on", day), F.coalesce("delisted_on", day))

    missing_dates = F.filter(F.array_except("sessions", "stored_days"), is_listed)
    return (
        with_stored_days(listings, stored)
        .join(calendars, "market")
        .select(
            "symbol", "market", F.posexplode(missing_dates).alias("missing_no", "day")
        )
        .join(
            calendars.select(
                "market", F.posexplode("sessions").alias("session_no", "day")
            ),
            ["market", "day"],
        )
        .groupBy(
            "symbol", "market", (F.col("session_no") - F.col("missing_no")).alias("run")
        )
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("sessions"),
        )
        .drop("run")
    )
