"""Mergeable, bounded-size sketches that are built in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import format_date, month_start, to_trade_date
from quotelake.functions.numbers import is_finite
from quotelake.functions.quoting import is_in_list
from quotelake.schema import MEASURES

# 2^14 registers, for a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_500


def daily_feed_sketches(feed: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of symbols and bars for each arrival date."""
    symbol_hash = F.xxhash64("symbol")
    bar_hash = F.xxhash64("symbol", to_trade_date(F.col("bar_ts")))
    return (
        feed.filter("symbol IS NOT NULL AND bar_ts IS NOT NULL")
        .groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.hll_sketch_agg(symbol_hash, _HLL_LG_CONFIG_K).alias("symbols"),
            F.hll_sketch_agg(bar_hash, _HLL_LG_CONFIG_K).alias("bars"),
        )
    )


def estimate_cardinality(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge daily sketches into row counts and approximate distinct counts, overall or per group."""
    distinct_counts = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("symbols", "bars")
    )
    return sketches.groupBy(*group_cols).agg(
        F.sum("feed_rows").alias("feed_rows"), *distinct_counts
    )


def cardinality_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate cardinality per day, per month and overall ('all')."""
    date_str = format_date(F.col("day"))
    periods = F.array(date_str, F.left(date_str, F.length(date_str) - 3), F.lit("all"))
    return estimate_cardinality(
        sketches.withColumn("period", F.explode(periods)), "period"
    )


def monthly_quantiles(
    stored: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate monthly quantiles of each measure's finite values, without interpolation."""

    def profile_column(name: str) -> Column:
        value = F.col(name).cast("double")
        finite = F.when(is_finite(value), value)
        estimates = F.percentile_approx(
            finite, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite).alias("value_count"),
            estimates.alias("estimates"),
        )

    return (
        stored.groupBy(month_start(F.col("trade_date")).alias("month_start"))
        .agg(F.array(*map(profile_column, MEASURES)).alias("profiles"))
        .select("month_start", F.inline("profiles"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("percent", F.lit(list(percentiles))[F.col("place")])
        .select("month_start", "column_name", "percent", "value_count", "estimate")
    )


def find_heavy_hitters(df: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the symbols in at least 1/`one_in` of the rows, with their count (`mentions`) and the `total`.

    A Misra-Gries summary finds at most 2 * `one_in` candidates, with no false negatives. A second pass
    counts those and groups all others into one bucket, which avoids shuffling the full set of symbols.
    """
    df = df.select("symbol").dropna()
    (candidates,) = df.stat.freqItems(["symbol"], 0.5 / one_in).first()
    candidate_symbol = F.when(is_in_list("symbol", candidates), F.col("symbol")).alias(
        "symbol"
    )
    return (
        df.groupBy(candidate_symbol)
        .agg(F.count("*").alias("mentions"))
        .agg(
            F.collect_list(F.struct("symbol", "mentions")).alias("counts"),
            F.sum("mentions").alias("total"),
        )
        .select(F.inline("counts"), "total")
        .filter(F.isnotnull("symbol") & (F.col("mentions") * one_in >= F.col("total")))
    )
