"""Cross-sectional metrics computed from the output of `with_returns`.

The number of symbols per day or market is unbounded, so no step shuffles a whole day or market to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.measures import turnover
from quotelake.operators.median import rollup_with_median


def get_top_movers(
    returns: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` gainers and losers per market and day. Each task keeps only its local top N."""
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("market", "trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        _with_listing(returns.filter(daily_return != 0), listings, "(unlisted)")
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .select(
            "market",
            "trade_date",
            "side",
            F.row_number().over(rank_window).alias("place"),
            "symbol",
            daily_return,
        )
        .filter(F.col("place") <= top_n)
    )


def compute_market_breadth(
    returns: DataFrame, listings: DataFrame, max_symbols: int | None = None
) -> DataFrame:
    """Compute daily advances, declines, exact median return and turnover by sector, by market and in total.

    Passing `max_symbols`, an upper bound on the symbol count, can avoid a second pass for the median.
    """
    daily_return = F.col("daily_return")
    group_keys = ["trade_date", "level", "market", "sector"]

    def explode_rollup_levels(df: DataFrame) -> DataFrame:
        level = F.col("level")
        return df.withColumn(
            "level", F.explode(F.lit(["sector", "market", "total"]))
        ).withColumns(
            {
                "market": F.when(level == "total", "(all)").otherwise(F.col("market")),
                "sector": F.when(level != "sector", "(all)").otherwise(F.col("sector")),
            }
        )

    move_conditions = {
        "advancing": daily_return > 0,
        "declining": daily_return < 0,
        "unchanged": daily_return == 0,
    }
    sum_exprs = {
        name: condition.cast("int") for name, condition in move_conditions.items()
    } | {"turnover": turnover()}
    enriched_returns = _with_listing(
        returns.filter(daily_return.isNotNull()), listings, "(unknown)"
    ).withColumn("level", F.lit("sector"))
    metrics = rollup_with_median(
        enriched_returns,
        group_keys,
        explode_rollup_levels,
        "daily_return",
        sum_exprs,
        max_symbols,
    )
    return metrics.select(
        *group_keys,
        *move_conditions,
        F.col("median").alias("median_return"),
        "turnover"
    )


def compute_betas(
    returns: DataFrame, index_symbol: str, min_pairs: int = 20
) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the index returns over matching date intervals."""
    join_keys = ["previous_date", "trade_date"]
    is_index = F.col("symbol") == index_symbol
    x = F.col("index_return")
    y = F.col("daily_return")
    index_returns = returns.filter(is_index).select(*join_keys, y.alias("index_return"))

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    beta = F.when(has_variance(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    correlation = F.when(
        has_variance(y), beta * F.sqrt(F.try_divide(F.var_pop(x), F.var_pop(y)))
    )
    return (
        # The index is safe to broadcast: it is one symbol, with at most one row per calendar day.
        returns.filter(~is_index)
        .join(F.broadcast(index_returns), join_keys)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("pairs"),
            beta.alias("beta"),
            (F.avg(y) - beta * F.avg(x)).alias("alpha"),
            correlation.alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def _with_listing(df: DataFrame, listings: DataFrame, fill_value: str) -> DataFrame:
    joined = df.join(listings.select("symbol", "market", "sector"), "symbol", "left")
    return joined.fillna(fill_value, ["market", "sector"])
