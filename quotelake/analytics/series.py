"""Per-symbol time series analytics.

Input bars must have one row per symbol and day, as returned by `latest_loads` and `current_bars`.
Series length is then bounded by the date range, so each symbol's window partition fits in one task
regardless of how often it was loaded, and all windows in a job share one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.dates import explode_weekdays
from quotelake.functions.numbers import is_finite_positive
from quotelake.operators.smoothing import with_exponential_means
from quotelake.schema import KEY

TRADING_DAYS_PER_YEAR = 252


def symbol_window() -> WindowSpec:
    """Return a per-symbol window, ordered by epoch day to support range frames over calendar days."""
    return Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))


def with_returns(bars: DataFrame) -> DataFrame:
    """Keep bars with a valid adjusted close, adding `previous_date` and the `daily_return` since that date."""
    price = F.col("adj_close")
    return bars.filter(is_finite_positive(price)).withColumns(
        {
            "previous_date": F.lag("trade_date").over(symbol_window()),
            "daily_return": price / F.lag(price).over(symbol_window()) - 1,
        }
    )


def compute_return_series(bars: DataFrame) -> DataFrame:
    """Compute simple returns, log returns and cumulative growth since the symbol's first bar."""
    price = F.col("adj_close")
    return with_returns(bars).select(
        *KEY,
        "adj_close",
        "previous_date",
        F.col("daily_return").alias("simple_return"),
        F.log(price / F.lag(price).over(symbol_window())).alias("log_return"),
        (price / F.first(price).over(symbol_window())).alias("growth"),
    )


def compute_rolling_stats(bars: DataFrame) -> DataFrame:
    """Compute 5-bar and 20-bar moving averages, the 28-day high and low, and annualised volatility."""
    price = F.col("adj_close")
    row_number = F.row_number().over(symbol_window())
    window_28d = symbol_window().rangeBetween(-27, 0)

    def rolling_mean(column: Column, window_size: int) -> Column:
        return F.avg(column).over(symbol_window().rowsBetween(1 - window_size, 0))

    variance = rolling_mean(F.col("daily_return") * F.col("daily_return"), 20)
    return with_returns(bars).select(
        *KEY,
        F.when(row_number >= 5, rolling_mean(price, 5)).alias("mean_5"),
        F.when(row_number >= 20, rolling_mean(price, 20)).alias("mean_20"),
        F.max(price).over(window_28d).alias("high_28d"),
        F.min(price).over(window_28d).alias("low_28d"),
        F.when(row_number > 20, F.sqrt(TRADING_DAYS_PER_YEAR * variance)).alias(
            "volatility_20"
        ),
    )


def compute_exponential_stats(bars: DataFrame) -> DataFrame:
    """Compute 12-bar and 26-bar EMAs, and EWMA volatility with a daily decay factor of 0.94."""
    price = F.col("adj_close")
    daily_return = F.col("daily_return")
    ema_specs = {
        "ema_12": (price, 2 / 13),
        "ema_26": (price, 2 / 27),
        "variance": (daily_return * daily_return, 0.06),
    }
    smoothed = with_exponential_means(
        with_returns(bars), "symbol", "trade_date", ema_specs
    )
    return smoothed.select(
        *KEY, "ema_12", "ema_26", F.sqrt("variance").alias("volatility")
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    price, running_peak, trade_date, drawdown = map(
        F.col, ["adj_close", "peak", "trade_date", "fall"]
    )
    unbounded_window = Window.partitionBy("symbol")
    is_max_drawdown = (drawdown > 0) & (drawdown == F.col("max_drawdown"))
    trough_date = F.col("trough_date")
    peak_before_trough = F.col("lost_peak")
    return (
        bars.filter(is_finite_positive(price))
        .withColumn("peak", F.max(price).over(symbol_window()))
        .withColumn("fall", 1 - price / running_peak)
        .withColumn("max_drawdown", F.max(drawdown).over(unbounded_window))
        .withColumns(
            {
                "trough_date": F.min(F.when(is_max_drawdown, trade_date)).over(
                    unbounded_window
                ),
                "lost_peak": F.min_by(
                    running_peak, F.when(is_max_drawdown, trade_date)
                ).over(unbounded_window),
            }
        )
        .groupBy("symbol")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            F.max(
                F.when(
                    (trade_date <= trough_date) & (price == peak_before_trough),
                    trade_date,
                )
            ).alias("peak_date"),
            F.max(trough_date).alias("trough_date"),
            F.min(
                F.when(
                    (trade_date > trough_date) & (price >= peak_before_trough),
                    trade_date,
                )
            ).alias("recovery_date"),
        )
    )


def forward_fill(bars: DataFrame) -> DataFrame:
    """Forward-fill closes for every weekday between a symbol's first and last valid close.

    Each bar is exploded over the days until the next bar, which avoids a join to a calendar table.
    """
    source_date = F.col("source_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("trade_date").over(symbol_window()), 1), "trade_date"
    )
    return (
        bars.filter(is_finite_positive(F.col("close")))
        .select(
            "symbol",
            "close",
            F.col("trade_date").alias("source_date"),
            fill_end_date.alias("until"),
        )
        .select(
            "symbol",
            explode_weekdays(source_date, F.col("until")),
            "close",
            source_date,
        )
        .withColumn("age_days", F.datediff("trade_date", source_date))
    )


def detect_adjustment_events(
    bars: DataFrame, lower_bound: float = 0.99, upper_bound: float = 1.01
) -> DataFrame:
    """Return bars whose adjustment factor (adj_close / close), divided by the previous one, is out of bounds."""
    close = F.col("close")
    adj_close = F.col("adj_close")
    return (
        bars.filter(is_finite_positive(close) & is_finite_positive(adj_close))
        .select(
            *KEY,
            F.lag("trade_date").over(symbol_window()).alias("previous_date"),
            F.lag(adj_close / close).over(symbol_window()).alias("previous_factor"),
            (adj_close / close).alias("factor"),
        )
        .withColumn("step", F.try_divide("factor", "previous_factor"))
        .filter(~F.col("step").between(lower_bound, upper_bound))
    )
