"""Weekly and monthly aggregations of daily bars."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import month_start, week_start
from quotelake.functions.measures import nullify_nan_prices
from quotelake.functions.numbers import is_finite_positive


def ohlcv_aggregates() -> list[Column]:
    """Return expressions that aggregate daily bars into one OHLCV bar, ignoring nulls, plus a `days` count."""

    def date_if_not_null(col_name: str) -> Column:
        return F.when(F.isnotnull(col_name), F.col("trade_date"))

    return [
        F.min_by("open", date_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", date_if_not_null("close")).alias("close"),
        F.max_by("adj_close", date_if_not_null("adj_close")).alias("adj_close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("days"),
    ]


def aggregate_period_bars(bars: DataFrame) -> DataFrame:
    """Aggregate each symbol's daily bars by 'week' (starting Monday) and by 'month'.

    The input is repartitioned by symbol first, so each daily bar is shuffled once rather than once per
    period.
    """
    trade_date = F.col("trade_date")
    periods = F.stack(
        F.lit(2),
        F.lit("week"),
        week_start(trade_date),
        F.lit("month"),
        month_start(trade_date),
    )
    return (
        nullify_nan_prices(bars)
        .repartition("symbol")
        .select("*", periods.alias("period", "period_start"))
        .groupBy("symbol", "period", "period_start")
        .agg(*ohlcv_aggregates())
    )


def pivot_month_end_closes(
    bars: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Pivot to one row per symbol, with each month's last valid close in a column such as m2025_05."""
    if first_month.replace(day=1) > last_month:
        raise ValueError(f"there is no month from {first_month} to {last_month}")
    trade_date = F.col("trade_date")

    def month_end_close(month: date) -> Column:
        is_valid_in_month = is_finite_positive(F.col("close")) & (
            month_start(trade_date) == month
        )
        return F.max_by("close", F.when(is_valid_in_month, trade_date)).alias(
            f"m{month:%Y_%m}"
        )

    first_index, last_index = (
        month.year * 12 + month.month - 1 for month in (first_month, last_month)
    )
    months = (
        date(index // 12, index % 12 + 1, 1)
        for index in range(first_index, last_index + 1)
    )
    return bars.groupBy("symbol").agg(*map(month_end_close, months))
