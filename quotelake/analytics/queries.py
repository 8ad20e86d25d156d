"""Analytics queries over a dataset folder's stored quotes, using the latest loaded version of each bar."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import markets, periods, series
from quotelake.sources.dataset import read_table
from quotelake.sources.stored import stored_bars
from quotelake.storage import scratch_folder


def period_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each symbol's daily bars into weekly (starting Monday) and monthly bars.

    Each period has the first open, last close and adjusted close, highest high, lowest low and total
    volume, ignoring missing values.
    """
    return periods.aggregate_period_bars(stored_bars(spark, sf_dir))


def daily_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each bar's simple return, log return and cumulative growth since the symbol's first bar.

    Returns use the adjusted close, so splits do not appear as losses. Bars without a positive adjusted
    close are dropped, and the next return spans the gap.
    """
    return series.compute_return_series(stored_bars(spark, sf_dir))


def rolling_price_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute trailing indicators for each bar, with no look-ahead.

    These are the 5-bar and 20-bar moving averages of the adjusted close, its range over 28 calendar days,
    and the annualised volatility of 20 returns. Averages and volatility are null until their window is full.
    """
    return series.compute_rolling_stats(stored_bars(spark, sf_dir))


def exponential_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs and exponentially weighted volatility for each bar.

    Each value uses the symbol's full history up to that bar, so it does not depend on a window cutoff.
    """
    return series.compute_exponential_stats(stored_bars(spark, sf_dir))


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown in adjusted close, as a fraction of the preceding peak.

    Includes the peak, trough and recovery dates. The recovery date is null if the symbol has not regained
    that peak, and all three are null if there was no drawdown.
    """
    return series.compute_max_drawdowns(stored_bars(spark, sf_dir))


def forward_filled_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill every weekday between each symbol's first and last close to align the series.

    Missing days use the most recent close. `source_date` and `age_days` show how stale that value is.
    """
    return series.forward_fill(stored_bars(spark, sf_dir))


def adjustment_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the bars where the adjustment factor (adj_close / close) changes by more than one percent.

    A persistent change indicates a split or dividend; one that reverts on the next bar indicates a bad close.
    """
    return series.detect_adjustment_events(stored_bars(spark, sf_dir))


def daily_top_movers(spark: SparkSession, sf_dir: str, top: int = 10) -> DataFrame:
    """Rank the `top` gainers and losers per market and day by daily return.

    Symbols without a listing are ranked under the market '(unlisted)'.
    """
    returns = series.with_returns(stored_bars(spark, sf_dir))
    return markets.get_top_movers(returns, read_table(spark, sf_dir, "listings"), top)


def market_breadth_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily market breadth by sector, by market and in total.

    Each row has the counts of advancing, declining and unchanged symbols, their exact median return and
    their turnover.
    """
    symbol_count = (
        read_table(spark, sf_dir, "stock_prices").select("symbol").distinct().count()
    )
    returns = series.with_returns(stored_bars(spark, sf_dir))
    return markets.compute_market_breadth(
        returns, read_table(spark, sf_dir, "listings"), symbol_count
    )


def index_beta(
    spark: SparkSession, sf_dir: str, index_symbol: str = "^ZQX"
) -> DataFrame:
    """Regress each symbol's returns on the index returns to estimate beta, alpha and correlation.

    Only returns over the same date interval are paired, and a symbol needs at least 20 pairs.
    """
    return markets.compute_betas(
        series.with_returns(stored_bars(spark, sf_dir)), index_symbol
    )


def wide_close_export(
    spark: SparkSession,
    sf_dir: str,
    first_month: date = date(2025, 5, 1),
    last_month: date = date(2025, 10, 1),
    export_folder: str | None = None,
) -> DataFrame:
    """Export month-end closes in wide format to a new folder and read the result back.

    The output is Parquet, so a symbol such as 0041937 keeps its string type.
    """
    pivoted_closes = periods.pivot_month_end_closes(
        stored_bars(spark, sf_dir), first_month, last_month
    )
    export_folder = export_folder or (scratch_folder(spark, "export") / "closes").uri
    pivoted_closes.write.parquet(export_folder)
    return spark.read.schema(pivoted_closes.schema).parquet(export_folder)
