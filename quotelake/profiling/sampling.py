"""Deterministic sampling of bars, stratified by symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.schema import KEY


def sample_per_symbol(bars: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `size` bars per symbol, and add `draw_no` and `weight`.

    Bars are ordered by a hash of the seed and key, so the sample is independent of input order,
    partitioning and task retries. Each symbol's weights sum to its total bar count.
    """
    symbol_window = Window.partitionBy("symbol")
    hash_window = symbol_window.orderBy(F.xxhash64(F.lit(seed), *KEY), "trade_date")
    full_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bars.withColumns(
            {
                "_ticket": F.row_number().over(hash_window),
                "_bars": F.count("*").over(full_window),
            }
        )
        .filter(F.col("_ticket") <= size)
        .withColumn("draw_no", F.row_number().over(symbol_window.orderBy("trade_date")))
        .withColumn("weight", F.col("_bars") / F.least("_bars", F.lit(size)))
        .drop("_ticket", "_bars")
    )
