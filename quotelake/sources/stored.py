"""Read the stored quote table. Appends do not enforce a unique key, so it may contain duplicate bars."""

from pyspark.sql import Column, DataFrame, SparkSession

from quotelake.operators.latest import latest_per_key
from quotelake.schema import KEY
from quotelake.sources.dataset import read_table


def latest_loads(stored_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the most recently loaded row per symbol and trade date, with any `extra_aggs`."""
    return latest_per_key(stored_df, KEY, "loaded_at", *extra_aggs)


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's stored quote table, keeping the most recently loaded version of each bar."""
    return latest_loads(read_table(spark, data_dir, "stock_prices"))
