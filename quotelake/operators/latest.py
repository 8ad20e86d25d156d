"""Deduplicate to one row per key. Rows are reduced map-side first, so hot keys stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key when sorted by `order`.

    Spark plans the row_number filter as a window group limit both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `version_column` for each key, plus any `extra_aggs`.

    Rows with the same key and version must be exact duplicates. Each column can then be aggregated
    independently, which avoids a sort and lets Spark prune unused columns.
    """
    value_columns = [name for name in df.columns if name not in (*keys, version_column)]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, version_column).alias(name) for name in value_columns),
        F.max(version_column).alias(version_column),
        *extra_aggs,
    )
