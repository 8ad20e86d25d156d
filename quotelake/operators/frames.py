"""Helpers for creating and repartitioning DataFrames."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_TASK = 250_000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python worker is needed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[idx] for row in rows] for idx, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row parsing.

    Text payloads compress so well that one row group can take minutes to parse. A table with more
    partitions than cores, or at least one file per core, is returned unchanged. Input files are
    listed only once the partition count is known to be small.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        rows.rdd.getNumPartitions() <= parallelism
        and len(rows.inputFiles()) < parallelism
    )
    return rows.repartition(parallelism, key) if is_small else rows


def deal_out(rows: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Repartition by `keys` into enough partitions for a downstream step that holds or produces `num_rows` rows.

    Spark sizes partitions by compressed bytes, so one task can end up with millions of rows if they
    compress well or have yet to be exploded.
    """
    if num_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(num_rows / ROWS_PER_TASK)), *keys
    )
