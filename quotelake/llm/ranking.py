"""Scalable global row numbering and binary search over small sorted arrays."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.storage import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def nested_literal(value: object, ddl_type: str) -> Column:
    """Build a nested literal of any size from JSON, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), ddl_type)


def search_sorted_right(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `value`, using binary search."""
    array = nested_literal(list(bounds), "array<bigint>")
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(max(1, len(bounds).bit_length()))))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(array, acc + step - 1) <= value, step).otherwise(0),
    )


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `position`, a consecutive zero-based row number ordered by the `order_by` columns.

    Rows are range-partitioned on the full sort key, so a skewed value in a leading column is split
    across tasks. Only per-partition counts are collected. Spark reads `df` twice, first to sample
    the range boundaries, so it should be materialized or cheap to recompute.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    index = F.col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(
        "position",
        F.get(nested_literal(list(offsets), "array<bigint>"), partition_id) + index,
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))
