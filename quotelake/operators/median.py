"""Rollups with sums and exact medians, for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import MAX_GROUP_ROWS, OrderedGroups, running_sum
from quotelake.storage import materialize

RollupExpander = Callable[[DataFrame], DataFrame]

# Histogram buckets are linearly spaced within this distance of 0, and logarithmically spaced beyond it.
_LINEAR_RANGE = 1e-3
_BUCKETS_PER_LOG_UNIT = 32


def rollup_with_median(
    df: DataFrame,
    keys: Sequence[str],
    expand_levels: RollupExpander,
    value_column: str,
    sums: Mapping[str, Column],
    size_bound: int | None = None,
) -> DataFrame:
    """Compute the `sums` and the exact `median` of `value_column`, which must be non-null, for each group.

    `keys` define the finest grain. `expand_levels` replicates a row with the keys of each rollup group
    it belongs to; it is applied after aggregating at the finest grain.

    A group's values are collected in one task only if `size_bound` guarantees that all groups are small.
    Otherwise a histogram locates the buckets containing the median, and only those are sorted.
    """
    df = df.select(
        *keys,
        F.col(value_column).alias("_value"),
        *(expr.alias(name) for name, expr in sums.items())
    )
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    if size_bound is not None and size_bound <= MAX_GROUP_ROWS:
        return _rollup_by_sorting(df, keys, expand_levels, sum_aggs)
    return _rollup_by_histogram(materialize(df), keys, expand_levels, sum_aggs)


def _rollup_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    expand_levels: RollupExpander,
    sum_aggs: list[Column],
) -> DataFrame:
    base_df = df.groupBy(*keys).agg(
        *sum_aggs, F.collect_list("_value").alias("_values")
    )
    sorted_values = F.sort_array(F.flatten(F.collect_list("_values"))).alias("_values")
    values, size = F.col("_values"), F.size("_values")
    median = (values[F.shiftright(size - 1, 1)] + values[F.shiftright(size, 1)]) / 2
    return (
        expand_levels(base_df)
        .groupBy(*keys)
        .agg(*sum_aggs, sorted_values)
        .withColumn("median", median)
        .drop("_values")
    )


def _rollup_by_histogram(
    df: DataFrame,
    keys: Sequence[str],
    expand_levels: RollupExpander,
    sum_aggs: list[Column],
) -> DataFrame:
    df = df.withColumn(
        "_bucket",
        F.floor(F.asinh(F.col("_value") / _LINEAR_RANGE) * _BUCKETS_PER_LOG_UNIT),
    )
    base_df = df.groupBy(*keys, "_bucket").agg(*sum_aggs, F.count("*").alias("_count"))
    histograms_df = (
        expand_levels(base_df)
        .groupBy(*keys, "_bucket")
        .agg(*sum_aggs, F.sum("_count").alias("_count"))
    )
    groups_df = materialize(_with_median_buckets(histograms_df, keys, sum_aggs))

    values_df = expand_levels(df.select(*keys, "_value", "_bucket"))
    candidates_df = join_lookup(
        values_df, groups_df.select(*keys, "_middle.*"), keys, "inner"
    )
    max_candidates = groups_df.agg(F.max("_middle._inside")).first()[0]
    medians_df = _medians_from_candidates(
        candidates_df.filter("_bucket BETWEEN _first AND _last"), keys, max_candidates
    )
    return join_lookup(groups_df.drop("_middle"), medians_df, keys)


def _with_median_buckets(
    histograms_df: DataFrame, keys: Sequence[str], sum_aggs: list[Column]
) -> DataFrame:
    """Compute each group's `sum_aggs` and a `_middle` struct locating its one or two middle values.

    They lie in buckets `_first` to `_last`. Of the group's `_size` values, `_below` fall below that range
    and `_inside` fall within it. The range of a double bounds the bucket count, and so the window size.
    """
    count, size, cumulative_count = map(F.col, ["_count", "_size", "_through"])
    window = Window.partitionBy(*keys)

    def when_median_bucket(value: Column) -> Column:
        return F.when(
            (cumulative_count * 2 >= size) & ((cumulative_count - count) * 2 <= size),
            value,
        )

    median_range = F.struct(
        F.max(size).alias("_size"),
        F.min(when_median_bucket(cumulative_count - count)).alias("_below"),
        F.sum(when_median_bucket(count)).alias("_inside"),
        F.min(when_median_bucket(F.col("_bucket"))).alias("_first"),
        F.max(when_median_bucket(F.col("_bucket"))).alias("_last"),
    )
    window_counts = {
        "_size": F.sum(count).over(window),
        "_through": F.sum(count).over(window.orderBy("_bucket")),
    }
    return (
        histograms_df.withColumns(window_counts)
        .groupBy(*keys)
        .agg(*sum_aggs, median_range.alias("_middle"))
    )


def _medians_from_candidates(
    candidates_df: DataFrame, keys: Sequence[str], max_candidates: int | None
) -> DataFrame:
    """Rank the distinct values in each group's median buckets and average the lower and upper medians."""
    value = F.col("_value")
    size = F.col("_size")
    rank = F.col("_below") + F.col("_through")
    value_counts_df = candidates_df.groupBy(*keys, size, "_below", value).agg(
        F.count("*").alias("_count")
    )
    ordered_groups = OrderedGroups.of(
        value_counts_df, keys, ["_value"], size_bound=max_candidates
    )
    lower = F.min(F.when(rank * 2 >= size, value))
    upper = F.min(F.when(rank * 2 > size, value))
    ranked_df = ordered_groups.add(_through=running_sum(F.col("_count"))).rows()
    return ranked_df.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
