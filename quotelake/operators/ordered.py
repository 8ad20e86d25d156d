"""Skew-tolerant window functions over ordered groups of any size.

A regular window sorts each group in a single task, so group sizes are checked first. Groups that fit
in a task use a regular window. Larger ones are range-partitioned into slices. The window runs within
each slice, and a second window over one summary row per slice carries values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.quoting import is_in_list
from quotelake.operators.frames import deal_out
from quotelake.operators.joins import join_lookup
from quotelake.storage import materialize

MAX_GROUP_ROWS = 250_000

_BUCKETS = 1 << 15
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowFunction:
    """A window function evaluated `within` each slice and `across` slices, with results merged by `combine`.

    `summary` takes the rows' sort key and builds the per-slice aggregate that `across` reads.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def previous(value: Column) -> WindowFunction:
    """Return the previous row's `value`, or null for a group's first row. `value` must be non-null."""
    return WindowFunction(
        within=F.lag(value).over,
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(value: Column) -> WindowFunction:
    """Return the next row's `value`, or null for a group's last row. `value` must be non-null."""
    return WindowFunction(
        within=F.lead(value).over,
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
    )


def forward_fill(value: Column) -> WindowFunction:
    """Return the last non-null `value` up to and including the current row."""
    return WindowFunction(
        within=lambda window: F.last(value, True).over(window.rowsBetween(*_SO_FAR)),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*_BEFORE)
        ),
    )


def running_sum(value: Column) -> WindowFunction:
    """Return the sum of `value` up to and including the current row. `value` must be non-null."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_SO_FAR)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_BEFORE)
        ),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def group_row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`.

    Only exact duplicates may tie on `order`. They cannot be split across slices, so all groups are deduplicated.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        size_bound: int | None = None,
        max_rows: int = MAX_GROUP_ROWS,
    ) -> OrderedGroups:
        """Group `rows`, splitting skewed groups into slices of about `max_rows` rows.

        Detecting skew requires a scan of the keys, skipped if `size_bound` shows that no group exceeds `max_rows`.
        The same scan determines how many partitions the remaining groups need.
        """
        if size_bound is not None and size_bound <= max_rows:
            return cls(keys, order, _deduplicate_by_group(rows, keys, size_bound))
        hashed_df = rows.withColumn(
            "_bucket", F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
        )
        skewed_buckets, num_unskewed_rows = _find_skewed_buckets(hashed_df, max_rows)
        if not skewed_buckets:
            return cls(
                keys, order, _deduplicate_by_group(rows, keys, num_unskewed_rows)
            )

        is_skewed = is_in_list("_bucket", skewed_buckets)
        num_slices = sum(skewed_buckets.values()) // max_rows + 1
        skewed_df = (
            hashed_df.filter(is_skewed)
            .drop("_bucket")
            .distinct()
            .repartitionByRange(num_slices, *keys, *order)
        )
        # Range boundaries are resampled on each evaluation, so materialize to keep the slices stable.
        sliced_df = materialize(skewed_df.withColumn("_slice", F.spark_partition_id()))
        return cls(
            keys,
            order,
            _deduplicate_by_group(
                hashed_df.filter(~is_skewed).drop("_bucket"), keys, num_unskewed_rows
            ),
            sliced_df,
        )

    def add(self, **functions: WindowFunction) -> OrderedGroups:
        """Add one column per window function, named after its keyword argument."""
        group_window = Window.partitionBy(*self.keys)
        row_window = group_window.orderBy(*self.order)
        unsliced_df = self.whole.withColumns(
            {name: function.within(row_window) for name, function in functions.items()}
        )
        if self.sliced is None:
            return replace(self, whole=unsliced_df)

        slice_keys = [*self.keys, "_slice"]
        row_window, summary_window = Window.partitionBy(*slice_keys).orderBy(
            *self.order
        ), group_window.orderBy("_slice")
        summaries_df = self.sliced.groupBy(*slice_keys).agg(
            *(
                function.summary(F.struct(*self.order)).alias(name)
                for name, function in functions.items()
            )
        )
        carry = F.struct(
            *(
                function.across(name, summary_window).alias(name)
                for name, function in functions.items()
            )
        )
        carry_df = materialize(
            summaries_df.select(*slice_keys, carry.alias("_carried"))
        )
        sliced_df = join_lookup(self.sliced, carry_df, slice_keys).withColumns(
            {
                name: function.combine(
                    function.within(row_window), F.col("_carried")[name]
                )
                for name, function in functions.items()
            }
        )
        return replace(self, whole=unsliced_df, sliced=sliced_df.drop("_carried"))

    def transform(
        self, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> OrderedGroups:
        """Apply a row-wise transformation, which must pass through any columns it does not recognize."""
        sliced_df = None if self.sliced is None else transform_fn(self.sliced)
        return replace(self, whole=transform_fn(self.whole), sliced=sliced_df)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice"))


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return (rows in skewed hash buckets, remaining rows, remaining row count), keeping groups intact.

    Requires a scan of the keys. The first DataFrame includes every group too large for one task; if there
    are none, Spark prunes it from any query plan.
    """
    hashed_df = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)))
    skewed_buckets, num_unskewed_rows = _find_skewed_buckets(hashed_df, MAX_GROUP_ROWS)
    is_skewed = is_in_list("_bucket", skewed_buckets)
    return (
        hashed_df.filter(is_skewed).drop("_bucket"),
        hashed_df.filter(~is_skewed).drop("_bucket"),
        num_unskewed_rows,
    )


def _deduplicate_by_group(
    rows: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Drop duplicate rows, reusing the shuffle that the window functions already require."""
    return deal_out(rows, keys, num_rows).distinct()


def _find_skewed_buckets(
    hashed_df: DataFrame, max_rows: int
) -> tuple[dict[int, int], int]:
    """Return the sizes of hash buckets exceeding both `max_rows` and twice the mean, and the remaining row count.

    Counting a fixed number of buckets shuffles very little data, whereas counting groups would
    shuffle every key. A group in any other bucket is no larger than a typical task's input.
    """
    counts = hashed_df.groupBy("_bucket").count().toArrow().to_pydict()
    threshold = max(max_rows, 2 * sum(counts["count"]) // _BUCKETS)
    skewed_buckets = {
        bucket: size
        for bucket, size in zip(counts["_bucket"], counts["count"])
        if size > threshold
    }
    return skewed_buckets, sum(counts["count"]) - sum(skewed_buckets.values())
