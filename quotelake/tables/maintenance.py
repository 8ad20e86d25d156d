"""Quote table maintenance: upserts, restatements and compaction.

A table has the eight quote columns and optionally `loaded_at`, which orders the versions of a row.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.errors import QuoteLakeError
from quotelake.functions.dates import month_start
from quotelake.functions.measures import measures, nullify_nan_prices
from quotelake.operators.latest import latest_per_key
from quotelake.operators.ordered import split_skewed_groups
from quotelake.schema import KEY, MEASURES, PRICES, QUOTE_COLUMNS
from quotelake.sources.long_feed import final_bars, usable_deliveries
from quotelake.sources.stored import latest_loads
from quotelake.storage import materialize, materialize_counted
from quotelake.tables.catalog import (
    BY_DAY,
    BY_MONTH,
    MONTH_COLUMN,
    Table,
    count_rows_and_files,
)

log = logging.getLogger(__name__)

# Compaction uses more tasks than `spark.sql.shuffle.partitions` if each would otherwise sort more rows than this.
MAX_RANGE_ROWS = 2_000_000


@dataclass(frozen=True)
class RewriteResult:
    """A newly written table and its write metrics."""

    table: Table
    figures: dict[str, int]


def merge_corrections(stored_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge the latest stored bar per key with the feed's final bars, adding an `action` column.

    A bar is 'inserted' if it exists only in the feed, 'updated' if the feed version differs and was
    received after the stored one was loaded, and 'kept' otherwise. Both sides are already deduplicated
    and partitioned by the join key, so the join adds no shuffle.
    """
    target_df = nullify_nan_prices(latest_loads(stored_df)).select(
        *KEY, measures().alias("old"), "loaded_at"
    )
    source_df = final_bars(usable_deliveries(feed)).select(
        *KEY, measures().alias("new"), "received_at"
    )
    is_correction = (F.col("received_at") > F.col("loaded_at")) & (
        F.col("new") != F.col("old")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(is_correction, "updated")
        .otherwise("kept")
    )
    is_unchanged = F.col("action") == "kept"
    return (
        target_df.join(source_df, KEY, "full")
        .withColumn("action", action)
        .withColumns(
            {
                "bar": F.when(is_unchanged, F.col("old")).otherwise(F.col("new")),
                "loaded_at": F.when(is_unchanged, F.col("loaded_at")).otherwise(
                    F.col("received_at")
                ),
            }
        )
        .select("*", "bar.*")
        .select(*QUOTE_COLUMNS, "loaded_at", "action")
    )


def upsert(stored_df: DataFrame, feed: DataFrame, new_table_name: str) -> RewriteResult:
    """Write the merged bars to a new table and return it with the insert and update counts."""
    merged_df = merge_corrections(stored_df, feed)
    table = Table.create(
        stored_df.sparkSession, new_table_name, merged_df.schema, BY_MONTH
    )
    count_exprs = {
        action: F.count_if(F.col("action") == action)
        for action in ("inserted", "updated")
    }
    return RewriteResult(table, table.append(merged_df, **count_exprs))


def upsert_in_place(table: Table, feed: DataFrame) -> dict[str, int]:
    """Upsert a feed batch into a partitioned table and return the 'inserted' and 'updated' counts.

    Only the batch's trade dates are read and only partitions with changes are rewritten, so the
    cost scales with batch size rather than table size.
    """
    changes_df, counts = pending_changes(table, feed)
    if any(counts.values()):
        table.replace_matching(changes_df, KEY)
    return counts


def pending_changes(table: Table, feed: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the feed bars to upsert into `table`, with the 'inserted' and 'updated' counts.

    If the table has no `loaded_at` column, a key is updated when any of its stored rows differs from the feed.
    """
    stored_df = table.read_days_of(usable_deliveries(feed))
    if "loaded_at" in stored_df.columns:
        changes_df = merge_corrections(stored_df, feed).filter("action != 'kept'")
    else:
        bounds_df = stored_df.groupBy(KEY).agg(
            F.min(measures()).alias("least"), F.max(measures()).alias("greatest")
        )
        is_changed = (F.col("least") != measures()) | (F.col("greatest") != measures())
        action = (
            F.when(F.isnull("least"), "inserted")
            .when(is_changed, "updated")
            .alias("action")
        )
        candidates_df = final_bars(usable_deliveries(feed)).join(bounds_df, KEY, "left")
        changes_df = candidates_df.select(*QUOTE_COLUMNS, action).dropna(
            subset="action"
        )
    changes_df = materialize(changes_df)
    return changes_df, {"inserted": 0, "updated": 0} | dict(
        changes_df.groupBy("action").count().collect()
    )


def compact(stored_df: DataFrame, new_table_name: str) -> RewriteResult:
    """Deduplicate the bars and write them to a new table with a few large files per month.

    The source table is unchanged and stays readable throughout. With `loaded_at`, the latest row per
    key is retained, with `stored_rows` and `loads` counting the rows and loads it replaces. Without it,
    the versions of a key cannot be ordered, so only exact duplicates are removed.
    """
    has_load_time = "loaded_at" in stored_df.columns
    bars_df = (
        _deduplicate_range_partitioned(stored_df)
        if has_load_time
        else _deduplicate_bars(stored_df)
    )
    table = Table.create(
        stored_df.sparkSession,
        new_table_name,
        bars_df.drop(MONTH_COLUMN).schema,
        BY_MONTH,
    )
    table.append(bars_df, laid_out=has_load_time)
    (rows_before, files_before), (rows_after, files_after) = (
        count_rows_and_files(stored_df),
        table.size(),
    )
    metrics = dict(
        rows_before=rows_before,
        rows_after=rows_after,
        files_before=files_before,
        files_after=files_after,
    )
    log.info("compacted into %s: %s", new_table_name, metrics)
    return RewriteResult(table, metrics)


def compact_in_place(table: Table) -> None:
    """Compact a partitioned table in place. Old files are replaced only after all new files are written."""
    table.replace_partitions(_deduplicate_bars(table.read()))


def _deduplicate_bars(stored_df: DataFrame) -> DataFrame:
    if "loaded_at" not in stored_df.columns:
        return stored_df.distinct()
    loads_df = stored_df.groupBy(*QUOTE_COLUMNS, "loaded_at").agg(
        F.count("*").alias("copies")
    )
    bars_df = latest_loads(
        loads_df, F.sum("copies").alias("stored_rows"), F.count("*").alias("loads")
    )
    return bars_df.select(*QUOTE_COLUMNS, "loaded_at", "stored_rows", "loads")


def _deduplicate_range_partitioned(stored_df: DataFrame) -> DataFrame:
    """Deduplicate like `_deduplicate_bars` and add the month column, using one shuffle and sort that the write reuses.

    The shuffle has no map-side aggregation, so skewed keys too large for one task are deduplicated first.
    """
    skewed_df, non_skewed_df, row_count = split_skewed_groups(
        stored_df.select(*QUOTE_COLUMNS, "loaded_at"), KEY
    )
    # Grouping normalizes -0.0 to 0.0 for the skewed keys, so do the same for the remaining keys.
    normalized_prices = {
        name: F.when(F.col(name) == 0, F.abs(name)).otherwise(F.col(name))
        for name in PRICES
    }
    normalized_df = non_skewed_df.withColumns(
        normalized_prices | {"stored_rows": F.lit(1), "loads": F.lit(1)}
    )
    partitioned_df = _in_ranges_of_days(
        normalized_df.unionByName(_deduplicate_bars(skewed_df)), row_count
    )

    sort_columns = [MONTH_COLUMN, "trade_date", "symbol"]
    load_rank = F.dense_rank().over(
        Window.partitionBy(sort_columns).orderBy("loaded_at", *MEASURES)
    )
    count_exprs = F.col("stored_rows").alias("copies"), F.greatest(
        "loads", load_rank
    ).alias("loads_so_far")
    # A struct makes Spark use sort-based aggregation. Separate measure columns would fill two hash tables per task.
    ranked_df = partitioned_df.select(
        *sort_columns, measures().alias("bar"), "loaded_at", *count_exprs
    )
    total_exprs = F.sum("copies").alias("stored_rows"), F.max("loads_so_far").alias(
        "loads"
    )
    bars_df = latest_per_key(ranked_df, sort_columns, "loaded_at", *total_exprs).select(
        "*", "bar.*"
    )
    return bars_df.select(
        *QUOTE_COLUMNS, "loaded_at", "stored_rows", "loads", MONTH_COLUMN
    )


def _in_ranges_of_days(rows: DataFrame, row_count: int) -> DataFrame:
    """Range-partition by trade date and symbol, and add the month column.

    Each task gets adjacent dates and so writes few files. A large day is split across tasks.
    """
    required_partitions = math.ceil(row_count / MAX_RANGE_ROWS)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_keys = "trade_date", "symbol"
    partitioned_df = (
        rows.repartitionByRange(required_partitions, *range_keys)
        if required_partitions > shuffle_partitions
        else rows.repartitionByRange(*range_keys)
    )
    return partitioned_df.withColumn(MONTH_COLUMN, month_start(F.col("trade_date")))


def restate_days(table: Table, feed: DataFrame, start: date, end: date) -> int:
    """Overwrite each trade date from `start` to `end` with the feed's bars, skipping dates not in the feed.

    With daily partitions, files for all other dates are untouched. With monthly partitions, the
    affected months are rewritten. Returns the number of feed bars written.
    """
    bars_df = final_bars(
        usable_deliveries(feed).filter(F.col("trade_date").between(start, end))
    )
    bars_df = bars_df.withColumn("loaded_at", F.col("received_at"))
    if table.partition_by == BY_DAY:
        return table.replace_partitions(bars_df)["rows"]
    if table.partition_by != BY_MONTH:
        raise QuoteLakeError(
            f"{table.name} is not partitioned by day or by month, so no day can be replaced"
        )
    bars_df, row_count = materialize_counted(bars_df)
    table.replace_matching(bars_df, ["trade_date"])
    return row_count
