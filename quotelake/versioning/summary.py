"""A materialized monthly summary that tracks a ref and is refreshed incrementally."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.analytics.periods import ohlcv_aggregates
from quotelake.functions.dates import month_start
from quotelake.functions.measures import nullify_nan_prices
from quotelake.operators.frames import deal_out, create_local_dataframe
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import split_skewed_groups
from quotelake.operators.pruning import prune_by_dates
from quotelake.storage import Folder, materialize
from quotelake.tables.change_table import ChangeTable
from quotelake.versioning.history import History, current_bars

log = logging.getLogger(__name__)

SUMMARY_KEY = ["symbol", "month_start"]
_MEASURES = ["high", "low", "close", "volume"]
_FIGURES = ["bars", *_MEASURES]
_COLUMNS = "symbol string, month_start date, bars bigint, high double, low double, close double, volume bigint"
_REFRESH_SCHEMA = "batch_id bigint, commit_id bigint"


@dataclass(frozen=True)
class RefreshResult:
    """A refresh's changed keys with their `action` ('inserted', 'updated' or 'removed'), and counts per action."""

    changed_keys: DataFrame
    counts: dict[str, int]


class MonthlySummary:
    """Monthly aggregates of each symbol's current bars, stored in a change table under `location`.

    A refresh appends the recomputed months, using null `bars` as a tombstone for removed months, and
    then records its source commit in the refresh log. Readers do not see a refresh until it is logged.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._refreshes = Folder(spark, location) / "refreshes"
        self._months = ChangeTable(
            spark, (Folder(spark, location) / "months").uri, _COLUMNS, SUMMARY_KEY
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last completed refresh."""
        return self._as_of(self._months.changes(), self._last_refresh()[0])

    def refresh(self, history: History, ref: str) -> RefreshResult:
        """Refresh the summary to a ref's head, which need not descend from the last processed commit."""
        (last_batch_id, old_head), head = self._last_refresh(), history.catalog.head(
            ref
        )
        rows = history.flagged(old=old_head, new=head).withColumn(
            "month_start", month_start(F.col("trade_date"))
        )
        uncommitted_changes = self._months.changes().filter(
            F.col("batch_id") > last_batch_id
        )
        diff_keys = rows.filter("old AND NOT new OR new AND NOT old").select(
            SUMMARY_KEY
        )
        affected_keys = diff_keys.union(
            uncommitted_changes.select(SUMMARY_KEY)
        ).distinct()
        stale_months = materialize(
            affected_keys.withColumn("period", F.col("month_start"))
        )

        trade_date_expr = F.explode(F.sequence("period", F.last_day("period"))).alias(
            "trade_date"
        )
        stale_dates = stale_months.select("period").distinct().select(trade_date_expr)
        bars = _get_current_bars_for_months(
            stale_months, prune_by_dates(rows.filter("new"), stale_dates)
        )
        monthly_bars = (
            nullify_nan_prices(bars).groupBy(SUMMARY_KEY).agg(*ohlcv_aggregates())
        )
        new_summary = monthly_bars.withColumnRenamed("days", "bars").select(
            *SUMMARY_KEY, *_FIGURES
        )
        old_summary = self._as_of(
            self._months.changes_like(stale_months, SUMMARY_KEY), last_batch_id
        )
        old_summary = old_summary.select(
            *SUMMARY_KEY, F.struct(*_FIGURES).alias("before")
        )
        # Regular joins would sort the monthly rows in the same tasks that hold the daily rows.
        joined = join_lookup(
            join_lookup(stale_months, new_summary, SUMMARY_KEY),
            old_summary,
            SUMMARY_KEY,
        )
        action = (
            F.when(F.isnull("before"), F.when(F.isnotnull("bars"), "inserted"))
            .when(F.isnull("bars"), "removed")
            .when(F.struct(*_FIGURES) != F.col("before"), "updated")
        )
        refreshed_months = materialize(joined.withColumn("action", action))

        batch_id = (
            uncommitted_changes.agg(F.max("batch_id")).first()[0] or last_batch_id
        ) + 1
        self._months.append(refreshed_months, batch_id)
        self._log_refresh(batch_id, head)
        changed_keys = refreshed_months.select(*SUMMARY_KEY, "action").dropna(
            subset="action"
        )
        counts = {"inserted": 0, "updated": 0, "removed": 0} | dict(
            changed_keys.groupBy("action").count().collect()
        )
        log.info("the summary follows %r to commit %s: %s", ref, head, counts)
        return RefreshResult(changed_keys, counts)

    def _as_of(self, changes: DataFrame, number: int) -> DataFrame:
        latest_rows = self._months.newest(changes.filter(F.col("batch_id") <= number))
        return latest_rows.filter("bars IS NOT NULL").select(*SUMMARY_KEY, *_FIGURES)

    def _last_refresh(self) -> tuple[int, int | None]:
        """Return the batch id and source commit id of the last completed refresh."""
        refresh_log = self._spark.read.schema(_REFRESH_SCHEMA).parquet(
            self._refreshes.make().uri
        )
        return refresh_log.orderBy(F.desc("batch_id")).first() or (0, None)

    def _log_refresh(self, number: int, commit_id: int | None) -> None:
        entry = create_local_dataframe(
            self._spark, [(number, commit_id)], _REFRESH_SCHEMA
        )
        entry.write.mode("append").parquet(self._refreshes.uri)


def _get_current_bars_for_months(months: DataFrame, shown: DataFrame) -> DataFrame:
    """Return the current bars for the given (symbol, month) keys, using one shuffle that a rollup can reuse.

    That shuffle has no map-side aggregation, so groups too large for one task are deduplicated first.
    """
    skewed_rows, regular_rows, count = split_skewed_groups(shown, SUMMARY_KEY)
    rows = regular_rows.unionByName(current_bars(skewed_rows))
    # A struct makes Spark use sort-based aggregation. Separate measure columns would fill two hash tables per task.
    rows = rows.withColumn("bar", F.struct(*_MEASURES)).drop(*_MEASURES)
    bars = current_bars(
        deal_out(rows, SUMMARY_KEY, count), keys=[*SUMMARY_KEY, "trade_date"]
    )
    # Spark pushes this join below the shuffle if `months` can be broadcast. Otherwise the join reuses the shuffle.
    return bars.join(months.select(SUMMARY_KEY), SUMMARY_KEY, "left_semi").select(
        "*", "bar.*"
    )
