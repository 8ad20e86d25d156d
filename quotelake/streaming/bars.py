"""Streams that incrementally update quote tables from the long feed's landing folder.

Each call processes all available files and stops; the next call resumes from the checkpoint. Duplicate
rows and replayed batches do not change the results, and late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quotelake.analytics.periods import ohlcv_aggregates
from quotelake.ingest.load import Load, Target, start_load
from quotelake.operators.joins import anti_join_keys
from quotelake.schema import KEY, PRICES, extend_quote_schema
from quotelake.sources.long_feed import (
    DELIVERY_ORDER,
    final_bars,
    earliest_deliveries,
    usable_deliveries,
)
from quotelake.storage import materialize
from quotelake.streaming.landing import drain, read_landing
from quotelake.tables.change_table import ChangeTable, week_partition
from quotelake.versioning.table import VersionedTable

DELIVERY_SCHEMA = extend_quote_schema(bar_id=LongType())


def latest_bars_table(spark: SparkSession, location: str) -> ChangeTable:
    """Return the change table that holds the latest delivery of each bar."""
    return ChangeTable(
        spark,
        location,
        f"{DELIVERY_SCHEMA.toDDL()}, received_at timestamp_ntz",
        KEY,
        DELIVERY_ORDER,
    )


def weekly_bars_table(spark: SparkSession, location: str) -> ChangeTable:
    """Return the change table that holds each symbol's weekly bars."""
    prices_ddl = ", ".join(f"{name} double" for name in PRICES)
    schema_ddl = (
        f"symbol string, week_start date, {prices_ddl}, volume bigint, days bigint"
    )
    return ChangeTable(spark, location, schema_ddl, ["symbol", "week_start"])


def stream_new_bars(
    spark: SparkSession, landing: str, target: Target, checkpoint: str
) -> Load:
    """Append the first delivery of each symbol and trade date that is not yet in the target.

    Files must land in arrival order, which `landing.land` can ensure, so that the first delivery does
    not depend on batch boundaries.

    Corrections are ignored. Use an upsert for those that arrive after the load; for those that had
    already arrived, as in a backlog, restate the affected dates.
    """
    load = start_load(spark, target)
    drain(
        _read_usable_deliveries(spark, landing),
        checkpoint,
        lambda batch_df, _: load.append_missing(earliest_deliveries(batch_df)),
    )
    return load


def stream_latest_bars(
    spark: SparkSession, landing: str, bars: ChangeTable, checkpoint: str
) -> None:
    """Upsert the latest delivery of each bar. An older delivery that lands out of order does not replace it."""
    stream_df = _read_usable_deliveries(spark, landing).select(
        "*", week_partition(F.col("trade_date"))
    )
    drain(
        stream_df,
        checkpoint,
        lambda batch_df, batch_id: bars.append(final_bars(batch_df), batch_id),
    )


def stream_weekly_rollup(
    spark: SparkSession,
    landing: str,
    bars: ChangeTable,
    weeks: ChangeTable,
    checkpoint: str,
) -> None:
    """Upsert the latest daily `bars` and recompute the rollup in `weeks` for each affected symbol and week.

    Weeks are fully recomputed, so a superseded high or volume does not remain in the aggregate.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(final_bars(batch_df))
        bars.append(updates_df, batch_id)
        daily_df = bars.newest(bars.changes_like(updates_df, ["symbol", "period"]))
        weekly_df = daily_df.groupBy("symbol", "period").agg(*ohlcv_aggregates())
        weeks.append(weekly_df.withColumn("week_start", F.col("period")), batch_id)

    drain(
        _read_usable_deliveries(spark, landing).select(
            "*", week_partition(F.col("trade_date"))
        ),
        checkpoint,
        process_batch,
    )


def stream_to_branch(
    spark: SparkSession,
    landing: str,
    table: VersionedTable,
    branch: str,
    checkpoint: str,
) -> None:
    """Commit each batch's new deliveries to a branch of a table that uses `DELIVERY_SCHEMA`."""

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deliveries_df = batch_df.select(DELIVERY_SCHEMA.names).distinct()
        min_bar_id, max_bar_id = batch_df.agg(F.min("bar_id"), F.max("bar_id")).first()
        # IDs are mostly increasing, so this range filter lets the scan skip nearly all earlier commits.
        in_range = F.col("bar_id").between(F.lit(min_bar_id), F.lit(max_bar_id))
        table.append(
            branch,
            lambda existing_df: anti_join_keys(
                deliveries_df, existing_df.filter(in_range), ["bar_id"]
            ),
            f"stream deliveries {min_bar_id} to {max_bar_id}",
        )

    drain(_read_usable_deliveries(spark, landing), checkpoint, commit_batch)


def _read_usable_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    return usable_deliveries(read_landing(spark, landing, "feed_bars")).drop("channel")
