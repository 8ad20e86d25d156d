"""A stream that uses session windows to detect when the provider has finished delivering.

Bars arrive in bursts after each market's close. A load scheduled at a fixed time may run mid-burst and
store a partial day; waiting for the burst to end avoids this.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import LateDeliveries
from quotelake.functions.dates import to_minute_timestamp, to_trade_date
from quotelake.session import clone_session
from quotelake.sources.long_feed import channel_name
from quotelake.streaming.landing import read_landing, run_to_end

_BURST_SCHEMA = "channel string, first_at timestamp_ntz, last_at timestamp_ntz, feed_rows bigint, newest_trade_date date"
_SETTINGS = {
    # State is only one row per open burst, and each state partition writes files in every batch.
    "spark.sql.shuffle.partitions": "4",
    # Retain every batch's progress update so late rows can be counted across the whole run.
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1),
}


def stream_finished_bursts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    silent_minutes: int = 30,
    landing_minutes: int = 60,
) -> None:
    """Append each channel's completed bursts to the Parquet table `output`, exactly once.

    A burst ends after a gap of more than `silent_minutes` without a row. Files must land within
    `landing_minutes` of their rows' arrival; this watermark delay limits Spark's state to the open
    bursts. A burst is emitted once the whole feed's event time passes its last row by the gap plus
    the delay. If the watermark drops any rows, `LateDeliveries` is raised after all other rows are
    processed. To include them, rerun with a new checkpoint and output and a larger `landing_minutes`.

    Timestamps are truncated to the minute, so each task pre-aggregates a busy channel to one row per
    minute before the shuffle.
    """
    stream_spark = clone_session(spark, _SETTINGS)
    bursts_df = (
        read_landing(stream_spark, landing, "feed_bars")
        .withColumns(
            {
                "channel": channel_name(),
                "minute": to_minute_timestamp(F.col("received_at")),
            }
        )
        .withWatermark("minute", f"{landing_minutes} minutes")
        .groupBy("channel", F.session_window("minute", f"{silent_minutes} minutes"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("feed_rows"),
            F.max(to_trade_date(F.col("bar_ts"))).alias("newest_trade_date"),
        )
        .drop("session_window")
    )
    query = run_to_end(
        bursts_df.writeStream.format("parquet").option("path", output), checkpoint
    )
    late_count = sum(
        state.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for state in progress.stateOperators
    )
    if late_count:
        raise LateDeliveries(
            f"at least {late_count} row(s) landed over {landing_minutes} minutes late and are in no burst"
        )


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bursts emitted so far."""
    return spark.read.schema(_BURST_SCHEMA).parquet(output)
