"""Run the streaming jobs against a dataset folder.

Each job replays the stored feed into a landing folder in waves (equal time intervals). The stream
processes one wave, stops, and restarts from its checkpoint for the next, as it would under a
scheduler. The result is read back from the stream's output table.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotelake.ingest.load import create_working_copy
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.dataset import read_table
from quotelake.sources.long_feed import DELIVERY_ORDER
from quotelake.storage import scratch_folder
from quotelake.streaming import bars, bursts, monitors
from quotelake.streaming.landing import ReplaySource, replay
from quotelake.versioning.table import VersionedTable


class _ReplayFolders:
    """Working folders for one replay run, in the shared scratch space."""

    def __init__(self, spark: SparkSession, sf_dir: str):
        self._spark, self._sf_dir = spark, sf_dir
        self._root = scratch_folder(spark, "stream")
        self.checkpoint = self.folder("checkpoint")

    def folder(self, name: str) -> str:
        return (self._root / name).uri

    def recording(
        self,
        table: str = "feed_bars",
        arrival_column: str = "received_at",
        order: Sequence[str] = (),
    ) -> ReplaySource:
        return ReplaySource(
            read_table(self._spark, self._sf_dir, table),
            arrival_column,
            self.folder(table),
            order,
        )


def incremental_ingest(spark: SparkSession, sf_dir: str, waves: int = 2) -> DataFrame:
    """Stream the feed into a copy of the stored quotes and return the inserted bars.

    The first usable delivery of a missing bar is appended, however late it arrives. Corrections are ignored,
    so the table stays append-only.
    """
    folders = _ReplayFolders(spark, sf_dir)
    table_name = create_working_copy(spark, sf_dir)
    feed = folders.recording(order=DELIVERY_ORDER)
    loads = [
        bars.stream_new_bars(spark, feed.folder, table_name, folders.checkpoint)
        for _ in replay([feed], waves)
    ]
    return reduce(DataFrame.union, (load.added_rows() for load in loads))


def stream_upsert_bars(spark: SparkSession, sf_dir: str, waves: int = 2) -> DataFrame:
    """Upsert the streamed feed into a table and return the latest delivery of each bar.

    Deliveries are compared by received time, so the order in which they land does not matter.
    """
    folders = _ReplayFolders(spark, sf_dir)
    feed = folders.recording()
    latest_table = bars.latest_bars_table(spark, folders.folder("bars"))
    for _ in replay([feed], waves):
        bars.stream_latest_bars(spark, feed.folder, latest_table, folders.checkpoint)
    return latest_table.read().select(*QUOTE_COLUMNS, "bar_id", "received_at")


def stream_weekly_bars(spark: SparkSession, sf_dir: str, waves: int = 2) -> DataFrame:
    """Stream the feed into a table of weekly bars and return its rows.

    A week is recomputed whenever one of its daily bars changes, so a superseded high or volume does not
    remain in the aggregate.
    """
    folders = _ReplayFolders(spark, sf_dir)
    feed = folders.recording()
    daily_table = bars.latest_bars_table(spark, folders.folder("bars"))
    weekly_table = bars.weekly_bars_table(spark, folders.folder("weeks"))
    for _ in replay([feed], waves):
        bars.stream_weekly_rollup(
            spark, feed.folder, daily_table, weekly_table, folders.checkpoint
        )
    return weekly_table.read().drop("adj_close")


def stream_branch_commits(
    spark: SparkSession, sf_dir: str, waves: int = 2, branch: str = "main"
) -> DataFrame:
    """Stream the feed into a new versioned table and return every delivery with its commit ID.

    Each batch creates one commit and a replayed batch creates none, so the snapshot after any batch can
    be read by commit ID.
    """
    folders = _ReplayFolders(spark, sf_dir)
    feed = folders.recording()
    table = VersionedTable(spark, folders.folder("versions"), bars.DELIVERY_SCHEMA)
    for _ in replay([feed], waves):
        bars.stream_to_branch(spark, feed.folder, table, branch, folders.checkpoint)
    return table.read(branch).select("bar_id", *QUOTE_COLUMNS, "commit_id")


def stream_arrival_monitor(
    spark: SparkSession, sf_dir: str, waves: int = 2
) -> DataFrame:
    """Stream the feed and return hourly delivery metrics per channel.

    The metrics count total, unusable and late deliveries (received more than a day after the trade date).
    A duplicate delivery is counted once, however late it lands.
    """
    folders = _ReplayFolders(spark, sf_dir)
    feed, (seen_table, hourly_table) = folders.recording(), monitors.arrival_tables(
        spark, folders.folder("arrivals")
    )
    for _ in replay([feed], waves):
        monitors.stream_arrivals(
            spark, feed.folder, seen_table, hourly_table, folders.checkpoint
        )
    return hourly_table.read()


def stream_delivery_bursts(
    spark: SparkSession, sf_dir: str, waves: int = 2
) -> DataFrame:
    """Stream the feed and return each channel's completed bursts.

    A burst ends after 30 minutes of inactivity, which is when a load should start. Bursts still open at the
    end of the feed remain in the stream's state.
    """
    folders = _ReplayFolders(spark, sf_dir)
    feed = folders.recording(order=DELIVERY_ORDER)
    output_path = folders.folder("bursts")
    for _ in replay([feed], waves):
        bursts.stream_finished_bursts(
            spark, feed.folder, output_path, folders.checkpoint
        )
    return bursts.read_bursts(spark, output_path)


def stream_request_timeouts(
    spark: SparkSession, sf_dir: str, waves: int = 2
) -> DataFrame:
    """Stream requests and responses into an outcomes table and return one row per request.

    Only responses received within ten minutes count. A request is 'answered' by the first response with a
    body, 'failed' if none has a body, and 'timed_out' if there are no responses.
    """
    folders = _ReplayFolders(spark, sf_dir)
    requests = folders.recording("ingest_requests", "submitted_at")
    responses = folders.recording("feed_responses")
    seen_table, outcomes_table = monitors.outcome_tables(
        spark, folders.folder("outcomes")
    )
    for _ in replay([requests, responses], waves):
        monitors.stream_request_outcomes(
            spark,
            requests.folder,
            responses.folder,
            seen_table,
            outcomes_table,
            folders.checkpoint,
        )
    return outcomes_table.read().drop("submitted_at")
