import operator
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quotelake.errors import LateDeliveries
from quotelake.session import clone_session
from quotelake.sources.dataset import table_schema
from quotelake.streaming import bars, bursts, landing, monitors, queries
from quotelake.streaming.sql import USABLE_DELIVERIES_SQL
from quotelake.tables.catalog import Table
from quotelake.versioning.table import VersionedTable
from tests.building import MONDAY, NOON, TUESDAY, bar, closes, feed, make_df, values
from tests.comparing import assert_matches_sql, get_job_sql

NEXT_MONDAY = MONDAY + timedelta(7)


class StreamFolders:
    """Landing, checkpoint and table directories for one streaming query."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.landing = str(root / "landing")
        self.checkpoint = str(root / "checkpoint")

    def land(self, *deliveries):
        feed(self.spark, *deliveries).write.mode("append").parquet(self.landing)

    def table(self, table_factory):
        return table_factory(self.spark, str(self.root / table_factory.__name__))


@pytest.fixture
def folders(spark, tmp_path):
    return StreamFolders(spark, tmp_path)


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that fails a stream after it writes a micro-batch, so the next run replays that batch."""

    def failing_drain(stream, checkpoint, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("a made-up crash")

        landing.drain(stream, checkpoint, process_and_fail)

    def run_with_crash(run_stream):
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for module in (bars, monitors):
                patcher.setattr(module, "drain", failing_drain)
            run_stream()

    return run_with_crash


def test_deduplication_keeps_first_delivery_across_crashes_and_restarts(
    spark, folders, table_name, crash_after_writing
):
    def run_stream():
        return bars.stream_new_bars(
            spark, folders.landing, table_name, folders.checkpoint
        ).appended_rows

    folders.land(
        bar("A", close=None), bar("A", close=1.0), bar("A", close=2.0), bar(None)
    )
    crash_after_writing(run_stream)
    folders.land(bar("A", close=3.0, bar_id=7), bar("B", bar_id=8))
    assert (run_stream(), run_stream()) == (1, 0)
    assert closes(Table.open(spark, table_name).read()) == [
        ("A", MONDAY, 1.0),
        ("B", MONDAY, 1.0),
    ]


def test_out_of_order_delivery_does_not_overwrite_newer_bar(spark, folders):
    latest_table = folders.table(bars.latest_bars_table)
    batches = [
        [bar("A", close=2.0, bar_id=5), bar("B", bar_id=6)],
        [bar("A", close=1.0, bar_id=4), bar("B", close=None, volume=1, bar_id=7)],
    ]
    for batch in batches:
        folders.land(*batch)
        bars.stream_latest_bars(
            spark, folders.landing, latest_table, folders.checkpoint
        )
    assert values(latest_table.read(), "symbol", "close", "bar_id") == [
        ("A", 2.0, 5),
        ("B", None, 7),
    ]


def test_weekly_rollup_is_recomputed_after_corrected_high(
    spark, folders, crash_after_writing
):
    daily_table = folders.table(bars.latest_bars_table)
    weekly_table = folders.table(bars.weekly_bars_table)

    def run_stream():
        bars.stream_weekly_rollup(
            spark, folders.landing, daily_table, weekly_table, folders.checkpoint
        )

    folders.land(
        bar("A", high=99.0, volume=1000),
        bar("A", TUESDAY, high=3.0, volume=1),
        bar("A", NEXT_MONDAY),
    )
    crash_after_writing(run_stream)
    folders.land(bar("A", high=2.0, volume=10, bar_id=9))
    run_stream()
    expected = [(MONDAY, 3.0, 11, 2), (NEXT_MONDAY, None, None, 1)]
    assert (
        values(weekly_table.read(), "week_start", "high", "volume", "days") == expected
    )


def test_each_batch_is_committed_exactly_once_despite_replay(
    spark, folders, crash_after_writing
):
    table = VersionedTable(spark, str(folders.root / "versions"), bars.DELIVERY_SCHEMA)

    def run_stream():
        bars.stream_to_branch(spark, folders.landing, table, "main", folders.checkpoint)

    folders.land(bar("A"), bar("A", bar_id=1))
    crash_after_writing(run_stream)
    folders.land(bar("A"), bar("A", close=2.0))
    run_stream()
    commit_ids = values(table.catalog().commits, "commit_id")
    assert [
        values(table.read_commit(commit_id), "bar_id") for commit_id in commit_ids
    ] == [[1], [1, 2]]


def test_streamed_branch_contains_all_usable_deliveries(spark, awkward_data):
    branch_df = queries.stream_branch_commits(spark, awkward_data, waves=3)
    assert_matches_sql(branch_df.drop("commit_id"), awkward_data, USABLE_DELIVERIES_SQL)


def test_arrival_counts_ignore_duplicates_in_later_and_replayed_batches(
    spark, folders, crash_after_writing
):
    (state_table, hourly_table), stale_bar = folders.table(
        monitors.arrival_tables
    ), bar("B", MONDAY - timedelta(2))

    def run_stream():
        monitors.stream_arrivals(
            spark, folders.landing, state_table, hourly_table, folders.checkpoint
        )

    folders.land(bar("A"), bar(None))
    crash_after_writing(run_stream)
    folders.land(bar("A"), bar(None), stale_bar)
    run_stream()
    assert values(hourly_table.read()) == [(NOON, "(none)", 3, 1, 1)]


def test_response_in_next_period_is_matched_when_ingested_before_request(
    spark, folders, crash_after_writing
):
    submitted_at = datetime(2025, 6, 1, 23, 55)
    deadline, (state_table, outcomes_table) = (
        submitted_at + monitors.ANSWER_TIMEOUT,
        folders.table(monitors.outcome_tables),
    )
    rows_by_table = {
        "feed_responses": [
            {
                "response_id": 1,
                "request_id": 1,
                "attempt": 2,
                "received_at": deadline,
                "body": "[]",
            },
            {
                "response_id": 2,
                "request_id": 2,
                "attempt": 1,
                "received_at": deadline + timedelta(seconds=1),
            },
        ],
        "ingest_requests": [
            {"request_id": request_id, "submitted_at": submitted_at}
            for request_id in (1, 2)
        ],
    }
    for name in rows_by_table:
        (folders.root / name).mkdir()
    landing_dirs = [
        str(folders.root / name) for name in ("ingest_requests", "feed_responses")
    ]
    for name, runner in zip(
        rows_by_table, (crash_after_writing, operator.call), strict=True
    ):
        make_df(spark, table_schema(name), *rows_by_table[name]).write.mode(
            "append"
        ).parquet(str(folders.root / name))
        runner(
            lambda: monitors.stream_request_outcomes(
                spark, *landing_dirs, state_table, outcomes_table, folders.checkpoint
            )
        )

    assert values(outcomes_table.read(), "status", "wait_seconds") == [
        ("answered", 600),
        ("timed_out", None),
    ]
    assert values(
        monitors.outcomes_as_of(outcomes_table.read(), deadline), "status"
    ) == ["answered", "waiting"]


def test_burst_is_emitted_once_and_only_after_it_ends(spark, folders):
    output_dir = str(folders.root / "bursts")

    def ingest_and_read_bursts(*minute_offsets):
        folders.land(
            *(
                bar("A", received_at=NOON + timedelta(minutes=offset))
                for offset in minute_offsets
            )
        )
        bursts.stream_finished_bursts(
            spark, folders.landing, output_dir, folders.checkpoint
        )
        return values(bursts.read_bursts(spark, output_dir), "first_at", "feed_rows")

    assert ingest_and_read_bursts(0, 60) == []
    # The late-arriving row at minute 30 merges the rows at minutes 0 and 60 into one burst.
    assert ingest_and_read_bursts(30, 150) == [(NOON, 3)]
    assert ingest_and_read_bursts(160) == [(NOON, 3)]
    with pytest.raises(LateDeliveries):
        ingest_and_read_bursts(5)


@pytest.mark.parametrize("name", ["incremental_ingest", "stream_delivery_bursts"])
def test_shuffled_feed_matches_sql_with_one_file_per_batch(
    spark, awkward_data, monkeypatch, name
):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    original_run_to_end = landing.run_to_end
    batch_progress = []

    def run_and_record_progress(writer, checkpoint):
        query = original_run_to_end(writer, checkpoint)
        batch_progress.extend(
            progress for progress in query.recentProgress if progress.numInputRows
        )
        return query

    monkeypatch.setattr(landing, "MAX_BATCH_BYTES", 1)
    for module in (landing, bursts):
        monkeypatch.setattr(module, "run_to_end", run_and_record_progress)
    assert_matches_sql(
        getattr(queries, name)(session, awkward_data, waves=1),
        awkward_data,
        get_job_sql(name),
    )
    assert len(batch_progress) == 4


def test_batches_write_incrementally_and_compaction_drops_superseded_rows(
    spark, folders
):
    daily_table = folders.table(bars.latest_bars_table)
    weekly_table = folders.table(bars.weekly_bars_table)
    for batch in (
        [bar(f"S{i}") for i in range(100)],
        [bar("S0", close=2.0, bar_id=200)],
    ):
        folders.land(*batch)
        bars.stream_weekly_rollup(
            spark, folders.landing, daily_table, weekly_table, folders.checkpoint
        )
    for table in (daily_table, weekly_table):
        assert values(table.changes().groupBy("batch_id").count()) == [(0, 100), (1, 1)]
    compacted_table = weekly_table.compact_into(str(folders.root / "compacted"))
    assert values(compacted_table.changes(), "close") == [1.0] * 99 + [2.0]
