import json
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quotelake.errors import InvalidRequest, ProviderFailure
from quotelake.ingest import queries
from quotelake.ingest.backlog import replay_backlog, resolve_request_conflicts
from quotelake.ingest.daily import load_day, load_requests
from quotelake.ingest.files import load_long_feed, load_lines
from quotelake.ingest.gaps import fill_gaps, load_downloads
from quotelake.ingest.load import Branch, TableLoad, start_load
from quotelake.ingest.scheduled import run_schedule
from quotelake.ingest.sql import FETCHED_NEW_KEYS_SQL
from quotelake.ingest.upkeep import maintain_table
from quotelake.operators.frames import create_local_dataframe
from quotelake.plans.repair import plan_repairs
from quotelake.plans.schedule import ticker_lists
from quotelake.schema import QUOTE_COLUMNS, QUOTE_SCHEMA
from quotelake.sources.dataset import table_schema
from quotelake.sources.providers import (
    bars_from_provider,
    recorded_provider,
    remote_provider,
)
from quotelake.sources.text_lines import read_file_lines
from quotelake.tables.catalog import BY_DAY, BY_MONTH, BY_SYMBOL_AND_DAY, Table
from quotelake.tables.maintenance import compact, upsert_in_place
from quotelake.versioning.table import VersionedTable
from tests.building import (
    MONDAY,
    NAN,
    SATURDAY,
    TUESDAY,
    bar,
    closes,
    feed,
    make_df,
    quotes,
    requests,
    responses,
    values,
    make_wide_response_body,
)
from tests.comparing import assert_matches_sql


def make_stub_provider(spark, *bodies):
    """Create a stub provider that returns the n-th response body for request ID n."""
    return recorded_provider(responses(spark, *enumerate(bodies, 1)))


def create_table_with_bars(spark, name, *bars):
    table = Table.create(spark, name)
    table.append(quotes(spark, *bars))
    return table


def test_load_day_creates_table_and_is_idempotent(spark, table_name):
    provider = make_stub_provider(
        spark, make_wide_response_body(MONDAY, A=1.0, B=None, UNASKED=3.0)
    )
    first, second = (
        load_day(spark, "2025-6-2", " a,b,,A", table_name, provider) for _ in range(2)
    )
    assert (first.statuses, first.fetched_rows, first.appended_rows) == (
        {"loaded": 1},
        1,
        1,
    )
    assert (second.statuses, second.appended_rows) == ({"skipped": 1}, 0)
    assert closes(Table.open(spark, table_name).read()) == [("A", MONDAY, 1.0)]


@pytest.mark.parametrize(("day", "tickers"), [("2025-02-30", "A"), (MONDAY, " , ")])
def test_invalid_arguments_are_rejected_before_table_creation(
    spark, table_name, day, tickers
):
    with pytest.raises(InvalidRequest):
        load_day(spark, day, tickers, table_name, make_stub_provider(spark))
    assert not spark.catalog.tableExists(table_name)


def test_provider_failure_raises_and_writes_nothing(spark, table_name):
    with pytest.raises(ProviderFailure):
        load_day(spark, MONDAY, ["A"], table_name, make_stub_provider(spark, None))
    assert Table.open(spark, table_name).read().inputFiles() == []


def test_load_requests_evaluates_requests_independently_and_fetches_only_pending(
    spark, table_name
):
    create_table_with_bars(spark, table_name, bar("A"))
    flat_body = json.dumps(
        [{"Date": str(TUESDAY), "Close": close} for close in (5.0, 6.0)]
    )
    cases = [
        ("never", "A", "[]"),
        (MONDAY, "A,B", make_wide_response_body(MONDAY, A=2.0, B=2.0)),
        (TUESDAY, "C", None),
        (SATURDAY, "A", make_wide_response_body(MONDAY, A=2.0)),
        (TUESDAY, "B,A", flat_body),
        (TUESDAY, "B", make_wide_response_body(TUESDAY, B=7.0)),
    ]
    stub_provider = make_stub_provider(spark, *(body for _, _, body in cases))
    fetched_ids = []

    def spy_provider(pending_df):
        fetched_ids.extend(values(pending_df, "request_id"))
        return stub_provider(pending_df)

    report = load_requests(
        requests(spark, *(case[:2] for case in cases)), table_name, spy_provider
    )
    assert report.statuses == {
        "invalid": 1,
        "skipped": 1,
        "failed": 1,
        "empty": 1,
        "loaded": 2,
    }
    assert fetched_ids == [3, 4, 5, 6]
    assert closes(report.load.added_rows()) == [("B", TUESDAY, 5.0)]


def test_fill_gaps_backfills_partial_day_and_is_idempotent(spark, table_name):
    table = create_table_with_bars(spark, table_name, bar("A"))
    feed_df = feed(
        spark,
        bar("A", close=9.0),
        bar("B", close=2.0),
        bar("B", close=3.0),
        bar("UNASKED"),
    )
    requests_df = requests(spark, (MONDAY, "a,b"), (MONDAY, "B"))
    assert [
        fill_gaps(requests_df, table_name, feed_df).appended_rows for _ in range(2)
    ] == [1, 0]
    assert closes(table.read()) == [("A", MONDAY, 1.0), ("B", MONDAY, 3.0)]


def test_load_day_backfills_partial_day_from_provider(spark, table_name):
    create_table_with_bars(spark, table_name, bar("A"))
    provider = make_stub_provider(spark, make_wide_response_body(MONDAY, A=9.0, B=2.0))
    first, second = (
        load_day(spark, MONDAY, "A,B", table_name, provider, fill_gaps=True)
        for _ in range(2)
    )
    assert closes(first.load.added_rows()) == [("B", MONDAY, 2.0)]
    assert (first.fetched_rows, first.appended_rows, second.statuses) == (
        2,
        1,
        {"skipped": 1},
    )


def test_load_downloads_uses_latest_valid_download_for_missing_bar(spark, table_name):
    def make_download(hour, close, volume):
        measures = {"close": close, "volume": volume}
        return {
            "download_id": -hour,
            "fetched_at": hour,
            "bar_ts": MONDAY,
            "a": measures,
            "b": measures,
        }

    create_table_with_bars(spark, table_name, bar("A"))
    measures_type = "struct<close: double, volume: double>"
    schema = f"download_id bigint, fetched_at int, bar_ts date, a {measures_type}, b {measures_type}"
    downloads = make_df(
        spark,
        schema,
        make_download(12, 2.0, 5.0),
        make_download(18, 3.0, 9.0),
        make_download(19, 4.0, 9.5),
    )
    assert closes(load_downloads(downloads, table_name).added_rows()) == [
        ("B", MONDAY, 3.0)
    ]


def test_load_fails_on_corrupt_table_file(spark, table_name):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    table = create_table_with_bars(session, table_name, bar("A"))
    (file,) = table.read().inputFiles()
    # Deliberately corrupt the data file.
    Path(urlparse(file).path).write_text("no Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        fill_gaps(requests(session, (MONDAY, "A")), table_name, feed(session, bar("A")))
    assert table.read().inputFiles() == [file]


def test_schedule_skips_weekends_and_partial_days(spark, table_name):
    create_table_with_bars(spark, table_name, bar("A"))
    feed_df = feed(
        spark,
        *(bar(symbol, day) for symbol in "ABC" for day in (MONDAY, TUESDAY, SATURDAY)),
    )
    lists_df = ticker_lists(spark, {"east": "a,b", "west": "c"})
    result = run_schedule(lists_df, MONDAY, SATURDAY, table_name, feed_df)
    expected = [("A", TUESDAY), ("B", TUESDAY), ("C", MONDAY), ("C", TUESDAY)]
    assert values(result.load.added_rows(), "symbol", "trade_date") == expected


@pytest.mark.parametrize(("crashes", "symbols"), [(1, ["A", "B"]), (2, ["A"])])
def test_schedule_retries_once_after_partial_write_failure(
    spark, table_name, monkeypatch, crashes, symbols
):
    original_append, attempts = TableLoad.append, []

    def flaky_append(load, bars):
        attempts.append(load)
        if len(attempts) > crashes:
            return original_append(load, bars)
        original_append(load, bars.filter("symbol = 'A'"))
        raise OSError("a made-up crash")

    monkeypatch.setattr(TableLoad, "append", flaky_append)
    lists_df = ticker_lists(spark, {"all": "A,B"})
    feed_df = feed(spark, bar("A"), bar("B"))
    result = run_schedule(
        lists_df, MONDAY, MONDAY, table_name, feed_df, retry_seconds=0
    )
    assert (result.attempts, result.succeeded) == (2, crashes == 1)
    assert values(Table.open(spark, table_name).read(), "symbol") == symbols


def test_schedule_fetches_only_pending_runs_and_retries_failures(
    spark, table_name, tmp_path
):
    call_log = tmp_path / "calls"

    def client(tickers, start, end):
        call = f"{','.join(tickers)} {start:%a} {(end - start).days}"
        with call_log.open("a") as file:
            file.write(f"{call}\n")
        if "DOWN" in tickers or (
            "FLAKY" in tickers and call_log.read_text().count(call) == 1
        ):
            raise TimeoutError("a made-up outage")
        records = [{"Date": str(start)} | dict.fromkeys(tickers, {"Close": 2})]
        return json.dumps([] if "CLOSED" in tickers else records)

    table = create_table_with_bars(spark, table_name, bar("FLAKY"))
    lists_df = ticker_lists(
        spark, {"closed": "CLOSED", "down": "DOWN,UP,ALSO,MORE", "flaky": "FLAKY"}
    )
    source = bars_from_provider(remote_provider(client, attempts=1))
    result = run_schedule(
        lists_df,
        MONDAY,
        TUESDAY,
        table_name,
        source,
        retry_seconds=0,
        tickers_per_call=1,
    )
    statuses = [
        row[2] for row in values(result.outcomes(), "list_name", "trade_date", "status")
    ]
    assert statuses == ["empty", "empty", "failed", "failed", "skipped", "loaded"]
    assert isinstance(result.error, ProviderFailure)
    assert closes(table.read()) == [("FLAKY", MONDAY, 1.0), ("FLAKY", TUESDAY, 2.0)]
    calls = sorted(
        call
        for call in call_log.read_text().splitlines()
        if call.startswith(("CLOSED", "FLAKY"))
    )
    assert calls == ["CLOSED Mon 7", "CLOSED Tue 7", "FLAKY Tue 7", "FLAKY Tue 7"]


def test_append_missing_does_not_rescan_batch_for_trade_dates(
    spark, table_name, monkeypatch
):
    load, calls = start_load(spark, table_name), []
    original_lookup = load.stored_on_days_of
    monkeypatch.setattr(
        load, "stored_on_days_of", lambda df: calls.append(df) or original_lookup(df)
    )
    load.append_missing(quotes(spark, bar("A"), bar("B"), bar("A", TUESDAY)))
    (dates_df,) = calls
    assert (dates_df.inputFiles(), values(dates_df, "trade_date")) == (
        [],
        [MONDAY, TUESDAY],
    )


@pytest.mark.parametrize(
    ("layout", "file_format"),
    [
        (BY_MONTH, "parquet"),
        (BY_DAY, "orc"),
        (BY_SYMBOL_AND_DAY, "parquet"),
        ((), "parquet"),
    ],
)
def test_added_rows_does_not_read_preexisting_files(
    spark, table_name, layout, file_format
):
    table = Table.create(
        spark, table_name, partition_by=layout, file_format=file_format
    )
    table.append(quotes(spark, bar("OLD")))
    (existing_file,) = table.read().inputFiles()
    load = start_load(spark, table_name)
    load.append_missing(quotes(spark, bar("OLD"), bar("A")))
    load.append_missing(quotes(spark, bar("A", close=2.0), bar("B")))
    # Deliberately corrupt the existing file so that any attempt to read it fails.
    Path(urlparse(existing_file).path).write_text("damaged")
    assert closes(load.added_rows()) == [("A", MONDAY, 1.0), ("B", MONDAY, 1.0)]


def test_append_missing_accepts_empty_input_and_duplicates_but_rejects_null_keys(
    spark, table_name
):
    load = start_load(spark, table_name)
    load.append_missing(quotes(spark))
    assert closes(load.added_rows()) == []
    for null_key_bar in (bar(None), bar("A", None)):
        with pytest.raises(Exception, match="a quote has no"):
            load.append_missing(quotes(spark, null_key_bar))
    load.append_missing(quotes(spark, bar("", close=NAN), bar("A"), bar("A")))
    assert values(load.added_rows(), "symbol", "close") == [
        ("", None),
        ("A", 1.0),
        ("A", 1.0),
    ]


def test_maintenance_supports_table_with_only_quote_columns(spark, table_name):
    table = Table.create(spark, table_name, QUOTE_SCHEMA, properties={"team": "desk"})
    existing_bars = [bar("SAME"), bar("SAME"), bar("NAN", low=NAN)]
    existing_bars += [
        bar(symbol, close=close) for symbol in ("TWO", "OLD") for close in (1.0, 2.0)
    ]
    table.append(quotes(spark, *existing_bars))
    feed_df = feed(spark, bar("SAME"), bar("NAN"), bar("TWO"), bar("NEW"))
    report = maintain_table(table_name, feed_df)
    actions = dict(values(report.changed_keys, "symbol", "action"))
    assert actions == {"NAN": "updated", "NEW": "inserted", "TWO": "updated"}
    assert [
        report.figures[name] for name in ("rows_before", "rows_after", "files_after")
    ] == [7, 6, 1]
    assert upsert_in_place(table, feed_df) == {"inserted": 0, "updated": 0}
    assert upsert_in_place(table, feed(spark, bar("OLD", close=3.0))) == {
        "inserted": 0,
        "updated": 1,
    }
    compacted = compact(table.read(), f"{table_name}_compact").table
    assert values(compacted.read(), "symbol", "close") == [
        ("NAN", 1),
        ("NEW", 1),
        ("OLD", 3),
        ("SAME", 1),
        ("TWO", 1),
    ]
    assert table.read().columns == compacted.read().columns == QUOTE_COLUMNS
    assert table.properties()["team"] == "desk"


def test_skipped_backlog_request_does_not_block_later_requests(spark, table_name):
    requests_df = requests(
        spark, (MONDAY, "A"), (MONDAY, "A,B"), (MONDAY, "B,C"), (MONDAY, "C")
    )
    bodies = (
        make_wide_response_body(MONDAY, A=close, B=close, C=close)
        for close in (1.0, 2.0, 3.0)
    )
    outcomes = replay_backlog(
        requests_df, table_name, make_stub_provider(spark, *bodies)
    )
    assert values(outcomes) == [
        (1, "loaded", 1),
        (2, "skipped", 0),
        (3, "loaded", 2),
        (4, "skipped", 0),
    ]
    assert values(Table.open(spark, table_name).read(), "symbol", "close") == [
        ("A", 1.0),
        ("B", 3.0),
        ("C", 3.0),
    ]


@pytest.mark.parametrize("markets", [1, 12])
def test_conflict_resolution_on_high_volume_day_matches_sequential_processing(
    spark, markets
):
    rng = random.Random(2)
    candidates = []
    loaded_symbols = set()
    expected = []
    for request_id in range(60):
        tickers = [
            f"S{symbol}.{request_id % markets}"
            for symbol in rng.sample(range(72 // markets), 3)
        ]
        candidates.append((request_id // 2, request_id, MONDAY, tickers, tickers[:2]))
        if loaded_symbols.isdisjoint(tickers):
            loaded_symbols.update(tickers[:2])
            expected.append(request_id)
    schema = "submitted_at int, request_id bigint, trade_date date, tickers array<string>, fetched array<string>"
    assert (
        values(
            resolve_request_conflicts(
                create_local_dataframe(spark, candidates, schema), max_tickers=20
            ),
            "request_id",
        )
        == expected
    )


def test_planned_repair_requests_are_not_skipped(spark, table_name):
    table = create_table_with_bars(spark, table_name, bar("B"))
    listings = make_df(
        spark, table_schema("listings"), *({"symbol": symbol} for symbol in "ABCD")
    )
    repairs_df = plan_repairs(listings, table.read(), MONDAY, MONDAY, batch_size=2)
    assert values(repairs_df, "request_id", "tickers") == [(1, "A,C"), (2, "D")]
    load_requests(
        repairs_df,
        table_name,
        make_stub_provider(
            spark, *[make_wide_response_body(MONDAY, A=1.0, B=1.0, C=1.0, D=1.0)] * 2
        ),
    )
    assert values(table.read(), "symbol") == list("ABCD")


def test_landed_files_are_loaded_exactly_once(spark, table_name, tmp_path):
    def write_and_load(file_name, symbol):
        # The second data row has a deliberately invalid date.
        (tmp_path / file_name).write_text(
            f"Symbol,Date\n{symbol},{MONDAY}\n{symbol},someday\n"
        )
        return load_lines(
            read_file_lines(spark, str(tmp_path)),
            "csv",
            table_name,
            f"{table_name}_bad",
        )

    write_and_load("first.csv", "A")
    accepted, rejected = write_and_load("second.csv", "B")
    assert (accepted.rows, rejected.rows) == (1, 1)
    assert values(accepted.table.read(), "symbol") == ["A", "B"]
    assert values(rejected.table.read(), "line", "reason") == [
        ("A,someday", "date"),
        ("B,someday", "date"),
    ]


def test_load_long_feed_is_idempotent(spark, table_name):
    feed_df = feed(
        spark, bar("A"), bar("A", bar_id=1), bar(None), bar("A", close=None)
    ).drop("adj_close")
    runs = [load_long_feed(feed_df, table_name, f"{table_name}_bad") for _ in range(2)]
    assert [[write_result.rows for write_result in run] for run in runs] == [
        [1, 2],
        [0, 0],
    ]


def test_commit_skips_keys_added_by_concurrent_load(spark, tmp_path):
    first, second = (
        start_load(spark, Branch(VersionedTable(spark, str(tmp_path))))
        for _ in range(2)
    )
    first.append(quotes(spark, bar("A")))
    second.append(quotes(spark, bar("A", close=2.0), bar("B", close=2.0)))
    assert closes(second.added_rows()) == [("B", MONDAY, 2.0)]
    assert values(first.branch.table.read("main"), "symbol") == ["A", "B"]


def test_concurrent_writers_do_not_lose_or_duplicate_bars(spark, awkward_data):
    added_df = queries.concurrent_branch_writers(spark, awkward_data)
    assert_matches_sql(
        added_df.select("symbol", "trade_date"), awkward_data, FETCHED_NEW_KEYS_SQL
    )
    assert set(values(added_df, "writer")) == {"manual", "scheduled"}
