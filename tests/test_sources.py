"""Tests for quote sources. All malformed response bodies and lines here are synthetic."""

import json
from datetime import timedelta

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotelake.errors import ProviderFailure, SchemaMismatch
from quotelake.plans.requests import filter_valid_requests
from quotelake.schema import QUOTE_COLUMNS, QUOTE_SCHEMA
from quotelake.sources import providers
from quotelake.sources.downloads import quotes_from_download
from quotelake.sources.responses import audit_shapes
from quotelake.sources.text_bars import parse_csv_lines, parse_json_lines
from quotelake.sources.text_lines import read_file_lines, split_files_into_lines
from tests.building import (
    MONDAY,
    NAN,
    NOON,
    TUESDAY,
    bar,
    closes,
    feed,
    make_df,
    requests,
    responses,
    values,
    make_wide_response_body,
)

FLAT = (
    "Date timestamp_ntz, Close double, `Adj Close` double, Volume double, Remark string"
)


def test_flat_download_is_normalized_to_quote_schema(spark):
    download_df = make_df(
        spark,
        FLAT,
        {"Date": NOON, "Close": 2.0, "Adj Close": NAN, "Volume": 1.2e10},
        {"Date": NOON + timedelta(1), "Close": NAN, "Volume": NAN},
    )
    quotes = quotes_from_download(download_df, ["0041937"])
    assert quotes.schema.simpleString() == QUOTE_SCHEMA.simpleString()
    assert values(quotes) == [
        (MONDAY, None, None, None, 2.0, None, 12_000_000_000, "0041937")
    ]


def test_wide_download_unpivots_to_one_row_per_ticker_with_data(spark):
    schema = "Date date, `ghpzk.b` struct<Close: double>, `K'X` struct<Close: double>, `^ZQX` struct<Volume: bigint>"
    row = {
        "Date": MONDAY,
        "ghpzk.b": {"Close": 1.0},
        "K'X": {"Close": NAN},
        "^ZQX": {"Volume": 2**53 + 1},
    }
    quotes = quotes_from_download(make_df(spark, schema, row))
    assert values(quotes, "symbol", "close", "volume") == [
        ("GHPZK.B", 1.0, None),
        ("^ZQX", None, 2**53 + 1),
    ]


@pytest.mark.parametrize(
    ("schema", "tickers"),
    [
        (FLAT, ["A", "B"]),
        (FLAT, []),
        ("Close double", ["A"]),
        ("a struct<Close: double>", []),
    ],
)
def test_download_without_date_or_symbol_fails_before_execution(spark, schema, tickers):
    with pytest.raises(SchemaMismatch):
        quotes_from_download(make_df(spark, schema), tickers)


@pytest.mark.parametrize(
    ("row", "message"),
    [
        ({"Date": NOON, "Volume": 1.7}, "not a whole number"),
        ({"Close": 1.0}, "no trade_date"),
    ],
)
def test_invalid_bar_fails_job(spark, row, message):
    with pytest.raises(PySparkException, match=message):
        quotes_from_download(make_df(spark, FLAT, row), ["A"]).collect()


def test_audit_shapes_assigns_first_matching_verdict(spark):
    verdict_by_body = {
        None: "no_body",
        "[{": "malformed",
        "[1]": "malformed",
        "[] []": "malformed",
        "[]": "empty",
        '[{"Close": "x"}]': "no_date",
        '[{"Date": "2025-06-02", "Close": "1.5"}]': "bad_measure",
        '[{"Date": "2025-06-02", "A": {"Volume": 1.5}}]': "bad_measure",
        '[{"Date": "2025-06-02", "A": {}, "Close": "no bar\'s measure"}]': "wide",
        '[{"Date": "2025-06-02", "Volume": 1200.0, "Extra": [1]}]': "flat",
    }
    audit_df = audit_shapes(responses(spark, *((1, body) for body in verdict_by_body)))
    assert values(audit_df, "response_id", "verdict") == list(
        enumerate(verdict_by_body.values(), 1)
    )


def test_remote_call_is_retried_once_and_not_recomputed(spark, tmp_path):
    call_log = tmp_path / "calls"
    body = make_wide_response_body(MONDAY, A=1.0)

    def flaky_client(tickers, start, end):
        with call_log.open("a") as log_file:
            log_file.write(f"{tickers} {start} {end}\n")
        if len(call_log.read_text().splitlines()) == 1:
            raise TimeoutError("too slow")
        return body

    responses_df = providers.remote_provider(flaky_client)(
        filter_valid_requests(requests(spark, (MONDAY, " a")))
    )
    for _ in range(2):
        assert values(responses_df, "attempt", "error_text") == [
            (1, "TimeoutError('too slow')"),
            (2, None),
        ]
    assert call_log.read_text().splitlines() == ["['A'] 2025-06-02 2025-06-09"] * 2


def test_remote_provider_accepts_pandas_dataframe(spark):
    def client(tickers, start, end):
        dates = pd.date_range(start, periods=2, tz="Asia/Seoul")
        return pd.DataFrame(
            {
                ("A", "Close"): [1.0, 2.0],
                ("A", "Volume"): [5, 6],
                ("B", "Close"): [None, 3.0],
            },
            dates,
        )

    source = providers.bars_from_provider(providers.remote_provider(client))
    fetched_df = providers.fetch_windows(requests(spark, (MONDAY, "a,b")), source)
    assert closes(fetched_df) == [
        ("A", MONDAY, 1.0),
        ("A", TUESDAY, 2.0),
        ("B", TUESDAY, 3.0),
    ]


def test_long_ticker_list_is_batched_across_tasks_and_fails_atomically(spark):
    def client(tickers, start, end):
        assert len(tickers) <= 3 and "BROKEN" not in tickers
        measures = {"Close": TaskContext.get().partitionId()}
        return json.dumps(
            [
                {"Date": str(start)}
                | (dict.fromkeys(tickers, measures) if tickers[1:] else measures)
            ]
        )

    source = providers.bars_from_provider(
        providers.remote_provider(client, tickers_per_call=3)
    )
    bars, failed_requests = source(
        filter_valid_requests(
            requests(spark, (MONDAY, "A,B,C,D,E,F,G"), (MONDAY, "A,B,C,BROKEN"))
        )
    )
    assert (values(bars, "symbol"), values(failed_requests)) == (
        list("ABCDEFG"),
        [(2,)],
    )
    assert len(set(values(bars, "close"))) > 1


def test_fetch_distinguishes_provider_failure_from_empty_response(spark):
    def fetch(body):
        source = providers.bars_from_provider(
            providers.recorded_provider(responses(spark, (1, body)))
        )
        return providers.fetch_windows(requests(spark, (MONDAY, "A")), source)

    assert fetch("[]").isEmpty()
    with pytest.raises(ProviderFailure):
        fetch(None)


def test_fetch_window_covers_seven_days_as_of_submission_time(spark):
    sunday = MONDAY + timedelta(6)
    submitted_at = NOON + timedelta(minutes=1)
    deliveries = feed(
        spark,
        bar("A", MONDAY, 1.0),
        bar("A", MONDAY, 2.0, received_at=submitted_at),
        bar("A", MONDAY, 3.0, received_at=submitted_at + timedelta(microseconds=1)),
        bar("A", sunday, 4.0),
        bar("A", sunday + timedelta(1), 5.0),
    )
    fetched_df = providers.fetch_windows(
        requests(spark, (MONDAY, "A")), providers.bars_from_feed(deliveries)
    )
    assert closes(fetched_df) == [("A", MONDAY, 2.0), ("A", sunday, 4.0)]


def lines(spark, text_lines, ticker=None):
    file_row = {"file_id": 1, "ticker": ticker, "body": "\r\n".join(text_lines)}
    return split_files_into_lines(
        make_df(spark, "file_id bigint, ticker string, body string", file_row)
    )


def test_csv_parser_maps_columns_by_name_and_reports_first_error(spark):
    reason_by_line = {
        "1200.0,A,2025-06-02T23:00-04:00,NaN": None,
        "1,A,2025-06-02": "cell_count",
        "x,,never,x": "symbol",
        "x,A,2025-02-30,x": "date",
        "1.5,A,2025-06-02, 1": "number",
        "1.5,A,2025-06-02,1": "volume",
    }
    parsed_df = parse_csv_lines(
        lines(spark, ["Volume,Symbol,Date,Close", "", *reason_by_line])
    )
    assert values(parsed_df, "line_no", "line", "reason") == [
        (line_no, *pair) for line_no, pair in enumerate(reason_by_line.items(), 3)
    ]
    assert values(parsed_df.where("reason IS NULL"), *QUOTE_COLUMNS) == [
        (MONDAY, *[None] * 5, 1200, "A")
    ]


def test_json_parser_falls_back_to_file_ticker(spark):
    records = [
        {"Symbol": None, "Close": "NaN"},
        {"Symbol": "B"},
        {"Symbol": 7},
        {"Close": "1"},
    ]
    json_lines = [json.dumps({"Date": str(MONDAY)} | record) for record in records]
    parsed_df = parse_json_lines(lines(spark, [*json_lines, "[]"], ticker="A"))
    assert values(parsed_df.where("reason IS NULL"), "symbol") == ["A", "B"]
    assert values(parsed_df, "line_no", "reason")[2:] == [
        (3, "symbol"),
        (4, "number"),
        (5, "malformed"),
    ]


def test_json_volumes_are_parsed_exactly_or_rejected_in_any_notation(spark):
    volume_by_literal = {
        "9007199254740993e0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-12E+2": -1200,
        f"7.{'0' * 45}": 7,
        f"7.{'0' * 45}1": None,
        "1.00000000000000000001e0": None,
        "1e-400": None,
        "9.223372036854775808e18": None,
    }
    json_lines = [
        f'{{"Date": "{MONDAY}", "Volume" : {literal} }}'
        for literal in volume_by_literal
    ]
    parsed_rows = values(
        parse_json_lines(lines(spark, json_lines, ticker="A")),
        "line_no",
        "volume",
        "reason",
    )
    assert [row[1:] for row in parsed_rows] == [
        (volume, None if volume else "volume") for volume in volume_by_literal.values()
    ]
    audit_rows = values(
        audit_shapes(responses(spark, *((1, f"[{line}]") for line in json_lines))),
        "response_id",
        "verdict",
    )
    assert [row[1] for row in audit_rows] == [
        "flat" if volume else "bad_measure" for volume in volume_by_literal.values()
    ]


def test_large_stored_file_is_chunked_across_partitions_preserving_line_numbers(spark):
    text_lines = [f"line,{line_no}" if line_no % 9 else "" for line_no in range(1, 101)]
    files_df = make_df(
        spark,
        "file_id int, ticker string, body string",
        {"body": "\r\n".join(text_lines)},
        {},
    )
    lines_df = split_files_into_lines(files_df, chunk_lines=7)
    expected = [
        (line_no, line, ["line", "1"])
        for line_no, line in enumerate(text_lines, 1)
        if line
    ]
    assert values(lines_df, "line_no", "line", "header") == expected
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1


def test_large_file_preserves_line_numbers_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "ticker=^ZQX").mkdir()
    csv_lines = [
        "Date,Close",
        *(f"{MONDAY},{line_no}" if line_no % 50 else "" for line_no in range(2, 400)),
    ]
    (tmp_path / "ticker=^ZQX" / "quotes.csv").write_bytes(
        "\r\n".join(csv_lines).encode()
    )

    parsed_df = parse_csv_lines(read_file_lines(session, str(tmp_path)))
    expected = [(line_no, line_no, "^ZQX") for line_no in range(2, 400) if line_no % 50]
    assert values(parsed_df, "line_no", "close", "symbol") == expected
