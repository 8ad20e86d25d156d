"""Test job outputs against hand-computed results. All rows, including the invalid ones, are synthetic."""

import json
from datetime import date, datetime, time, timedelta

import pytest

from quotelake.jobs import discover_jobs
from tests.building import (
    MONDAY,
    NAN,
    NOON,
    SATURDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    bar,
    values,
    make_wide_response_body,
)
from tests.worked import sound, write_tables

JOBS = discover_jobs()
JUNE = date(2025, 6, 1)
LATER = NOON + timedelta(hours=1)


@pytest.fixture
def on_history(spark, worked_history):
    return lambda job_name, *columns: values(
        JOBS[job_name](spark, worked_history), *columns
    )


@pytest.fixture
def on_tables(spark, tmp_path):
    return lambda job_name, **tables: values(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def make_stored_rows(*bars):
    return [{"loaded_at": NOON} | row for row in bars]


def make_feed_rows(*bars):
    return [
        {
            "bar_id": bar_id,
            "received_at": NOON,
            "bar_ts": datetime.combine(row["trade_date"], time()),
        }
        | row
        for bar_id, row in enumerate(bars)
    ]


def documents(*bodies):
    texts = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return [
        {"file_path": f"db/t/metadata/{version}.json", "body": text}
        for version, text in enumerate(texts)
    ]


def test_merge_conflicts_include_close_from_base_and_both_branches(on_history):
    assert on_history("merge_conflict_keys") == [
        ("dev", "A", MONDAY, 3, 2, 1.0, 3.0, 2.0, False),
        ("dev", "C", TUESDAY, 3, 2, None, 1.0, 1.0, True),
    ]


def test_promotion_gates_distinguish_conflicts_from_failed_checks(on_history):
    expected = [
        ("dev", 2, 0, 2, "conflict"),
        ("faulty", 1, 1, 0, "failed_check"),
        ("staging", 0, 0, 0, "up_to_date"),
    ]
    assert on_history("promotion_gate_report") == expected


def test_tag_diff_emits_deletes_when_previous_tag_is_not_an_ancestor(on_history):
    assert on_history("changes_between_tags", "change", "commit_id", "symbol") == [
        *(("delete", 3, symbol) for symbol in "AC"),
        *(("insert", 2, symbol) for symbol in "AC"),
        *[("insert", 4, "D")] * 2,
    ]


def test_restatements_count_later_commits_but_not_duplicate_rows(on_history):
    actual = on_history(
        "bar_provenance",
        "symbol",
        "close",
        "commit_id",
        "first_commit_id",
        "restatements",
        "author",
    )
    assert actual == [
        ("A", 2.0, 2, 1, 1, "by 2"),
        ("B", 1.0, 1, 1, 0, "by 1"),
        ("C", 1.0, 2, 2, 0, "by 2"),
        ("D", 1.0, 4, 4, 0, "by 4"),
    ]


def test_ref_fails_quality_checks_on_duplicate_keys_or_weekend_rows(on_history):
    count_columns = ["shown_rows", "surplus_rows", "weekend_rows", "inverted_rows"]
    actual = on_history("quality_by_ref", "ref_name", *count_columns, "passed")
    assert actual[-4:] == [
        ("faulty", 3, 0, 1, 1, False),
        ("main", 6, 2, 0, 0, False),
        ("staging", 4, 1, 0, 0, False),
        ("train_v1", 2, 0, 0, 0, True),
    ]


def test_tag_turnover_reflects_restated_close(on_history):
    assert on_history("metrics_by_tag") == [
        ("eom_2025_07", JUNE, 3, 3, 1, 30, 50.0),
        ("eom_2025_08", JUNE, 3, 3, 1, 30, 40.0),
        ("eom_2025_09", JUNE, 4, 4, 1, 40, 50.0),
        ("train_v1", JUNE, 2, 2, 0, 20, 20.0),
    ]


def test_features_use_trailing_windows_and_ignore_commits_after_tag(on_tables):
    prices = [1.0, 2.0, NAN, 2.0, 2.0, 4.0, 5.0, 10.0, 5.0]
    volumes = [1, 2, 99, 4, None, 6, 8, 2, 7]
    days = [MONDAY + timedelta(2 * step) for step in range(9)]
    rows = [
        sound("A", day, price, volume=volume, commit_id=1)
        for day, price, volume in zip(days, prices, volumes)
    ]
    assert on_tables(
        "tagged_feature_table",
        versioned_prices=[*rows, sound("A", days[6], 99.0, commit_id=2)],
        catalog_commits=[{"commit_id": 1}, {"commit_id": 2, "parent_id": 1}],
        catalog_refs=[
            {"seq": 1, "ref_name": "train_v1", "kind": "tag", "commit_id": 1}
        ],
    ) == [
        ("A", days[6], 0.25, 4.0, 5.0, days[7], 1.0),
        ("A", days[7], 1.0, 4.0, 5.0, days[8], -0.5),
    ]


def test_request_errors_are_not_counted_as_unparseable_responses(on_tables):
    calls = [
        (1, "timeout", None),
        (2, None, "[]"),
        (1, None, "[{"),
        (2, "timeout", None),
        (1, None, "[]"),
    ]
    responses = [
        {
            "response_id": response_id,
            "received_at": NOON,
            "attempt": attempt,
            "error_text": error,
            "body": body,
        }
        for response_id, (attempt, error, body) in enumerate(calls)
    ]
    assert on_tables("provider_reliability", feed_responses=responses) == [
        (MONDAY, 5, 2, 1, 2, 1)
    ]


def test_backfills_missing_bar_in_request_week_from_latest_response(on_tables):
    responses = [
        (LATER, TUESDAY, 2.0),
        (NOON, TUESDAY, 3.0),
        (NOON, MONDAY, 4.0),
        (NOON, MONDAY + timedelta(7), 5.0),
    ]
    assert on_tables(
        "response_window_harvest",
        ingest_requests=[{"request_id": 1, "trade_date": str(MONDAY), "tickers": "a"}],
        feed_responses=[
            {
                "response_id": response_id,
                "request_id": 1,
                "received_at": received_at,
                "body": make_wide_response_body(day, A=close, B=close),
            }
            for response_id, (received_at, day, close) in enumerate(responses)
        ],
        stock_prices=make_stored_rows(bar("A")),
    ) == [(TUESDAY, None, None, None, 2.0, None, None, "A", 0, 2)]


def test_each_key_is_reconciled_once(on_tables):
    assert on_tables(
        "feed_store_reconciliation",
        feed_bars=make_feed_rows(
            bar("SAME", close=9.0),
            *map(bar, ["FEED", "SAME", "NEAR"]),
            bar("FAR", close=4.0),
        ),
        stock_prices=make_stored_rows(
            bar("STORED"),
            bar("SAME", low=NAN),
            bar("NEAR", close=1.5),
            bar("FAR", close=4.0),
            bar("FAR", loaded_at=LATER),
        ),
    ) == [(MONDAY, 1, 1, 1, 2, 3.0, "FAR")]


def test_delivery_lag_uses_market_time_zone(on_tables):
    first_received_at = datetime(2025, 6, 3, 2)
    time_zones = {"EAST": "Asia/Seoul", "WEST": "America/New_York", "ODD": "+02:00"}
    assert on_tables(
        "feed_delivery_lag",
        feed_bars=make_feed_rows(
            *(
                bar(symbol, received_at=first_received_at + timedelta(days))
                for symbol in [*time_zones, "X"]
                for days in (0, 3)
            )
        ),
        listings=[
            {"symbol": name, "market": name, "time_zone": zone}
            for name, zone in time_zones.items()
        ],
    ) == [
        ("(unlisted)", 1, 2, 1),
        ("EAST", 1, 11, 1),
        ("ODD", 1, 2, 1),
        ("WEST", 0, 22, 1),
    ]


def test_run_completeness_ignores_delisted_symbols(on_tables):
    runs = on_tables(
        "weekday_requests",
        listings=[
            {"symbol": "A", "market": "X"},
            {"symbol": "B", "market": "X", "delisted_on": MONDAY},
        ],
        stock_prices=make_stored_rows(bar("A"), bar("A", TUESDAY), bar("A", TUESDAY)),
    )
    expected = [
        (MONDAY, 2, 1, "partial"),
        (TUESDAY, 1, 1, "complete"),
        (WEDNESDAY, 1, 0, "due"),
    ]
    assert [run[1:] for run in runs if MONDAY <= run[1] <= WEDNESDAY] == expected


def test_inventory_uses_latest_parseable_metadata_file(on_tables):
    current_metadata = {
        "format-version": 2,
        "last-updated-ms": 86_400_000,
        "current-schema-id": 1,
        "schemas": [
            {"schema-id": 0, "fields": [{"id": 1}]},
            {"schema-id": 1, "fields": [{"id": 1}, {"id": 2}]},
        ],
        "default-spec-id": 0,
        "partition-specs": [
            {"spec-id": 0, "fields": [{"name": "symbol"}, {"name": "day"}]}
        ],
        "current-snapshot-id": -1,
        "snapshots": [{"snapshot-id": 5}, {"snapshot-id": 5}, {}],
    }
    actual = on_tables(
        "lake_table_inventory",
        metadata_files=documents({"format-version": 1}, current_metadata, '{"cut'),
    )
    updated_at = datetime(1970, 1, 2)
    assert actual == [
        (
            "db/t",
            3,
            1,
            "db/t/metadata/1.json",
            2,
            updated_at,
            "parquet",
            2,
            "symbol,day",
            1,
            None,
        )
    ]


def test_snapshot_activity_deduplicates_and_includes_expired_snapshots(on_tables):
    def make_snapshot(snapshot_id, records, size):
        summary = {
            "operation": "append",
            "added-records": records,
            "added-data-files": "2",
            "added-files-size": size,
        }
        return {"snapshot-id": snapshot_id, "timestamp-ms": 1000, "summary": summary}

    old_metadata = {
        "snapshots": [make_snapshot(1, "10", "100"), make_snapshot(2, "99", "999")]
    }
    new_metadata = {
        "snapshots": [
            make_snapshot(2, "5", "-1"),
            {"snapshot-id": 3, "timestamp-ms": 31 * 86_400_000},
        ]
    }
    assert on_tables(
        "lake_snapshot_activity", metadata_files=documents(old_metadata, new_metadata)
    ) == [
        ("db/t", date(1970, 1, 1), "append", 2, 15, 0, 4, 100, 25.0),
        ("db/t", date(1970, 2, 1), "unknown", 1, 0, 0, 0, 0, None),
    ]


def test_schema_changes_match_fields_by_id_not_name(on_tables):
    old_fields = [
        {"id": 1, "name": "vol", "type": "int", "required": True},
        {"id": 2, "name": "origin", "type": "string"},
    ]
    new_fields = [
        {"id": 1, "name": "volume", "type": "long", "required": False},
        {"id": 3, "name": "origin", "type": {}},
    ]
    metadata = {
        "schemas": [
            {"schema-id": 4, "fields": new_fields},
            {"schema-id": 0, "fields": old_fields},
        ]
    }
    assert on_tables("lake_schema_changes", metadata_files=documents(metadata)) == [
        *(
            ("db/t", 4, 1, change, "vol", "volume", "int", "long")
            for change in ("nullability", "renamed", "retyped")
        ),
        ("db/t", 4, 2, "dropped", "origin", None, "string", None),
        ("db/t", 4, 3, "added", None, "origin", None, "nested"),
    ]


def test_period_bars_skip_missing_values(on_tables):
    next_monday = MONDAY + timedelta(7)
    bars = [
        sound("A", open=NAN),
        sound("A", TUESDAY, 3.0),
        sound("A", SATURDAY, 2.0, close=None),
    ]
    bars.append(sound("A", next_monday, 4.0))
    assert on_tables("period_bars", stock_prices=make_stored_rows(*bars, bars[1])) == [
        ("A", "month", JUNE, 3.0, 4.0, 1.0, 4.0, 4.0, 40, 4),
        ("A", "week", MONDAY, 3.0, 3.0, 1.0, 3.0, 2.0, 30, 3),
        ("A", "week", next_monday, 4.0, 4.0, 4.0, 4.0, 4.0, 10, 1),
    ]


def test_moving_averages_use_row_windows_and_min_max_use_date_ranges(on_tables):
    day_offsets = [*range(20), 28]
    prices = [1.0, *[2.0] * 19, 4.0]
    bars = (
        sound("A", MONDAY + timedelta(offset), price)
        for offset, price in zip(day_offsets, prices)
    )
    actual = [
        row[2:]
        for row in on_tables(
            "rolling_price_stats", stock_prices=make_stored_rows(*bars)
        )
    ]
    assert actual[3] == (None, None, 2.0, 1.0, None)
    assert actual[4] == pytest.approx((1.8, None, 2.0, 1.0, None))
    assert actual[19] == pytest.approx((2.0, 1.95, 2.0, 1.0, None))
    assert actual[20] == pytest.approx((2.4, 2.1, 4.0, 2.0, (252 * 2 / 20) ** 0.5))


def test_adjustment_events_detect_splits_and_ignore_small_dividends(on_tables):
    closes = {
        MONDAY: (8.0, 2.0),
        TUESDAY: (0.0, 2.0),
        WEDNESDAY: (4.0, 2.0),
        THURSDAY: (4.0, 2.01),
    }
    bars = (
        bar("A", day, close, adj_close=adj_close)
        for day, (close, adj_close) in closes.items()
    )
    assert on_tables("adjustment_events", stock_prices=make_stored_rows(*bars)) == [
        ("A", WEDNESDAY, MONDAY, 0.25, 0.5, 2.0)
    ]


def test_top_movers_are_limited_to_ten_with_ties_broken_by_symbol(on_tables):
    prices = dict.fromkeys("ABCDEFGHIJ", 1.5) | {"Z": 2.0, "FLAT": 1.0, "DOWN": 0.5}
    bars = [
        *map(sound, prices),
        *(sound(symbol, TUESDAY, price) for symbol, price in prices.items()),
    ]
    gainers = enumerate("ZABCDEFGHI", 1)
    assert on_tables(
        "daily_top_movers",
        stock_prices=make_stored_rows(*bars),
        listings=[{"symbol": "DOWN", "market": "X"}],
    ) == [
        *(
            ("(unlisted)", TUESDAY, "gainer", rank, symbol, prices[symbol] - 1)
            for rank, symbol in gainers
        ),
        ("X", TUESDAY, "loser", 1, "DOWN", -0.5),
    ]
