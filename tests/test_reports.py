"""Tests for data quality checks and analytics, using datasets small enough to verify by hand."""

from datetime import timedelta

import pytest

from quotelake.analytics import markets, periods, series
from quotelake.analytics.sql import MARKET_BREADTH_DASHBOARD_SQL
from quotelake.quality.feed_checks import find_duplicate_files, revision_history
from quotelake.quality.sql import BAR_REVISION_HISTORY_SQL
from quotelake.quality.stored_checks import (
    closed_weekdays,
    find_missing_ranges,
    find_stale_runs,
    validate_days,
)
from quotelake.sources.dataset import read_table, table_schema
from quotelake.sources.stored import stored_bars
from tests.building import (
    FRIDAY,
    MONDAY,
    NAN,
    SATURDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    bar,
    feed,
    make_df,
    quotes,
    values,
)
from tests.comparing import assert_matches_sql


def prices(symbol, *closes):
    return [
        bar(symbol, MONDAY + timedelta(offset), close, adj_close=close)
        for offset, close in enumerate(closes)
    ]


def test_validate_days_ignores_missing_values_in_comparisons(spark):
    report = validate_days(
        quotes(spark, bar("A", low=NAN, high=1.0), bar("A", low=3.0, high=2.0))
    ).first()
    assert (
        report.surplus_rows,
        report.incomplete_rows,
        report.inverted_rows,
        report.out_of_range_rows,
    ) == (1, 2, 1, 1)
    assert not report.passed


def test_missing_range_spans_holiday_without_counting_it(spark):
    listings = make_df(
        spark,
        table_schema("listings"),
        *({"symbol": symbol, "market": "EAST"} for symbol in "AB")
    )
    session_bars = [bar("A", day) for day in (MONDAY, TUESDAY, THURSDAY, FRIDAY)]
    stored_df = quotes(spark, *session_bars, bar("B", MONDAY), bar("B", FRIDAY))
    assert values(
        closed_weekdays(listings, feed(spark, *session_bars)), "trade_date"
    ) == [WEDNESDAY]
    assert values(
        find_missing_ranges(listings, feed(spark, *session_bars), stored_df)
    ) == [("B", "EAST", TUESDAY, THURSDAY, 2)]


def test_stale_run_spans_invalid_close_without_counting_it(spark):
    bars = quotes(
        spark, *prices("A", 2.0, 2.0, NAN, 2.0, 3.0, 2.0), *prices("B", 2.0, 2.0)
    )
    assert values(find_stale_runs(bars, min_bars=3)) == [
        ("A", MONDAY, THURSDAY, 3, 2.0)
    ]


def test_duplicate_files_require_same_ticker_and_body(spark):
    contents = [
        (None, "Date"),
        ("A", "Date"),
        (None, "Date"),
        (None, ""),
        (None, ""),
        (None, None),
    ]
    rows = (
        {"file_id": file_id, "ticker": ticker, "body": body}
        for file_id, (ticker, body) in enumerate(contents)
    )
    assert values(
        find_duplicate_files(make_df(spark, table_schema("feed_files"), *rows)),
        "file_id",
        "original_id",
    ) == [(2, 0)]


def test_revision_history_matches_sql_when_skewed_key_is_split(spark, tmp_path):
    hot_key_bars = [bar("^ZQX", close=float(i // 70 % 2), bar_id=i) for i in range(300)]
    deliveries = feed(
        spark,
        *hot_key_bars,
        *hot_key_bars[::7],
        bar("A", bar_id=900),
        bar("A", bar_id=900)
    )
    deliveries.write.parquet(str(tmp_path / "feed_bars.parquet"))
    assert_matches_sql(
        revision_history(deliveries, max_rows=25),
        str(tmp_path),
        BAR_REVISION_HISTORY_SQL,
    )


def test_market_breadth_matches_sql_without_symbol_limit(spark, medium_data):
    returns = series.with_returns(stored_bars(spark, medium_data))
    breadth = markets.compute_market_breadth(
        returns, read_table(spark, medium_data, "listings")
    )
    assert_matches_sql(breadth, medium_data, MARKET_BREADTH_DASHBOARD_SQL)


def test_max_drawdown_spans_last_peak_to_first_trough(spark):
    bars = quotes(
        spark, *prices("A", 8.0, 8.0, 4.0, 4.0, 8.0), *prices("RISING", 1.0, NAN, 2.0)
    )
    expected = [
        ("A", 0.5, TUESDAY, WEDNESDAY, FRIDAY),
        ("RISING", 0.0, None, None, None),
    ]
    assert values(series.compute_max_drawdowns(bars)) == expected


def test_forward_fill_uses_weekend_close_without_emitting_weekend_rows(spark):
    filled_df = series.forward_fill(
        quotes(spark, bar("A", SATURDAY, 2.0), bar("A", TUESDAY + timedelta(7), 3.0))
    )
    assert values(filled_df, "close", "age_days") == [(2.0, 2), (3.0, 0)]


def test_beta_is_two_when_returns_are_double_the_index(spark):
    bars = quotes(
        spark,
        *prices("INDEX", 100.0, 110.0, 99.0),
        *prices("A", 10.0, 12.0, 9.6),
        *prices("B", *[1.0] * 3)
    )
    betas = markets.compute_betas(series.with_returns(bars), "INDEX", min_pairs=2)
    assert values(betas, "beta", "correlation") == [
        (0.0, None),
        pytest.approx((2.0, 1.0)),
    ]


def test_month_end_pivot_has_one_column_per_month_across_year_boundary(spark):
    pivoted_df = periods.pivot_month_end_closes(
        quotes(spark, bar("A")), MONDAY.replace(2024, 12), MONDAY.replace(month=1)
    )
    assert [row.asDict() for row in pivoted_df.collect()] == [
        {"symbol": "A", "m2024_12": None, "m2025_01": None}
    ]
