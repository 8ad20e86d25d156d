from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions import dates, numbers, variants
from quotelake.functions.quoting import is_in_list
from quotelake.functions.tickers import split_tickers
from quotelake.operators.frames import create_local_dataframe
from tests.building import INF, NAN


@pytest.fixture(scope="module")
def check(spark):
    """Provide a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        df = create_local_dataframe(
            spark, ([value] for value in cases), f"given {data_type}"
        )
        results = [
            result for (result,) in df.select(column_fn(F.col("given"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_request_date_allows_unpadded_but_rejects_invalid_dates_and_extra_characters(
    check,
):
    invalid_inputs = [
        "2025-02-30",
        "0000-01-01",
        " 2025-01-02",
        "2025-01-02\n",
        "2025-01-02x",
        "25-1-2",
        "2025",
        "",
        None,
    ]
    valid_cases = {
        "2025-1-2": date(2025, 1, 2),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    check(dates.parse_request_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_date_parsing_ignores_time_and_offset(check):
    day = date(2025, 1, 2)
    check(
        dates.day_as_written,
        {
            "2025-01-02T00:00:00+09:00": day,
            "2025-01-02 23:00-05:00": day,
            "2025-1-2": None,
        },
    )


def test_trade_date_uses_market_timezone(check):
    cases = {
        datetime(2025, 1, 1, 15): date(2025, 1, 2),
        datetime(2025, 1, 1, 14, 59): date(2025, 1, 1),
    }
    check(
        lambda timestamp: dates.to_trade_date(timestamp, F.lit("Asia/Seoul")),
        cases,
        "timestamp_ntz",
    )


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(check):
    check(
        dates.hour_start,
        {datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2)},
        "timestamp_ntz",
    )


def test_epoch_millis_are_utc_and_never_overflow(check):
    check(
        dates.from_epoch_millis,
        {-1: datetime(1969, 12, 31, 23, 59, 59, 999_000), 2**63 - 1: None},
        "bigint",
    )


def test_timezone_aware_timestamp_is_converted_to_utc(check):
    seoul_timestamp = datetime(2025, 1, 2, 9, tzinfo=timezone(timedelta(hours=9)))
    check(
        lambda _: dates.timestamp_literal(seoul_timestamp), {"": datetime(2025, 1, 2)}
    )


def test_tickers_are_trimmed_uppercased_and_deduplicated(check):
    cases = {
        " qzav,\tqzbu,,QZAV,": ["QZAV", "QZBU"],
        " a b　,k'x\n,^zqx,0041937": ["A B", "K'X", "^ZQX", "0041937"],
        " , ": [],
        None: [],
    }
    check(split_tickers, cases)


def test_integer_parsing_preserves_64_bit_precision(check):
    cases = {
        "1200.0": 1200,
        "1.2e3": 1200,
        f"{2**63 - 1}": 2**63 - 1,
        f"-{2**63}.00": -(2**63),
        "0e999": 0,
    }
    invalid_inputs = [
        f"{2**63}",
        "1.5",
        "1.0000000000000000000001",
        "1e19",
        " 1",
        "1d",
        "inf",
        "",
    ]
    check(numbers.whole_from_text, cases | dict.fromkeys(invalid_inputs))
    check(
        numbers.whole_from_double,
        {3.0: 3, 0.5: None, 2.0**63: None, INF: None, NAN: None},
        "double",
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,20}(\.[05]{0,3})?(e-?[12]?[0-9])?", fullmatch=True
        ),
        min_size=40,
    )
)
def test_integer_parsing_matches_exact_arithmetic(check, texts):
    def parse_exact_integer(text):
        numerator, denominator = Decimal(text).as_integer_ratio()
        return numerator if denominator == 1 and -(2**63) <= numerator < 2**63 else None

    check(numbers.whole_from_text, {text: parse_exact_integer(text) for text in texts})


def test_strict_json_parsing_requires_exactly_one_value(check):
    cases = {'{"a": 1}': "object", " [] ": "array", "null": "null", "1.5": "number"}
    invalid_inputs = ["{} {}", "{}x", "1,2", '{"a": 1', "{'a': 1}", "", None]
    check(
        lambda text: variants.json_type(variants.parse_json_strict(text)),
        cases | dict.fromkeys(invalid_inputs),
    )


def test_json_field_is_null_on_type_mismatch(check):
    cases = {
        f'{{"a": {2**63 - 1}}}': 2**63 - 1,
        '{"a": "7"}': None,
        '{"a": 7.5}': None,
        '{"a": true}': None,
    }
    check(
        lambda text: variants.get_integer_field(variants.parse_json_strict(text), "a"),
        cases,
    )


def test_integer_parsing_is_exact_for_extreme_exponents_and_tiny_fractions(check):
    cases = {
        "1e-999999999": None,
        "1e999999999": None,
        "0e999999999": 0,
        f"1.{'0' * 60}1": None,
        "0.95": None,
    }
    check(
        numbers.whole_from_text,
        cases | {"9.223372036854775807e18": 2**63 - 1, "9.223372036854775808e18": None},
    )


def test_is_in_list_prevents_sql_injection(check):
    unsafe_values = ["K'X", "a\\", "') OR ('1' = '1", "${spark.app.name}"]
    check(
        lambda _: is_in_list("given", unsafe_values),
        dict.fromkeys(unsafe_values, True) | {"K": False, "quotelake": False},
    )
