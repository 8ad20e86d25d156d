"""Strict numeric validation. Spark's built-in casts trim, truncate and accept strings such as 'inf'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, with an optional sign and exponent and no surrounding whitespace.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.0*)?\z"
_INFINITY = float("inf")


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check whether `value` is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < _INFINITY


def is_finite_positive(value: Column) -> Column:
    return (value > 0) & (value < _INFINITY)


def is_decimal_text(text: Column) -> Column:
    return text.rlike(rf"\A{DECIMAL}\z")


def whole_from_double(value: Column) -> Column:
    """Cast `value` to bigint, or return null if it has a fractional part or overflows."""
    in_range = (value >= -(2.0**63)) & (value < 2.0**63)
    return F.when(in_range & (value == F.rint(value)), value.try_cast("bigint"))


def whole_from_text(text: Column) -> Column:
    """Parse a decimal string as bigint, or return null if it has a fractional part or overflows.

    A number is an integer if rounding leaves its significant digits unchanged. This accepts
    '1200.0' and '1.2e3' while detecting arbitrarily small fractional parts.
    """
    digits = _significant_digits(text)
    rounded = text.try_cast("decimal(19, 0)")
    # Check the magnitude first to avoid expanding a value such as '1e-999999999' in full.
    is_integer = (F.abs(text.try_cast("double")) >= 1) & (
        digits == _significant_digits(rounded.cast("string"))
    )
    return (
        F.when(
            text.rlike(_WHOLE_NUMBER_PATTERN),
            F.substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~is_decimal_text(text), None)
        .when(digits == "", 0)
        .when(is_integer, rounded.try_cast("bigint"))
    )


def _significant_digits(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0"))
