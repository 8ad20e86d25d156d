"""Expressions over the six measure columns of a bar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numbers import is_finite_positive, nan_to_null
from quotelake.schema import MEASURES, PRICES


def nullify_nan_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN with null in the price columns present in `bars`."""
    columns = bars.columns
    return bars.withColumns(
        {name: nan_to_null(F.col(name)) for name in PRICES if name in columns}
    )


def measures() -> Column:
    """Pack the six measures into a struct. Struct equality compares fields null-safely."""
    return F.struct(*MEASURES)


def has_measure(bar: Column | None = None) -> Column:
    """Check whether any measure is non-null in the row, or in the `bar` struct if given."""
    return F.coalesce(
        *(name if bar is None else bar[name] for name in MEASURES)
    ).isNotNull()


def is_low_above_high() -> Column:
    """Check whether low exceeds high. Return false if either is null or NaN."""
    return F.coalesce(
        nan_to_null(F.col("low")) > nan_to_null(F.col("high")), F.lit(False)
    )


def rule_violation_conditions() -> dict[str, Column]:
    """Map each validation rule name to its violation condition. Assumes the bars contain no NaN."""
    low, high = F.col("low"), F.col("high")
    return {
        "incomplete_rows": F.greatest(*(F.isnull(name) for name in MEASURES)),
        "non_positive_rows": F.least(*PRICES) <= 0,
        "inverted_rows": is_low_above_high(),
        "out_of_range_rows": (F.least("open", "close") < low)
        | (F.greatest("open", "close") > high),
        "negative_volume_rows": F.col("volume") < 0,
    }


def turnover() -> Column:
    """Return the traded value: close times volume if both are finite and positive, otherwise 0."""
    close, volume = F.col("close"), F.col("volume")
    return F.when(is_finite_positive(close) & (volume > 0), close * volume).otherwise(
        0.0
    )
