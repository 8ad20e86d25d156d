"""Parse CSV and JSON lines into typed bars.

Both parsers return `file_id`, `line_no`, `line`, the eight quote columns and `reason`, which is
null for valid lines. Spark's built-in CSV reader is not used because it maps the columns of all
files by position, and neither built-in reader reports line numbers or rejection reasons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.binding import with_columns_computed_once
from quotelake.functions.dates import day_as_written
from quotelake.functions.variants import member, parse_json_strict, get_string_field
from quotelake.schema import MEASURES, PROVIDER_MEASURES
from quotelake.sources.measure_cells import (
    MEASURE_VARIANT_SCHEMA,
    parse_error_reason,
    json_cells,
    parse_measure_cells,
    with_exact_volumes,
)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines after each file's header. Quoting is not supported and cells are not trimmed.

    Rejection reasons, in order of precedence: missing_column, cell_count, symbol, date, number, volume.
    """

    def has_column(name: str) -> Column:
        return F.array_contains("header", name)

    def get_cell(name: str) -> Column:
        return F.get("all_cells", (F.array_position("header", name) - 1).cast("int"))

    parsed_df = with_columns_computed_once(
        with_columns_computed_once(
            lines.filter("line_no > 1"), all_cells=F.split("line", ",")
        ),
        symbol=F.when(has_column("Symbol"), get_cell("Symbol")).otherwise(
            F.col("ticker")
        ),
        trade_date=day_as_written(get_cell("Date")),
        cells=F.array(*map(get_cell, PROVIDER_MEASURES)),
    )
    is_key_missing = ~has_column("Date") | (~has_column("Symbol") & _is_blank("ticker"))
    format_error = F.when(is_key_missing, "missing_column").when(
        F.size("all_cells") != F.size("header"), "cell_count"
    )
    return _validate_lines(parsed_df, format_error, blanks=["", "NaN"])


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that each contain one JSON object.

    Rejection reasons, in order of precedence: malformed, symbol, date, number, volume.
    """
    document = F.col("document")
    has_symbol = member(document, "Symbol", as_type="string").isNotNull()
    parsed_df = with_columns_computed_once(
        lines, document=parse_json_strict(with_exact_volumes(F.col("line")))
    )
    parsed_df = with_columns_computed_once(
        with_columns_computed_once(
            parsed_df, members=document.try_cast(MEASURE_VARIANT_SCHEMA)
        ),
        symbol=F.when(has_symbol, get_string_field(document, "Symbol")).otherwise(
            F.col("ticker")
        ),
        trade_date=day_as_written(member(document, "Date", as_type="string")),
        cells=json_cells(F.col("members")),
    )
    return _validate_lines(
        parsed_df, F.when(F.isnull("members"), "malformed"), blanks=["null", '"NaN"']
    )


def _validate_lines(
    df: DataFrame, format_error: Column, blanks: Sequence[str]
) -> DataFrame:
    """Parse each line's `cells` into typed measures and add the first rejection reason that applies."""
    df = with_columns_computed_once(
        df, measures=parse_measure_cells(F.col("cells"), blanks)
    )
    key_error = F.when(_is_blank("symbol"), "symbol").when(
        F.isnull("trade_date"), "date"
    )
    reason = F.coalesce(
        format_error, key_error, parse_error_reason(F.col("measures"))
    ).alias("reason")
    measure_columns = (f"measures.{name}" for name in MEASURES)
    return df.select(
        "file_id", "line_no", "line", "trade_date", *measure_columns, "symbol", reason
    )


def _is_blank(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit("")) == ""
