"""Parse a bar's six measures from the raw text of CSV cells or JSON fields.

Cells are passed as an array of strings in `MEASURES` order, with null for missing values.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.numbers import DECIMAL, whole_from_text
from quotelake.functions.quoting import quote_name
from quotelake.schema import MEASURES, PRICES, PROVIDER_MEASURES

# Casting a JSON value to this type extracts the measures, or returns null if the value is not an object.
MEASURE_VARIANT_SCHEMA = (
    "struct<"
    + ", ".join(f"{quote_name(name)}: variant" for name in PROVIDER_MEASURES)
    + ">"
)

# Matches volumes that Spark would parse as doubles: those with an exponent or too many digits for a decimal.
_INEXACT_VOLUME = r'("Volume"\s*:\s*)(?=[-0-9.]++[eE]|[-0-9.]{38})(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
_RAW_NUMBER_MARKER = '"quotelake: the number '


def with_exact_volumes(json_text: Column) -> Column:
    """Encode JSON volumes as marked strings where parsing could lose precision. `json_cells` restores them."""
    return F.regexp_replace(json_text, _INEXACT_VOLUME, f'$1{_RAW_NUMBER_MARKER}$2"')


def json_cells(raw_measures: Column) -> Column:
    """Serialize each `MEASURE_VARIANT_SCHEMA` field to JSON. Strings stay quoted, so they fail numeric parsing."""
    *prices, volume = (F.to_json(raw_measures[name]) for name in PROVIDER_MEASURES)
    return F.array(
        *prices, F.regexp_replace(volume, f'^{_RAW_NUMBER_MARKER}(.*)"', "$1")
    )


def parse_measure_cells(cells: Column, blanks: Sequence[str]) -> Column:
    """Return a struct of typed measures and validation flags for `parse_error_reason`, treating `blanks` as null.

    `cells` is referenced many times, so pass a precomputed column rather than an expensive expression.
    """
    by_name = {name: cells[index] for index, name in enumerate(MEASURES)}
    # Any cell containing a comma also contains a quote or bracket, so one regex can validate all six joined cells.
    cell_pattern = "(?:" + "|".join([DECIMAL, *map(re.escape, blanks)]) + ")?"
    return F.struct(
        *(
            F.when(
                ~by_name[name].isin(*blanks), by_name[name].try_cast("double")
            ).alias(name)
            for name in PRICES
        ),
        whole_from_text(by_name["volume"]).alias("volume"),
        F.array_join(cells, ",")
        .rlike(rf"\A{cell_pattern}(?:,{cell_pattern})*\z")
        .alias("is_numeric"),
        (~by_name["volume"].isin(*blanks)).alias("has_volume"),
    )


def parse_error_reason(measures: Column) -> Column:
    """Return 'number' for a non-numeric cell, 'volume' if the volume is not a 64-bit integer, or null if valid."""
    is_invalid_volume = measures["has_volume"] & measures["volume"].isNull()
    return F.when(~measures["is_numeric"], "number").when(is_invalid_volume, "volume")
