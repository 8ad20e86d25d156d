"""Helpers that evaluate an expensive expression once, regardless of how often it is referenced.

Catalyst inlines an aliased expression into every filter and branch that uses it. That is harmless
for arithmetic, but would re-parse a JSON body or re-split a line for each reference.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once."""
    return F.transform(F.array(value), func)[0]


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so Catalyst cannot inline them into downstream operators."""
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))
