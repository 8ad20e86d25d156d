"""Quoting helpers for the few places where Spark accepts only SQL strings, such as table DDL."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quote_name(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Quote a SQL string literal. Dollar signs are also escaped to prevent `${setting}` substitution."""
    return "'" + text.translate(_ESCAPES) + "'"


def is_in_list(name: str, values: Iterable[int | date | str]) -> Column:
    """Build an IN predicate for a long list in one JVM call, whereas `isin` makes one per value."""
    literals = ", ".join(map(_to_sql_literal, sorted(values)))
    return F.expr(f"{quote_name(name)} IN ({literals})") if literals else F.lit(False)


def _to_sql_literal(value: int | date | str) -> str:
    if isinstance(value, str):
        return quote_string_literal(value)
    return f"DATE'{value}'" if isinstance(value, date) else f"{value:d}L"
