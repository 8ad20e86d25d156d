"""Parsing for user-entered ticker lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one comma-separated token, excluding leading and trailing whitespace.
_TICKER_PATTERN = r"[^,\p{IsWhite_Space}](?:[^,]*[^,\p{IsWhite_Space}])?"


def split_tickers(text: Column) -> Column:
    """Split a comma-separated list into trimmed, uppercase, deduplicated tickers, preserving order.

    Whitespace and punctuation within a ticker are preserved. Null input returns an empty array.
    """
    upper = F.upper(F.coalesce(text, F.lit("")))
    return F.array_distinct(F.regexp_extract_all(upper, F.lit(_TICKER_PATTERN), 0))
