"""Normalize provider downloads in wide, long or flat format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions.measures import has_measure
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.conform import (
    conform,
    rename_provider_columns,
    require_keys,
    tag_single_symbol,
)
from quotelake.sources.wide_feed import unpivot_tickers


def quotes_from_download(download: DataFrame, tickers: Sequence[str] = ()) -> DataFrame:
    """Convert a DataFrame with provider column names to typed quotes.

    The input can be wide (one struct per ticker), long (with a `Symbol` column) or flat, in which
    case `tickers` must contain exactly one symbol. Bars with no measures are dropped. A missing date,
    missing symbol or fractional volume fails the job.
    """
    feed = rename_provider_columns(download)
    if any(isinstance(field.dataType, StructType) for field in feed.schema):
        message = F.concat(
            F.lit("a bar of "), "symbol", F.lit(" has no valid "), "reason"
        )
        return (
            unpivot_tickers(feed)
            .filter(F.isnull(F.assert_true(F.isnull("reason"), message)))
            .select(QUOTE_COLUMNS)
        )
    if "symbol" not in feed.columns:
        feed = tag_single_symbol(feed, tickers)
    return require_keys(conform(feed).filter(has_measure()))
