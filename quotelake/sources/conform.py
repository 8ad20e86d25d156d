"""From a provider's frame to the quote schema: check, rename, label and type its columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from quotelake.errors import SchemaMismatch
from quotelake.functions.dates import to_trade_date
from quotelake.functions.numbers import nan_to_null, whole_from_text
from quotelake.schema import KEY, PRICES, PROVIDER_MEASURES


def require_columns(feed: DataFrame, *names: str) -> None:
    """Refuse a feed that lacks any of the columns, before a job has run."""
    missing = [name for name in names if name not in feed.columns]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}; found {feed.columns}")


def rename_provider_columns(feed: DataFrame) -> DataFrame:
    """Give the provider's columns, such as `Adj Close` and `Date`, the names used here."""
    return feed.withColumnsRenamed(
        {**PROVIDER_MEASURES, "Date": "bar_ts", "Symbol": "symbol"}
    )


def tag_single_symbol(feed: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Label a flat feed, which names no symbol, with the one ticker it was fetched for."""
    if len(tickers) != 1:
        raise SchemaMismatch(
            f"a feed without symbols cannot answer {len(tickers)} tickers"
        )
    return feed.withColumn("symbol", F.lit(tickers[0]))


def conform(
    feed: DataFrame, time_column: str = "bar_ts", keep: Sequence[str] = ()
) -> DataFrame:
    """The columns to `keep` and the eight quote columns, bound by name and typed.

    An absent measure and NaN become null. A volume with a fraction stops the job, where a cast
    would cut it off silently.
    """
    require_columns(feed, time_column, "symbol", *keep)
    types = {field.name: field.dataType for field in feed.schema}

    def price(name: str) -> Column:
        return nan_to_null(
            (F.col(name) if name in types else F.lit(None)).cast("double")
        )

    return feed.select(
        *keep,
        to_trade_date(F.col(time_column)).alias("trade_date"),
        *(price(name).alias(name) for name in PRICES),
        _parse_volume(types.get("volume")).cast("bigint").alias("volume"),
        F.col("symbol").cast("string"),
    )


def require_keys(quotes: DataFrame) -> DataFrame:
    """Make the job fail on a row without symbol or day. File tables cannot enforce this."""
    return quotes.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"a quote has no {name}"))
            for name in KEY
        }
    )


def _parse_volume(given: DataType | None) -> Column:
    if given is None:
        return F.lit(None)
    if isinstance(given, IntegralType):
        return F.col("volume")
    text = F.col("volume").cast("string")
    refusal = F.raise_error(F.concat(F.lit("a volume is not a whole number: "), text))
    return F.when(text != "NaN", F.coalesce(whole_from_text(text), refusal))
