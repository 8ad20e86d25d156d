"""Unpivot the wide feed, which has one row per day and one struct of measures per ticker."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from quotelake.errors import SchemaMismatch
from quotelake.functions.dates import to_trade_date
from quotelake.functions.measures import has_measure
from quotelake.functions.numbers import nan_to_null, whole_from_double
from quotelake.functions.quoting import quote_name
from quotelake.schema import MEASURES, PROVIDER_MEASURES
from quotelake.sources.conform import require_columns


def unpivot_tickers(feed_df: DataFrame, time_column: str = "bar_ts") -> DataFrame:
    """Return one row per input row and ticker with at least one measure, without a shuffle.

    Every struct column is treated as a ticker; other columns pass through. `reason` is null for
    valid bars, 'date' if the trade date is missing and 'volume' if the volume is not an integer.
    """
    require_columns(feed_df, time_column)
    id_columns = []
    tickers_by_type = defaultdict(list)
    for field in feed_df.schema:
        if isinstance(field.dataType, StructType):
            tickers_by_type[field.dataType].append(
                F.col(quote_name(field.name)).alias(field.name.upper())
            )
        else:
            id_columns.append(quote_name(field.name))
    if not tickers_by_type:
        raise SchemaMismatch(
            f"no column holds a ticker's measures; found {feed_df.columns}"
        )

    # Only structs of the same type can be unpivoted together. Most feeds have a single type.
    unpivoted_dfs = (
        _flatten_bar_struct(
            feed_df.unpivot(id_columns, ticker_columns, "symbol", "bar"),
            bar_type,
            time_column,
        )
        for bar_type, ticker_columns in tickers_by_type.items()
    )
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def _flatten_bar_struct(
    df: DataFrame, bar_type: StructType, time_column: str
) -> DataFrame:
    """Flatten the `bar` struct into measure columns, accepting provider or canonical field names."""
    fields = {
        PROVIDER_MEASURES.get(field.name, field.name): field for field in bar_type
    }
    has_integer_volume = "volume" in fields and isinstance(
        fields["volume"].dataType, IntegralType
    )

    def extract_measure(name: str) -> Column:
        value = (
            F.col(f"bar.{quote_name(fields[name].name)}")
            if name in fields
            else F.lit(None)
        )
        # Do not cast an integer volume to double, which has only 53 bits of precision.
        return (
            value
            if name == "volume" and has_integer_volume
            else nan_to_null(value.cast("double"))
        )

    trade_date = to_trade_date(F.col(quote_name(time_column)))
    raw_volume = F.col("volume")
    volume = (
        raw_volume.cast("bigint")
        if has_integer_volume
        else whole_from_double(raw_volume)
    )
    reason = F.when(trade_date.isNull(), "date").when(
        raw_volume.isNotNull() & volume.isNull(), "volume"
    )
    return (
        df.withColumns({name: extract_measure(name) for name in MEASURES})
        .filter(has_measure())
        .withColumns({"trade_date": trade_date, "volume": volume, "reason": reason})
        .drop("bar", time_column)
    )
