"""Quote schemas and column name constants."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICES = ["open", "high", "low", "close", "adj_close"]
MEASURES = [*PRICES, "volume"]
KEY = ["symbol", "trade_date"]
QUOTE_COLUMNS = ["trade_date", *MEASURES, "symbol"]

# Maps provider measure names to quote column names.
PROVIDER_MEASURES = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}

QUOTE_SCHEMA = StructType(
    [
        StructField("trade_date", DateType(), nullable=False),
        *(StructField(price, DoubleType()) for price in PRICES),
        StructField("volume", LongType()),
        StructField("symbol", StringType(), nullable=False),
    ]
)


def extend_quote_schema(**extra_columns: DataType) -> StructType:
    """Return the quote schema with extra columns appended."""
    return StructType(
        [
            *QUOTE_SCHEMA,
            *(
                StructField(name, data_type)
                for name, data_type in extra_columns.items()
            ),
        ]
    )


STORED_SCHEMA = extend_quote_schema(loaded_at=TimestampNTZType())
