"""Schemas and readers for the dataset directory, which holds the Parquet tables used by all built-in jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MEASURES = "open double, high double, low double, close double, adj_close double, volume bigint"
_QUOTES = f"trade_date date, {_MEASURES}, symbol string"

# feed_wide and legacy_prices are omitted because their schemas vary by producer.
_SCHEMAS = {
    "ingest_requests": "request_id bigint, submitted_at timestamp_ntz, run_kind string, "
    "trade_date string, tickers string",
    "feed_responses": "response_id bigint, request_id bigint, attempt int, "
    "received_at timestamp_ntz, error_text string, body string",
    "feed_bars": "bar_id bigint, received_at timestamp_ntz, channel string, symbol string, "
    f"bar_ts timestamp_ntz, {_MEASURES}",
    "feed_files": "file_id bigint, landed_at timestamp_ntz, file_format string, ticker string, "
    "body string",
    "listings": "symbol string, market string, time_zone string, sector string, listed_on date, "
    "delisted_on date",
    "stock_prices": f"{_QUOTES}, loaded_at timestamp_ntz",
    "versioned_prices": f"commit_id bigint, {_QUOTES}",
    "catalog_commits": "commit_id bigint, parent_id bigint, merge_parent_id bigint, "
    "committed_at timestamp_ntz, author string, message string",
    "catalog_refs": "seq bigint, ref_name string, kind string, commit_id bigint, "
    "moved_at timestamp_ntz",
    "metadata_files": "file_path string, written_at timestamp_ntz, body string",
    "search_questions": "question_id bigint, question string",
    "search_glossary": "entry_id bigint, phrase string, meaning string",
}


def table_schema(name: str) -> StructType:
    """Return the declared schema of a dataset table."""
    return StructType.fromDDL(_SCHEMAS[name])


def table_uri(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_uri(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_uri(data_dir, name))
