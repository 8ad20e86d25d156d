"""Table operations on a dataset folder. All output is written to the shared scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schema import QUOTE_COLUMNS, QUOTE_SCHEMA
from quotelake.sources.dataset import read_with_inferred_schema, read_table
from quotelake.storage import scratch_folder
from quotelake.tables.catalog import (
    BY_DAY,
    BY_MONTH,
    FORMAT_PROPERTY,
    MESSAGE_PROPERTY,
    Table,
    scratch_table_name,
    write_scratch_table,
)
from quotelake.tables.evolution import SchemaVersion, read_evolved
from quotelake.tables.inspection import describe, partition_profile, preview, run_sql
from quotelake.tables.maintenance import compact, restate_days, upsert

DEFAULT_COVERAGE_SQL = """
    SELECT symbol,
           count(*) AS stored_rows,
           count(DISTINCT trade_date) AS days,
           min(trade_date) AS first_date,
           max(trade_date) AS last_date,
           sum(volume) AS total_volume,
           datediff((SELECT max(trade_date) FROM quotes), max(trade_date)) AS days_behind
    FROM quotes
    GROUP BY symbol
"""

# Maps each schema version's struct column in the archive to the column renames that version introduced.
ARCHIVE_RENAMES = {
    "schema_v1": {},
    "schema_v2": {"ticker": "symbol"},
    "schema_v3": {"vol": "volume"},
}


def quote_table_bootstrap(
    spark: SparkSession, sf_dir: str, partition_by: tuple[str, ...] = BY_DAY
) -> DataFrame:
    """Create and load the quote table, then return its catalog metadata.

    Returns one row per column, with its type and non-null count, and one per property. Setup runs again
    after the append, as it does before every load, and must leave existing rows unchanged.
    """
    name = scratch_table_name(spark, "stock_prices")
    Table.ensure(spark, name, QUOTE_SCHEMA, partition_by).append(
        _read_quotes(spark, sf_dir)
    )
    Table.ensure(spark, name, QUOTE_SCHEMA, partition_by)
    is_app_metadata = (F.col("kind") == "column") | F.col("name").isin(
        FORMAT_PROPERTY, MESSAGE_PROPERTY
    )
    return describe(Table.open(spark, name)).filter(is_app_metadata)


def catalog_table_preview(
    spark: SparkSession, sf_dir: str, rows: int = 10
) -> DataFrame:
    """Write the quotes to a catalog table, open it by name and return up to `rows` arbitrary rows via SQL.

    This is a smoke test that the catalog, files and schema are consistent. The schema is logged.
    """
    table = write_scratch_table(_read_quotes(spark, sf_dir), "stock_prices", BY_MONTH)
    return preview(spark, table.name, "stock_prices", rows)


def sql_over_view(
    spark: SparkSession, sf_dir: str, sql: str = DEFAULT_COVERAGE_SQL
) -> DataFrame:
    """Run `sql` against the stored quotes, registered as the temp view `quotes`.

    The default query reports each symbol's row and day counts, and how far it lags the table's latest
    trade date.
    """
    return run_sql(read_table(spark, sf_dir, "stock_prices"), "quotes", sql)


def partition_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quotes partitioned by day and return one row of statistics per partition and measure.

    Row and file counts reveal sparse or fragmented partitions; null counts, NaN counts and bounds reveal bad values.
    """
    return partition_profile(
        write_scratch_table(_read_quotes(spark, sf_dir), "stock_prices", BY_DAY)
    )


def orc_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quotes to a partitioned ORC table and read them back.

    The file format is a table-level setting. The round trip must preserve every row and value, including
    NaNs and duplicates.
    """
    name = scratch_table_name(spark, "stock_prices")
    table = Table.ensure(spark, name, QUOTE_SCHEMA, file_format="orc")
    table.append(_read_quotes(spark, sf_dir))
    return table.read()


def schema_evolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the archive in its three schema versions and read it all back with the latest schema.

    No files are rewritten: renames and type widening are applied on read, and added columns are null.
    Version 1's `origin` was dropped, so its values do not reappear in version 3's column of the same name.
    """
    archive_df = read_with_inferred_schema(spark, sf_dir, "legacy_prices")
    root = scratch_folder(spark, "archive")
    versions, paths_by_version = [], {}
    for version_number, (column, renames) in enumerate(
        ARCHIVE_RENAMES.items(), start=1
    ):
        version_df = archive_df.filter(F.col(column).isNotNull()).select(
            "batch_id", f"{column}.*"
        )
        paths_by_version[version_number] = (root / column).uri
        version_df.write.parquet(paths_by_version[version_number])
        versions.append(SchemaVersion(version_df.schema, renames))
    evolved_df = read_evolved(spark, versions, paths_by_version)
    return evolved_df.select("batch_id", "schema_version", *QUOTE_COLUMNS, "origin")


def upsert_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the stored quotes and the feed into a new table with one row per bar.

    `action` is 'inserted' if the bar exists only in the feed, 'updated' if the feed changed it after it
    was loaded, and 'kept' otherwise. `maintenance.upsert_in_place` applies the same rule to a live table.
    """
    stored_df = read_table(spark, sf_dir, "stock_prices")
    feed_df = read_table(spark, sf_dir, "feed_bars")
    return upsert(
        stored_df, feed_df, scratch_table_name(spark, "merged_prices")
    ).table.read()


def overwrite_restated_days(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2025, 9, 1),
    end: date = date(2025, 9, 30),
) -> DataFrame:
    """Overwrite the trade dates from `start` to `end` with the feed's final bars and return the full table.

    Each daily partition is fully replaced, so symbols withdrawn from the feed are removed. Partitions
    with no feed data or outside the date range are untouched.
    """
    table = write_scratch_table(_read_quotes(spark, sf_dir), "stock_prices", BY_DAY)
    restate_days(table, read_table(spark, sf_dir, "feed_bars"), start, end)
    return table.read().select(QUOTE_COLUMNS)


def compact_quote_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the quotes into a few files per month, keeping the most recently loaded version of each bar.

    `stored_rows` and `loads` count the rows and loads that each bar replaces.
    """
    stored_df = read_table(spark, sf_dir, "stock_prices")
    return compact(
        stored_df, scratch_table_name(spark, "compacted_prices")
    ).table.read()


def _read_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "stock_prices").select(QUOTE_COLUMNS)
