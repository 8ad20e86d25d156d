"""Table inspection: ad hoc SQL, table metadata and partition statistics."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.numbers import nan_to_null
from quotelake.functions.quoting import quote_name
from quotelake.operators.frames import create_local_dataframe
from quotelake.schema import MEASURES
from quotelake.tables.catalog import Table

log = logging.getLogger(__name__)


def run_sql(
    table: Table | DataFrame,
    view_name: str,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register a table as the temp view `view_name` and run `sql`, binding its `:name` parameters."""
    df = table.read() if isinstance(table, Table) else table
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(sql, args=dict(parameters or {}))


def preview(
    spark: SparkSession, table_name: str, view_name: str, limit: int = 10
) -> DataFrame:
    """Open a table by name, log its schema and return up to `limit` arbitrary rows without a full scan."""
    table = Table.open(spark, table_name)
    log.info(
        "%s: %s, partitioned by %s",
        table_name,
        table.schema.toDDL(),
        list(table.partition_by),
    )
    sql = "SELECT * FROM IDENTIFIER(:view) LIMIT :rows"
    return run_sql(table, view_name, sql, {"view": view_name, "rows": limit})


def describe(table: Table) -> DataFrame:
    """Return one row per column, with its type and non-null count, and one row per table property."""
    column_stats = (
        F.struct(
            F.lit("column").alias("kind"),
            F.lit(field.name).alias("name"),
            F.lit(field.dataType.simpleString()).alias("value"),
            F.count(quote_name(field.name)).alias("filled_rows"),
        )
        for field in table.schema
    )
    properties_df = create_local_dataframe(
        table.spark,
        (("property", name, value, None) for name, value in table.properties().items()),
        "kind string, name string, value string, filled_rows bigint",
    )
    profile_df = table.read().agg(F.array(*column_stats).alias("columns"))
    return profile_df.select(F.inline("columns")).union(properties_df)


def partition_profile(table: Table) -> DataFrame:
    """Compute row, file, null and NaN counts and min/max bounds per partition and measure in one scan.

    All measures are aggregated together, first per file and then per partition, before being unpivoted.
    """

    def build_file_stats(name: str) -> list[Column]:
        value = F.col(name).cast("double")
        return [
            F.count_if(value.isNull()).alias(f"{name}_nulls"),
            F.count_if(F.isnan(value)).alias(f"{name}_nans"),
            F.min(nan_to_null(value)).alias(f"{name}_min"),
            F.max(nan_to_null(value)).alias(f"{name}_max"),
        ]

    def build_partition_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.sum("rows").alias("row_count"),
            F.sum(f"{name}_nulls").alias("null_count"),
            F.sum(f"{name}_nans").alias("nan_count"),
            F.min(f"{name}_min").alias("lower_bound"),
            F.max(f"{name}_max").alias("upper_bound"),
            F.min("min_symbol").alias("min_symbol"),
            F.max("max_symbol").alias("max_symbol"),
            F.count("*").alias("file_count"),
        )

    file_stats_df = (
        table.spark.table(table.name)
        .groupBy(*table.partition_by, "_metadata.file_name")
        .agg(
            F.count("*").alias("rows"),
            F.min("symbol").alias("min_symbol"),
            F.max("symbol").alias("max_symbol"),
            *(expr for name in MEASURES for expr in build_file_stats(name)),
        )
    )
    measure_stats = F.array(*map(build_partition_stats, MEASURES)).alias("measures")
    partition_stats_df = file_stats_df.groupBy(*table.partition_by).agg(measure_stats)
    return partition_stats_df.select(*table.partition_by, F.inline("measures"))
