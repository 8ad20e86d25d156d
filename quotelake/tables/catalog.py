"""Table operations for any session catalog: in-memory, metastore or plugin."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.errors import SchemaMismatch, TableNotFound
from quotelake.functions.dates import month_start
from quotelake.functions.quoting import is_in_list, quote_name, quote_string_literal
from quotelake.operators.joins import join_lookup
from quotelake.operators.pruning import DateFilter
from quotelake.schema import STORED_SCHEMA
from quotelake.sources.conform import require_columns
from quotelake.storage import Folder, scratch_folder

log = logging.getLogger(__name__)

# Hidden partition column, derived from the trade date on append and dropped on read.
MONTH_COLUMN = "trade_month"

BY_MONTH = (MONTH_COLUMN,)
BY_DAY = ("trade_date",)
BY_SYMBOL_AND_DAY = ("symbol", "trade_date")

FORMAT_PROPERTY = "write.format.default"
MESSAGE_PROPERTY = "commit.message"
CREATION_MESSAGE = "Initial table creation"


@dataclass(frozen=True)
class Table:
    """A handle to a catalog table. Concurrent writers are not supported."""

    spark: SparkSession
    name: str
    partition_by: tuple[str, ...]

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> Table:
        """Look up a table by name: `table`, `database.table` or `catalog.database.table`."""
        if not spark.catalog.tableExists(name):
            raise TableNotFound(f"the catalog has no table {name}")
        # DESCRIBE lists any partition columns under a second header row.
        col_names = [
            row.col_name for row in spark.sql(f"DESCRIBE {_identifier(name)}").collect()
        ]
        partition_by = (
            col_names[col_names.index("# col_name") + 1 :]
            if "# col_name" in col_names
            else []
        )
        return cls(spark, name, tuple(partition_by))

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType = STORED_SCHEMA,
        partition_by: Sequence[str] = BY_MONTH,
        *,
        file_format: str = "parquet",
        location: str | None = None,
    ) -> Table:
        """Open the table, creating it if it does not exist. An existing table is left unchanged."""
        if not spark.catalog.tableExists(name):
            cls.create(
                spark,
                name,
                schema,
                partition_by,
                file_format=file_format,
                location=location,
                if_missing=True,
            )
        return cls.open(spark, name)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType = STORED_SCHEMA,
        partition_by: Sequence[str] = BY_MONTH,
        *,
        file_format: str = "parquet",
        location: str | None = None,
        properties: Mapping[str, str] | None = None,
        if_missing: bool = False,
    ) -> Table:
        """Create a table and, if needed, its database.

        Existing files at `location` become part of the table, so it can be re-registered in a
        session-scoped catalog. Fails if the table already exists, unless `if_missing` is set.
        """
        existing_partition_by = (
            infer_partition_columns(Folder(spark, location)) if location else None
        )
        if existing_partition_by not in (None, tuple(partition_by)):
            raise SchemaMismatch(
                f"the files at {location} are partitioned by {list(existing_partition_by)}"
            )
        if "." in name:
            ensure_database(spark, name.rpartition(".")[0])
        columns_ddl = schema.toNullable().toDDL() + (
            f", {MONTH_COLUMN} DATE" if MONTH_COLUMN in partition_by else ""
        )
        table_properties = {
            FORMAT_PROPERTY: file_format,
            MESSAGE_PROPERTY: CREATION_MESSAGE,
            **(properties or {}),
        }
        properties_ddl = ", ".join(
            f"{quote_string_literal(key)} = {quote_string_literal(value)}"
            for key, value in table_properties.items()
        )
        clauses = [
            f"({columns_ddl}) USING {quote_name(file_format)} TBLPROPERTIES ({properties_ddl})"
        ]
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            )
        if location:
            clauses.append(
                f"LOCATION {quote_string_literal(Folder(spark, location).make().full_uri())}"
            )
        spark.sql(
            f"CREATE TABLE {'IF NOT EXISTS' if if_missing else ''} {_identifier(name)} {' '.join(clauses)}"
        )
        if existing_partition_by:
            spark.catalog.recoverPartitions(name)
        return cls(spark, name, tuple(partition_by))

    @property
    def schema(self) -> StructType:
        return self.spark.table(self.name).drop(MONTH_COLUMN).schema

    def properties(self) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {_identifier(self.name)}").collect()
        )

    def read(self) -> DataFrame:
        """Read all rows. Corrupt files fail the read regardless of the session's `ignoreCorruptFiles` setting."""
        return self._scan().drop(MONTH_COLUMN)

    def read_days_of(self, dates_df: DataFrame) -> DataFrame:
        """Read the trade dates in `dates_df` using partition pruning. The result may include extra rows."""
        return self.read_days(DateFilter.of(dates_df))

    def read_days(
        self, date_filter: DateFilter, skipped_files: Collection[str] = ()
    ) -> DataFrame:
        """Read the rows matching `date_filter` without opening `skipped_files` (as returned by `file_names`)."""
        df = self._scan(date_filter).filter(date_filter.include())
        if skipped_files:
            with_file_name_df = df.withColumn(
                "_file", df.metadataColumn("_metadata")["file_name"]
            )
            df = with_file_name_df.filter(~is_in_list("_file", skipped_files)).drop(
                "_file"
            )
        return df.drop(MONTH_COLUMN)

    def size(self) -> tuple[int, int]:
        """Return the row count and file count."""
        return count_rows_and_files(self.read())

    def append(
        self, rows: DataFrame, *, laid_out: bool = False, **measures: Column
    ) -> dict[str, int]:
        """Append `rows`, resolving columns by name. An empty batch writes no files.

        Returns the row count under `rows`, plus any aggregates in `measures`. These metrics are
        observed during the write, so the batch is computed only once.

        Set `laid_out` to skip the shuffle for pre-partitioned input. It must include every partition
        column, even a hidden one, and each task should hold only a few table partitions.
        """
        batch_df, observation = self._arranged(rows, measures, laid_out)
        batch_df.write.insertInto(self.name)
        return self._report("appended", observation)

    def replace_partitions(self, rows: DataFrame) -> dict[str, int]:
        """Overwrite the partitions present in `rows`, leaving all others untouched."""
        self._require_partitions()
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {_identifier(self.name)}"
        ).collect()
        metadata = {row.col_name: row.data_type for row in describe_rows}
        batch_df, observation = self._arranged(rows, {})
        # Write by path: inserting by table name ignores this option and would truncate the table.
        writer = batch_df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(
            metadata["Location"],
            metadata["Provider"],
            "overwrite",
            list(self.partition_by),
        )
        self.spark.catalog.recoverPartitions(self.name)
        return self._report("rewritten", observation)

    def replace_matching(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `rows`, matching on `keys` within the partitions present in `rows`.

        Only those partitions are rewritten. `rows` is read more than once, so it should be materialized.
        """
        self._require_partitions()
        partitions_df = self._with_month(rows).select(*self.partition_by).distinct()
        stored_df = (
            self._scan(DateFilter.of(rows))
            .join(partitions_df, list(self.partition_by), "left_semi")
            .drop(MONTH_COLUMN)
        )
        unmatched_df = join_lookup(
            stored_df, rows.select(*keys).distinct(), keys, "left_anti"
        )
        self.replace_partitions(unmatched_df.union(rows.select(unmatched_df.columns)))

    def _require_partitions(self) -> None:
        if not self.partition_by:
            raise SchemaMismatch(f"{self.name} has no partitions to replace")

    def _scan(self, date_filter: DateFilter | None = None) -> DataFrame:
        """Scan the table, including its hidden column, and prune partitions by `date_filter` if given."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.read.option("ignoreCorruptFiles", "false").table(self.name)
        if date_filter is not None and MONTH_COLUMN in self.partition_by:
            df = df.filter(date_filter.month_starts().include(MONTH_COLUMN))
        return (
            df.filter(date_filter.include())
            if date_filter is not None and "trade_date" in self.partition_by
            else df
        )

    def _with_month(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(MONTH_COLUMN, month_start(F.col("trade_date")))
            if MONTH_COLUMN in self.partition_by
            else rows
        )

    def _arranged(
        self, rows: DataFrame, measures: Mapping[str, Column], laid_out: bool = False
    ) -> tuple[DataFrame, Observation]:
        """Prepare a batch for writing, sorting partitioned output by trade date and symbol.

        Rebalancing coalesces small partitions and splits large ones. This keeps backfill tasks from
        each writing a tiny file per partition, while a large day is still written in parallel.
        """
        columns = self.spark.table(self.name).columns
        require_columns(rows, *(name for name in columns if name != MONTH_COLUMN))
        if self.partition_by and not laid_out:
            rows = self._with_month(rows).hint("rebalance", *self.partition_by)
        observation = Observation()
        metric_exprs = (expr.alias(name) for name, expr in measures.items())
        rows = rows.observe(
            observation, F.count("*").alias("rows"), *metric_exprs
        ).select(*map(quote_name, columns))
        if self.partition_by:
            sort_columns = dict.fromkeys([*self.partition_by, "trade_date", "symbol"])
            rows = rows.sortWithinPartitions(
                *(name for name in sort_columns if name in columns)
            )
        return rows, observation

    def _report(self, action: str, observation: Observation) -> dict[str, int]:
        metrics = {name: value or 0 for name, value in observation.get.items()}
        log.info("%s: %s %s", self.name, action, metrics)
        return metrics


def count_rows_and_files(scan_df: DataFrame) -> tuple[int, int]:
    """Return a scan's row count and non-empty file count, computed on the executors."""
    return tuple(
        scan_df.select(F.input_file_name().alias("file"))
        .agg(F.count("*"), F.count_distinct("file"))
        .first()
    )


def file_names(scan_df: DataFrame) -> set[str]:
    """Return the Parquet and ORC file names in the scanned partitions. Later writes never reuse these names."""
    return {
        uri.rpartition("/")[2]
        for uri in scan_df.inputFiles()
        if uri.endswith((".parquet", ".orc"))
    }


def infer_partition_columns(folder: Folder) -> tuple[str, ...] | None:
    """Infer partition columns from a table's directory layout, or return None if the folder is empty."""
    names = folder.names()
    if not names:
        return None
    column, is_partition, _ = names[0].partition("=")
    return (
        (column, *(infer_partition_columns(folder / names[0]) or ()))
        if is_partition
        else ()
    )


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, storing its tables under `location` if given."""
    location_clause = f" LOCATION {quote_string_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_identifier(name)}{location_clause}")


def scratch_table_name(spark: SparkSession, prefix: str) -> str:
    """Return a unique table name in this application's scratch database, creating the database if needed."""
    database = re.sub(r"\W", "_", f"scratch_{spark.sparkContext.applicationId}")
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database, scratch_folder(spark, "tables").full_uri())
    return f"{database}.{prefix}_{uuid.uuid4().hex}"


def write_scratch_table(
    rows: DataFrame,
    prefix: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> Table:
    """Write `rows` to a new table in the shared scratch space and return the table."""
    spark = rows.sparkSession
    name = scratch_table_name(spark, prefix)
    table = Table.create(
        spark, name, rows.schema, partition_by, file_format=file_format
    )
    table.append(rows)
    return table


def _identifier(name: str) -> str:
    return f"IDENTIFIER({quote_string_literal(name)})"
