"""Loads that route invalid records to a quarantine table so that nothing is silently dropped."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import join_lookup
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.long_feed import ACCEPTED, validate_deliveries
from quotelake.sources.text_bars import parse_csv_lines, parse_json_lines
from quotelake.storage import materialize
from quotelake.tables.catalog import BY_DAY, BY_MONTH, Table

LINE_PARSERS = {"csv": parse_csv_lines, "jsonl": parse_json_lines}


@dataclass(frozen=True)
class WriteResult:
    """A target table and the number of rows a load appended to it."""

    table: Table
    rows: int


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their file ID, line number and rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line"
    )


def load_lines(
    lines: DataFrame, file_format: str, table_name: str, quarantine_name: str
) -> tuple[WriteResult, WriteResult]:
    """Parse raw 'csv' or 'jsonl' lines once and split them into a typed table and a quarantine table.

    Both tables skip files they already contain, so the load can be rerun as new files arrive. The
    quarantine is written first, so a file in the typed table is fully processed and is not parsed again.
    """
    parsed = LINE_PARSERS[file_format](
        _exclude_already_loaded(lines, "file_id", table_name)
    )
    is_rejected = F.col("reason").isNotNull()
    parsed = materialize(parsed.withColumn("line", F.when(is_rejected, F.col("line"))))
    quarantine_result = _append(
        _exclude_already_loaded(get_rejected_lines(parsed), "file_id", quarantine_name),
        quarantine_name,
    )
    return (
        _append(
            parsed.filter(~is_rejected).select("file_id", *QUOTE_COLUMNS),
            table_name,
            BY_MONTH,
        ),
        quarantine_result,
    )


def load_long_feed(
    feed: DataFrame, table_name: str, quarantine_name: str
) -> tuple[WriteResult, WriteResult]:
    """Append each long-feed record once, to a date-partitioned table or to quarantine with its `verdict`."""
    validated = validate_deliveries(feed)
    is_accepted = F.col("verdict") == ACCEPTED
    accepted = _exclude_already_loaded(
        validated.filter(is_accepted).drop("verdict"), "bar_id", table_name
    )
    rejected = _exclude_already_loaded(
        validated.filter(~is_accepted), "bar_id", quarantine_name
    )
    return _append(accepted, table_name, BY_DAY), _append(rejected, quarantine_name)


def _exclude_already_loaded(
    df: DataFrame, id_column: str, table_name: str
) -> DataFrame:
    """Return the rows whose `id_column` value is not in the table, or all rows if the table does not exist."""
    if not df.sparkSession.catalog.tableExists(table_name):
        return df
    existing_ids = (
        Table.open(df.sparkSession, table_name).read().select(id_column).distinct()
    )
    return join_lookup(df, existing_ids, [id_column], "left_anti")


def _append(
    df: DataFrame, table_name: str, partition_by: Sequence[str] = ()
) -> WriteResult:
    table = Table.ensure(df.sparkSession, table_name, df.schema, partition_by)
    return WriteResult(table, table.append(df)["rows"])
