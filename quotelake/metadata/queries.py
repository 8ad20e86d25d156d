"""Reports and search over the metadata documents in a dataset directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.metadata.documents import list_members
from quotelake.metadata.search import find_columns, index_tables, rank_tables
from quotelake.metadata.snapshots import (
    trace_ancestry,
    monthly_activity,
    snapshots_as_of,
)
from quotelake.metadata.tables import inventory, schema_changes, find_version_anomalies
from quotelake.operators.frames import create_local_dataframe, spread
from quotelake.sources.dataset import read_table, table_schema
from quotelake.tables.catalog import write_scratch_table


def metadata_json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the top-level members of every metadata document without assuming a schema.

    Each row has the member's JSON type, JSON text and, where applicable, string value, integer value or size.
    A file that is not a single JSON object produces one 'unreadable' row.
    """
    return list_members(_read_metadata_files(spark, sf_dir))


def lake_table_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return an inventory of the lake, with one row per table.

    Format, columns, partitioning and snapshots come from the table's latest readable document, and are null
    if it has none.
    """
    return write_scratch_table(
        inventory(_read_metadata_files(spark, sf_dir)), "inventory"
    ).read()


def lake_version_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate or missing metadata versions, which indicate a broken commit.

    Returns one row per 'forked' version and per 'missing' range of versions.
    """
    return find_version_anomalies(read_table(spark, sf_dir, "metadata_files"))


def lake_snapshots_as_of(
    spark: SparkSession, sf_dir: str, instant: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Find each table's current snapshot as of `instant` (UTC), for time travel queries.

    `is_kept` is false if that snapshot has since expired.
    """
    return snapshots_as_of(_read_metadata_files(spark, sf_dir), instant)


def lake_snapshot_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each table's snapshots by month and operation, including expired snapshots.

    A low `bytes_per_file` indicates that a table needs compaction.
    """
    return monthly_activity(_read_metadata_files(spark, sf_dir))


def lake_snapshot_ancestry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each table's snapshots with their distance (`steps_back`) from the current snapshot.

    Non-ancestor snapshots were rolled back or disconnected from the lineage, and are candidates for expiry.
    """
    return trace_ancestry(_read_metadata_files(spark, sf_dir))


def lake_schema_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the changes between consecutive schemas of each table, with one row per column and change.

    A change is 'added', 'dropped', 'renamed', 'retyped' or 'nullability'. Columns are matched by id, so a
    reused name is treated as a new column.
    """
    return schema_changes(_read_metadata_files(spark, sf_dir))


def lake_column_search(
    spark: SparkSession, sf_dir: str, term: str = "close"
) -> DataFrame:
    """Search the current columns of all tables for `term`.

    `matched_on` gives the match type: the exact name, or a substring of the name, a former name or the
    description.
    """
    return find_columns(_read_metadata_files(spark, sf_dir), term)


def lake_semantic_search(
    spark: SparkSession, sf_dir: str, questions: Sequence[str] = (), top: int = 10
) -> DataFrame:
    """Find the `top` tables for each natural-language question, defaulting to those in `search_questions`.

    Names have the highest weight, then columns, comments and descriptions. Terms are stemmed and expanded
    with glossary synonyms, so a question about foreign exchange matches currency tables.
    """
    provided_df = create_local_dataframe(
        spark, enumerate(questions, 1), table_schema("search_questions")
    )
    questions_df = (
        provided_df if questions else read_table(spark, sf_dir, "search_questions")
    )
    return rank_tables(
        index_tables(_read_metadata_files(spark, sf_dir)),
        questions_df,
        read_table(spark, sf_dir, "search_glossary"),
        top,
    )


def _read_metadata_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "metadata_files"), "file_path")
