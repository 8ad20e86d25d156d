"""Snapshot reports for the lake's tables: write activity, point-in-time lookup and ancestry."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import from_epoch_millis, month_start, timestamp_literal
from quotelake.functions.variants import (
    get_integer_field,
    get_array_field,
    get_string_field,
)
from quotelake.metadata.documents import current_documents, items_by_id, parse_documents
from quotelake.operators.latest import first_per_key

# Maps each snapshot summary metric to its aggregated output column.
SUMMARY_METRICS = {
    "added-records": "added_records",
    "deleted-records": "deleted_records",
    "added-data-files": "added_files",
    "added-files-size": "added_bytes",
}


def monthly_activity(files: DataFrame) -> DataFrame:
    """Aggregate snapshot, record, file and byte counts by table, month and operation.

    Older documents are read too, so expired snapshots are included. Snapshots are deduplicated, keeping
    the entry from the latest document. A low `bytes_per_file` indicates a small files problem.
    """
    snapshot = F.col("snapshot")

    def parse_metric(name: str) -> Column:
        digits = F.regexp_extract(
            get_string_field(snapshot, "summary", name), r"\A[0-9]{1,18}\z", 0
        )
        return F.concat_ws("", F.lit("0"), digits).cast("bigint")

    exploded_df = (
        parse_documents(files)
        .select(
            "*",
            F.posexplode(get_array_field(F.col("document"), "snapshots")).alias(
                "place", "snapshot"
            ),
        )
        .withColumn("snapshot_id", get_integer_field(snapshot, "snapshot-id"))
    )
    snapshots_df = first_per_key(
        exploded_df, ["table_dir", "snapshot_id"], F.desc("file_path"), "place"
    )
    committed_at = from_epoch_millis(get_integer_field(snapshot, "timestamp-ms"))
    return (
        snapshots_df.filter(F.isnotnull("snapshot_id") & committed_at.isNotNull())
        .groupBy(
            "table_dir",
            month_start(committed_at.cast("date")).alias("month_start"),
            F.coalesce(
                get_string_field(snapshot, "summary", "operation"), F.lit("unknown")
            ).alias("operation"),
        )
        .agg(
            F.count("*").alias("snapshots"),
            *(
                F.sum(parse_metric(name)).alias(column)
                for name, column in SUMMARY_METRICS.items()
            ),
        )
        .withColumn("bytes_per_file", F.try_divide("added_bytes", "added_files"))
    )


def snapshots_as_of(files: DataFrame, instant: datetime) -> DataFrame:
    """Return each table's snapshot as of `instant` (UTC), when it became current, and whether it is retained.

    Uses the last snapshot log entry at or before `instant`. Tables with no such entry, because they
    were created later or their log was truncated, are omitted.
    """

    def parse_log_entry(entry: Column) -> Column:
        valid_from = from_epoch_millis(get_integer_field(entry, "timestamp-ms"))
        return F.struct(
            get_integer_field(entry, "snapshot-id").alias("snapshot_id"),
            valid_from.alias("shown_since"),
        )

    def is_at_or_before_instant(entry: Column) -> Column:
        return entry["snapshot_id"].isNotNull() & (
            entry["shown_since"] <= timestamp_literal(instant)
        )

    document = F.col("document")
    log_entries = F.filter(
        F.transform(get_array_field(document, "snapshot-log"), parse_log_entry),
        is_at_or_before_instant,
    )
    retained_ids = F.transform(
        get_array_field(document, "snapshots"),
        lambda snapshot: get_integer_field(snapshot, "snapshot-id"),
    )
    tables_df = current_documents(
        files,
        F.try_element_at(log_entries, F.lit(-1)).alias("shown"),
        retained_ids.alias("kept"),
    )
    is_retained = F.array_contains(F.array_compact("kept"), F.col("shown.snapshot_id"))
    return tables_df.filter("shown IS NOT NULL").select(
        "table_dir", "shown.*", is_retained.alias("is_kept")
    )


def trace_ancestry(files: DataFrame) -> DataFrame:
    """Return each snapshot in a table's current document with its distance from the current snapshot.

    A parent chain is contained in one document, so it is traversed within that row in linear time,
    avoiding iterative joins over the whole lake.
    """

    def compute_depths(
        current_id: int | None, ids: list[int], parent_ids: list[int | None]
    ) -> list[int | None]:
        parent_by_id = dict(zip(ids, parent_ids))
        depths = {}
        while current_id in parent_by_id and current_id not in depths:
            depths[current_id] = len(depths)
            current_id = parent_by_id[current_id]
        return [depths.get(snapshot_id) for snapshot_id in ids]

    def add_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_columns = (
                batch[name].to_pylist()
                for name in ("current", "snapshot_id", "parent_snapshot_id")
            )
            yield batch.append_column(
                "steps_back",
                pa.array(map(compute_depths, *id_columns), pa.list_(pa.int32())),
            )

    def extract_integers(field_name: str) -> Column:
        return F.transform(
            "snapshots.item", lambda snapshot: get_integer_field(snapshot, field_name)
        )

    document = F.col("document")
    tables_df = current_documents(
        files,
        get_integer_field(document, "current-snapshot-id").alias("current"),
        items_by_id(get_array_field(document, "snapshots"), "snapshot-id").alias(
            "snapshots"
        ),
    ).select(
        "table_dir",
        "current",
        F.col("snapshots.id").alias("snapshot_id"),
        extract_integers("parent-snapshot-id").alias("parent_snapshot_id"),
        extract_integers("timestamp-ms").alias("millis"),
    )
    return (
        tables_df.mapInArrow(
            add_depths, f"{tables_df.schema.toDDL()}, steps_back array<int>"
        )
        .select(
            "table_dir",
            F.inline(
                F.arrays_zip(
                    "snapshot_id", "parent_snapshot_id", "millis", "steps_back"
                )
            ),
        )
        .select(
            "table_dir",
            "snapshot_id",
            "parent_snapshot_id",
            from_epoch_millis(F.col("millis")).alias("committed_at"),
            F.isnotnull("steps_back").alias("is_ancestor"),
            "steps_back",
        )
    )
