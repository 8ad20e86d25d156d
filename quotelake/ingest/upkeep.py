"""Routine quote table maintenance: insert missing rows, update changed rows and compact files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.ingest.load import TableLoad
from quotelake.schema import KEY
from quotelake.tables.catalog import Table
from quotelake.tables.maintenance import compact_in_place, pending_changes

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MaintenanceResult:
    """Changed keys with their `action`, plus key, row and file counts."""

    changed_keys: DataFrame
    figures: dict[str, int]


def maintain_table(table_name: str, feed: DataFrame) -> MaintenanceResult:
    """Upsert the feed into an existing partitioned quote table and compact it in place.

    The table's name, properties and columns are preserved, whether or not it has a load timestamp.
    Each step compares against the stored data, so the next run completes an interrupted one.
    """
    table = Table.open(feed.sparkSession, table_name)
    (rows_before, files_before), load = table.size(), TableLoad(table)
    changes, change_counts = pending_changes(table, feed)
    updates = changes.filter("action = 'updated'")
    load.append(changes.filter("action = 'inserted'"))
    if change_counts["updated"]:
        table.replace_matching(updates, KEY)
    compact_in_place(table)

    rows_after, files_after = table.size()
    size_metrics = dict(
        rows_before=rows_before,
        rows_after=rows_after,
        files_before=files_before,
        files_after=files_after,
    )
    log.info("%s: %s", table_name, change_counts | size_metrics)
    inserted_keys = load.added_rows().select(*KEY, F.lit("inserted").alias("action"))
    return MaintenanceResult(
        inserted_keys.union(updates.select(inserted_keys.columns)),
        change_counts | size_metrics,
    )
