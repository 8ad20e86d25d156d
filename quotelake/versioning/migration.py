"""Migration of a plain quote table to a versioned table, backfilling history from its first load."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import QuoteLakeError
from quotelake.operators.joins import join_lookup
from quotelake.operators.ordered import OrderedGroups, group_row_number
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.dataset import table_schema, table_uri
from quotelake.storage import Folder, materialize
from quotelake.tables.evolution import SchemaVersion
from quotelake.versioning.history import BRANCH, History
from quotelake.versioning.table import STORED_BASE, VersionedTable


def migrate(
    source_df: DataFrame, load_time_column: str, location: str, branch: str = "main"
) -> VersionedTable:
    """Create one commit on `branch` per distinct value of `load_time_column`, timestamped with that value.

    All loads are written in one batch as the base history of a new table at `location`. The history
    is published only after it is reconciled with the source, so an interrupted migration is safe to
    rerun. Rerunning a completed migration only repeats the reconciliation.
    """
    spark = source_df.sparkSession
    folder = Folder(source_df.sparkSession, location)
    quotes_df = source_df.select(
        *QUOTE_COLUMNS, F.col(load_time_column).alias("committed_at")
    )
    if (folder / STORED_BASE).exists():
        _verify_migration(
            History.read(spark, (folder / folder.claimed_text(STORED_BASE)).uri),
            quotes_df,
            branch,
        )
    elif VersionedTable(spark, location).catalog().refs.isEmpty():
        attempt_dir = f"migration-{uuid.uuid4().hex}"
        _write_history(quotes_df, (folder / attempt_dir).uri, branch)
        _verify_migration(
            History.read(spark, (folder / attempt_dir).uri), quotes_df, branch
        )
        folder.claim(STORED_BASE, attempt_dir)
    else:
        raise QuoteLakeError(f"the table at {location} has a history of its own")
    return VersionedTable(spark, location)


def _write_history(quotes_df: DataFrame, uri: str, branch: str) -> None:
    load_times_df = quotes_df.select(
        "committed_at", F.lit(branch).alias("ref_name")
    ).distinct()
    ordered_loads = OrderedGroups.of(
        materialize(load_times_df), ["ref_name"], ["committed_at"]
    )
    loads_df = materialize(ordered_loads.add(commit_id=group_row_number()).rows())
    commit_id = F.col("commit_id")
    tables = {
        "versioned_prices": join_lookup(
            quotes_df, loads_df, ["committed_at"]
        ).sortWithinPartitions("commit_id"),
        "catalog_commits": loads_df.withColumns(
            {"parent_id": F.nullifzero(commit_id - 1), "message": F.lit("past load")}
        ),
        "catalog_refs": loads_df.withColumns(
            {"seq": commit_id, "kind": F.lit(BRANCH), "moved_at": F.col("committed_at")}
        ),
    }
    for name, df in tables.items():
        SchemaVersion(table_schema(name)).adopt(df).write.parquet(table_uri(uri, name))


def _verify_migration(history: History, expected_df: DataFrame, branch: str) -> None:
    """Raise unless the branch's rows match `expected_df`, including duplicate counts and commit timestamps."""
    actual_df = (
        history.at_ref(branch)
        .join(history.catalog.commits, "commit_id")
        .select(expected_df.columns)
    )
    signed_df = actual_df.withColumn("sign", F.lit(1)).union(
        expected_df.withColumn("sign", F.lit(-1))
    )
    mismatch_count = (
        signed_df.groupBy(expected_df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .count()
    )
    if mismatch_count:
        raise QuoteLakeError(
            f"{branch!r} and the source differ in {mismatch_count} distinct row(s)"
        )
