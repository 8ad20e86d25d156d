"""Table maintenance: expire unreachable commits and clean up or recover failed writes."""

from collections.abc import Iterator
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import timestamp_literal
from quotelake.operators.ordered import lead_value
from quotelake.schema import KEY
from quotelake.storage import materialize
from quotelake.tables.catalog import write_scratch_table
from quotelake.versioning.history import Catalog, History, current_bars
from quotelake.versioning.table import VersionedTable

_IS_UNREACHABLE = "state IN ('expired', 'uncommitted')"
_PARTITIONS_PER_STATEMENT = 500


def classify_commits(catalog: Catalog, cutoff: datetime) -> DataFrame:
    """Assign each commit a retention `state`.

    In order of precedence: 'live' if it is reachable from a live ref, 'retained' if it was still
    reachable from a ref after `cutoff`, and 'expired' otherwise.
    """
    moves = catalog.moves_by_ref().add(left_at=lead_value(F.col("moved_at"))).rows()
    recent_heads = moves.filter(F.col("left_at") > timestamp_literal(cutoff))
    live_heads = catalog.live_refs().select(F.lit(True).alias("is_live"), "commit_id")
    reachable = catalog.graph.lineages(
        live_heads.union(recent_heads.select(F.lit(False), "commit_id"))
    )
    state = F.when(F.bool_or("is_live"), "live").when(
        F.count("is_live") > 0, "retained"
    )
    return (
        reachable.unionByName(
            catalog.commits.select("commit_id"), allowMissingColumns=True
        )
        .groupBy("commit_id")
        .agg(state.otherwise("expired").alias("state"))
    )


def get_storage_states(history: History, cutoff: datetime) -> DataFrame:
    """Return (commit_id, state, rows) for every commit and every 'uncommitted' write with orphaned rows."""
    states = classify_commits(history.catalog, cutoff).join(
        history.commit_sizes(), "commit_id", "full"
    )
    return states.fillna({"state": "uncommitted", "rows": 0})


class PartitionedHistoryCopy:
    """A history whose rows are copied into a scratch table partitioned by commit ID."""

    def __init__(self, history: History):
        self._table = write_scratch_table(history.rows, "versions", ("commit_id",))
        self._catalog = history.catalog
        self._deletions = history.deletions

    def history(self) -> History:
        return History(self._table.read(), self._catalog, self._deletions)

    def expire(self, cutoff: datetime) -> DataFrame:
        """Drop the partitions of failed writes and expired commits. No other files are modified.

        Live refs and time travel since `cutoff` are unaffected, and expired commits are removed from
        the catalog. Returns each commit ID's state and its row counts before and after.
        """
        states = materialize(get_storage_states(self.history(), cutoff))
        for commit_ids in batched(
            _iter_unreachable_commit_ids(states), _PARTITIONS_PER_STATEMENT
        ):
            partitions = ", ".join(
                f"PARTITION (commit_id = '{commit_id}')" for commit_id in commit_ids
            )
            self._table.spark.sql(f"ALTER TABLE {self._table.name} DROP {partitions}")
        remaining_commits = self._catalog.commits.join(
            states.filter(_IS_UNREACHABLE), "commit_id", "left_anti"
        )
        self._catalog = Catalog(remaining_commits, self._catalog.refs)
        counts_after = self.history().commit_sizes().toDF("commit_id", "rows_after")
        report_df = states.withColumnRenamed("rows", "rows_before").join(
            counts_after, "commit_id", "left"
        )
        return report_df.fillna({"rows_after": 0})


def find_unreachable_folders(table: VersionedTable, cutoff: datetime) -> Iterator[str]:
    """Yield the folder URIs of failed writes and expired commits across all schema versions.

    Deletion is left to the table's owner and must happen while no writer is active, because an
    in-progress write is indistinguishable from a failed one.
    """
    schema_folders = table.schema_folders()
    for commit_id in _iter_unreachable_commit_ids(
        get_storage_states(table.history(), cutoff)
    ):
        partitions = (folder / f"commit_id={commit_id}" for folder in schema_folders)
        yield from (partition.uri for partition in partitions if partition.exists())


def _iter_unreachable_commit_ids(states: DataFrame) -> Iterator[int]:
    return (
        row.commit_id
        for row in states.filter(f"{_IS_UNREACHABLE} AND rows > 0").toLocalIterator()
    )


def recover_failed_writes(table: VersionedTable, branch: str) -> DataFrame:
    """Commit the orphaned bars from failed writes that are missing from the branch.

    Both failed and in-progress writes have rows but no commit, so this must not run concurrently
    with other writers. Returns the rows of the new commit, each with its source `failed_commit_id`.
    """
    history = table.history(table.catalog().head(branch))
    orphaned_df = history.rows.join(history.catalog.commits, "commit_id", "left_anti")
    bars = materialize(
        current_bars(orphaned_df).withColumnRenamed("commit_id", "failed_commit_id")
    )
    commit = table.append_missing(branch, bars, "recover failed writes")
    recovered_df = table.added_by(commit).drop("commit_id")
    return recovered_df.join(bars.select(*KEY, "failed_commit_id"), KEY).select(
        *recovered_df.columns, "failed_commit_id"
    )
