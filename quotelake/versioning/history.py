"""Snapshot and time travel reads of a versioned table.

Versioning is modelled with three plain tables. Data rows are append-only and carry the `commit_id`
that wrote them. Commits reference their parents. The ref log records every branch or tag update.
A version contains the rows of the commits in its lineage, so reading one is just a filter.

Deletes add a fourth table of tombstones, which identify the writes each commit deleted. A version
excludes those rows if the deleting commit is in its lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import QuoteLakeError, UnknownVersion
from quotelake.functions.dates import timestamp_literal
from quotelake.operators.joins import join_lookup
from quotelake.operators.latest import first_per_key, latest_per_key
from quotelake.operators.ordered import OrderedGroups
from quotelake.schema import KEY
from quotelake.sources.dataset import read_table
from quotelake.versioning.graph import CommitGraph, CommitNode, build_commit_graph

BRANCH, TAG = "branch", "tag"


class Ref(NamedTuple):
    """A ref's latest log entry. `commit_id` is None if the ref was deleted."""

    kind: str
    commit_id: int | None


class Catalog:
    """A point-in-time snapshot of a table's commits and ref log."""

    def __init__(self, commits_df: DataFrame, refs_df: DataFrame):
        self.commits = commits_df
        self.refs = refs_df
        self._last_entries: dict[str, Ref | None] = {}
        self._graph: CommitGraph | None = None

    @property
    def graph(self) -> CommitGraph:
        self._graph = self._graph or build_commit_graph(self.commits)
        return self._graph

    def carry_over(
        self,
        previous: Catalog,
        updated_refs: dict[str, Ref],
        new_nodes: Sequence[CommitNode],
    ) -> None:
        """Reuse the caches of `previous`. `updated_refs` and `new_nodes` must cover every change since then."""
        self._last_entries = previous._last_entries | updated_refs
        self._graph = previous._graph and previous._graph.grown_to(
            self.commits, new_nodes
        )

    def ref(self, name: str, as_of: datetime | None = None) -> Ref | None:
        """Return the ref's latest entry, or its latest entry at or before `as_of`."""
        if as_of is not None:
            return _latest_ref_entry(
                self.refs.filter(F.col("moved_at") <= timestamp_literal(as_of)), name
            )
        if name not in self._last_entries:
            self._last_entries[name] = _latest_ref_entry(self.refs, name)
        return self._last_entries[name]

    def head(self, name: str) -> int | None:
        """Return the ref's commit ID, or None if the ref is missing or deleted."""
        ref = self.ref(name)
        return ref and ref.commit_id

    def require_head(self, name: str, as_of: datetime | None = None) -> int:
        """Return the ref's commit ID, now or at `as_of`. Raise `UnknownVersion` if there is none."""
        ref = self.ref(name, as_of)
        if ref is None or ref.commit_id is None:
            raise UnknownVersion(
                f"there is no ref {name!r}" + (f" as of {as_of}" if as_of else "")
            )
        return ref.commit_id

    def require_commit(self, commit_id: int) -> int:
        if not self.graph.knows(commit_id):
            raise UnknownVersion(f"there is no commit {commit_id}")
        return commit_id

    def moves_by_ref(self) -> OrderedGroups:
        """Return the ref log entries grouped by ref and ordered by sequence number."""
        return OrderedGroups.of(
            self.refs, ["ref_name"], ["seq"], size_bound=self.refs.count()
        )

    def live_refs(self, kind: str | None = None) -> DataFrame:
        """Return (ref_name, commit_id) for every non-deleted ref, optionally filtered by `kind`."""
        latest_df = first_per_key(self.refs, ["ref_name"], F.desc("seq")).filter(
            "commit_id IS NOT NULL"
        )
        return (latest_df.filter(F.col("kind") == kind) if kind else latest_df).select(
            "ref_name", "commit_id"
        )


@dataclass(frozen=True)
class History:
    """The rows of every version of a table, and the catalog used to resolve each version.

    `deletions` holds optional tombstones: `commit_id` deletes a key's rows from the commit `written_by`.
    """

    rows: DataFrame
    catalog: Catalog
    deletions: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> History:
        """Read the versioned table from a dataset directory."""
        commits_df = read_table(spark, data_dir, "catalog_commits")
        refs_df = read_table(spark, data_dir, "catalog_refs")
        return cls(
            read_table(spark, data_dir, "versioned_prices"),
            Catalog(commits_df, refs_df),
        )

    def flagged(self, **heads: int | None) -> DataFrame:
        """Return all rows with a boolean column per keyword argument, true if the row is visible at that commit."""
        flagged_df = self.catalog.graph.flag(self.rows, **heads)
        if self.deletions is None:
            return flagged_df
        tombstones_df = (
            self.catalog.graph.flag(self.deletions, **heads)
            .groupBy(F.col("written_by").alias("commit_id"), *KEY)
            .agg(
                F.struct(*(F.bool_or(name).alias(name) for name in heads)).alias(
                    "_deleted"
                )
            )
        )
        visibility = {
            name: F.col(name) & ~F.col("_deleted")[name].eqNullSafe(True)
            for name in heads
        }
        return (
            join_lookup(flagged_df, tombstones_df, ["commit_id", *KEY])
            .withColumns(visibility)
            .drop("_deleted")
        )

    def require_no_deletions(self) -> None:
        """Raise if there are committed deletions, which reports that aggregate whole commits cannot account for."""
        if (
            self.deletions is not None
            and not self.deletions.join(self.catalog.commits, "commit_id").isEmpty()
        ):
            raise QuoteLakeError(
                "this report covers all refs at once, and needs a table without deleted rows"
            )

    def shown_by(self, head: int | None) -> DataFrame:
        """Return the rows visible at a commit, or no rows if the commit does not exist."""
        return self.flagged(_shown=head).filter("_shown").drop("_shown")

    def at_ref(self, name: str) -> DataFrame:
        """Return the current snapshot of a branch or tag, or no rows if it is missing or deleted."""
        return self.shown_by(self.catalog.head(name))

    def at_commit(self, commit_id: int) -> DataFrame:
        """Return the snapshot at a commit."""
        return self.shown_by(self.catalog.require_commit(commit_id))

    def at_time(self, name: str, as_of: datetime) -> DataFrame:
        """Return a ref's snapshot as of a UTC timestamp, including updates made at exactly that time."""
        ref = self.catalog.ref(name, as_of)
        if ref is None:
            raise UnknownVersion(f"{name!r} has no entry at or before {as_of}")
        return self.shown_by(ref.commit_id)

    def at_tag(self, name: str) -> DataFrame:
        """Return the snapshot at a tag. Branch names are rejected because branches are mutable."""
        ref = self.catalog.ref(name)
        if ref is None or ref.kind != TAG or ref.commit_id is None:
            raise UnknownVersion(f"there is no tag {name!r}")
        return self.shown_by(ref.commit_id)

    def commit_sizes(self) -> DataFrame:
        """Return row counts as (commit_id, rows) for each commit ID that wrote rows."""
        return self.rows.groupBy("commit_id").agg(F.count("*").alias("rows"))

    def writer_sets(self) -> DataFrame:
        """Count keys by the exact set of commits that wrote them, as one (set_id, keys, commit_id) row per member.

        A set's keys all become visible with the first of its commits, so versions can be compared per
        set instead of per key.
        """
        writers_df = self.rows.groupBy(KEY).agg(
            F.sort_array(F.collect_set("commit_id")).alias("writers")
        )
        key_counts_df = writers_df.groupBy("writers").agg(F.count("*").alias("keys"))
        writer_sets_df = key_counts_df.withColumn(
            "set_id", F.sha2(F.col("writers").cast("string"), 256)
        )
        return writer_sets_df.select(
            "set_id", "keys", F.explode("writers").alias("commit_id")
        )


def current_bars(
    snapshot_df: DataFrame, *extra_columns: Column, keys: Sequence[str] = KEY
) -> DataFrame:
    """Deduplicate a snapshot by symbol and date, keeping the row with the highest commit ID.

    `keys` may include columns derived from those two. Input already partitioned by these is not reshuffled.
    """
    return latest_per_key(snapshot_df, keys, "commit_id", *extra_columns)


def _latest_ref_entry(refs_df: DataFrame, name: str) -> Ref | None:
    latest_row = (
        refs_df.filter(F.col("ref_name") == name)
        .orderBy(F.desc("seq"))
        .select(*Ref._fields)
        .first()
    )
    return latest_row and Ref(*latest_row)
