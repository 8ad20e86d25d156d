"""Write operations for versioned tables.

The table's folder is append-only: nothing in it is modified or deleted. Each write is a Parquet partition,
`rows/<schema>/commit_id=<id>` or `deletions/commit_id=<id>`, and a `Journal` tracks the commits and refs.
The partition is written before the journal entry, so a partial write is never visible from any ref.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotelake.errors import CommitConflict, RefUpdateRejected, SchemaMismatch
from quotelake.operators.frames import create_local_dataframe
from quotelake.operators.joins import join_lookup, anti_join_keys
from quotelake.operators.pruning import prune_by_dates
from quotelake.schema import KEY, QUOTE_SCHEMA
from quotelake.sources.conform import require_columns
from quotelake.sources.dataset import table_schema
from quotelake.storage import Folder, materialize_counted, scratch_folder
from quotelake.tables.evolution import SchemaVersion, downgrade, upgrade
from quotelake.versioning.history import BRANCH, TAG, Catalog, History, Ref
from quotelake.versioning.journal import Journal, CommitRecord

log = logging.getLogger(__name__)

# The schema changes in a commit's lineage, oldest first.
SchemaChanges = tuple[SchemaVersion, ...]
# Hidden entry in an evolved schema's folder that stores its schema changes.
_CHANGES = "_changes"
# Entry naming the subfolder that holds a migrated table's base history.
STORED_BASE = "base"
_DELETION_SCHEMA = "commit_id bigint, written_by bigint, symbol string, trade_date date"


@dataclass(frozen=True)
class CommitResult:
    """The result of a write: commit ID, number of rows added or deleted, and number of attempts."""

    commit_id: int
    rows: int
    attempts: int


class VersionedTable:
    """A table with branches and tags, stored on HDFS or any file system with atomic rename.

    The table starts empty or extends a `base` history, which is read in place and never copied.
    All instances for the same folder must use the same `base` and initial `schema`. A migrated
    table stores its base history in its own folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType = QUOTE_SCHEMA,
        base: History | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._first_version = SchemaVersion(schema)
        self._base = (
            base
            or _read_stored_base(self._folder)
            or _create_empty_history(spark, schema)
        )
        self._journal = Journal(self._folder, self._base)

    def catalog(self) -> Catalog:
        """Return the current commits and refs."""
        return self._journal.catalog()

    def history(self, head: int | None = None) -> History:
        """Return the rows of all versions, converted to the schema of commit `head`."""
        catalog = self.catalog()
        target_changes = self.schema_changes(head)
        dfs = [self._converted(self._base.rows, (), target_changes)]
        for folder in self.schema_folders():
            changes = (
                _deserialize_schema_changes(folder.claimed_text(_CHANGES))
                if (folder / _CHANGES).exists()
                else ()
            )
            df = self.spark.read.schema(
                _with_commit_id(self._version(changes).schema)
            ).parquet(folder.uri)
            dfs.append(self._converted(df, changes, target_changes))
        folder = self._folder / "deletions"
        deletions = (
            self.spark.read.schema(_DELETION_SCHEMA).parquet(folder.uri)
            if folder.exists()
            else None
        )
        return History(reduce(DataFrame.unionByName, dfs), catalog, deletions)

    def schema_folders(self) -> list[Folder]:
        """List the data folders, one per schema version, each with one partition per write."""
        rows_folder = self._folder / "rows"
        return [rows_folder / name for name in rows_folder.names()]

    def read(self, ref: str) -> DataFrame:
        """Read the snapshot at a branch or tag, using that ref's schema."""
        head = self.catalog().head(ref)
        return self.history(head).shown_by(head)

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read the snapshot at a commit, even if it is no longer reachable from any ref."""
        return self.history(commit_id).at_commit(commit_id)

    def added_by(self, commit: CommitResult | None) -> DataFrame:
        """Read back the rows written by an append."""
        commit_id = commit and commit.commit_id
        return self.history(commit_id).rows.filter(
            F.col("commit_id") == F.lit(commit_id)
        )

    def schema_changes(self, commit_id: int | None) -> SchemaChanges:
        """Return the schema changes in a commit's lineage. Skips the journal read if no branch has made any."""
        if set((self._folder / "rows").names()) <= {_hash_schema_changes(())}:
            return ()
        serialized = self._journal.changes_of(commit_id)
        return _deserialize_schema_changes(serialized) if serialized else ()

    def fork(self, name: str, source: str, replace: bool = False) -> None:
        """Create a branch at the head of the ref `source` without copying data.

        With `replace`, an existing branch of the same name is overwritten. Tags are never replaced.
        """
        self._create(name, Ref(BRANCH, self.catalog().head(source)), replace)

    def create_branch(self, name: str, commit_id: int) -> None:
        """Create a branch at the given commit."""
        self._create(name, Ref(BRANCH, self.catalog().require_commit(commit_id)))

    def create_tag(self, name: str, commit_id: int) -> None:
        """Create a tag at the given commit. An existing tag is never moved."""
        self._create(name, Ref(TAG, self.catalog().require_commit(commit_id)))

    def delete_ref(self, name: str) -> None:
        """Delete a branch or tag. Its commits remain readable by ID."""
        catalog = self.catalog()
        self._journal.move(
            name, catalog.require_head(name), Ref(catalog.ref(name).kind, None)
        )

    def rollback(self, branch: str, commit_id: int | None) -> None:
        """Roll back a branch to a commit in its lineage. Later commits remain readable by ID."""
        head = self._branch_head(branch)
        if not self.catalog().graph.sees(head, commit_id):
            raise RefUpdateRejected(
                f"commit {commit_id} is not in the lineage of {branch!r}"
            )
        self._journal.move(branch, head, Ref(BRANCH, commit_id))

    def append(
        self,
        branch: str,
        rows: DataFrame | Callable[[DataFrame], DataFrame],
        message: str,
        author: str | None = None,
        max_attempts: int = 10,
    ) -> CommitResult | None:
        """Append rows to a branch in a single commit. No commit is created if there are no rows.

        `rows` may be a function of the branch's snapshot, such as an anti join that finds missing rows.
        It is re-evaluated after each commit conflict, so its condition still holds at commit time.
        """

        def write_batch(head: int | None, commit_id: int) -> int:
            batch_df = (
                rows(self.history(head).shown_by(head)) if callable(rows) else rows
            )
            return self._write_rows(batch_df, commit_id, self.schema_changes(head))

        return self._write_and_commit(
            branch, write_batch, message, author, max_attempts
        )

    def delete(
        self,
        branch: str,
        select_keys: Callable[[DataFrame], DataFrame],
        message: str,
        author: str | None = None,
        max_attempts: int = 10,
    ) -> CommitResult | None:
        """Delete rows from a branch by (symbol, trade_date) in a single commit.

        `select_keys` takes the branch's snapshot and returns the keys to delete. No commit is created
        if no rows match. Earlier versions and other refs are unaffected.
        """

        def write_deletions(head: int | None, commit_id: int) -> int:
            snapshot_df = self.history(head).shown_by(head)
            deletions_df = join_lookup(
                snapshot_df,
                select_keys(snapshot_df).select(KEY).distinct(),
                KEY,
                "left_semi",
            )
            deletions_df, count = materialize_counted(
                deletions_df.select(F.col("commit_id").alias("written_by"), *KEY)
            )
            if count:
                deletions_df.distinct().write.parquet(
                    (self._folder / "deletions" / f"commit_id={commit_id}").uri
                )
            return count

        return self._write_and_commit(
            branch, write_deletions, message, author, max_attempts
        )

    def append_missing(
        self, branch: str, bars: DataFrame, message: str, author: str | None = None
    ) -> CommitResult | None:
        """Append the `bars` whose (symbol, trade_date) key is not already on the branch.

        The lookup is pruned to the dates in `bars`. `bars` is read more than once, so materialize it first.
        """
        return self.append(
            branch,
            lambda snapshot_df: anti_join_keys(
                bars, prune_by_dates(snapshot_df, bars), KEY
            ),
            message,
            author,
        )

    def alter(self, branch: str, message: str, **change) -> int:
        """Commit a schema change without rewriting data. Keyword arguments go to `SchemaVersion.changed`."""
        head = self._branch_head(branch)
        changes = self.schema_changes(head)
        changes += (self._version(changes).changed(**change),)
        self._rows_folder(changes).claim(_CHANGES, _serialize_schema_changes(changes))
        commit = CommitRecord(message, _serialize_schema_changes(changes), head)
        return self._commit(branch, self._journal.claim_commit_id(), commit)

    def merge(
        self, branch: str, expected_head: int | None, source_head: int, message: str
    ) -> int:
        """Merge commit `source_head` into a branch, which must still be at `expected_head`."""
        if self._branch_head(branch) != expected_head:
            raise CommitConflict(f"{branch!r} is no longer at commit {expected_head}")
        changes = self.schema_changes(self.newer_schema(expected_head, source_head))
        commit = CommitRecord(
            message,
            _serialize_schema_changes(changes),
            expected_head,
            merge_parent_id=source_head,
        )
        return self._commit(branch, self._journal.claim_commit_id(), commit)

    def newer_schema(self, first: int | None, second: int | None) -> int | None:
        """Return the commit whose schema can read the rows of both. Raise if the schemas have diverged."""
        first_changes = self.schema_changes(first)
        second_changes = self.schema_changes(second)
        if first_changes[: len(second_changes)] != second_changes[: len(first_changes)]:
            raise SchemaMismatch(
                f"commits {first} and {second} changed the schema in different ways"
            )
        return first if len(first_changes) >= len(second_changes) else second

    def _create(self, name: str, ref: Ref, replace: bool = False) -> None:
        head = self._branch_head(name)
        if head is not None and not replace:
            raise RefUpdateRejected(f"{name!r} exists already")
        self._journal.move(name, head, ref)

    def _branch_head(self, name: str) -> int | None:
        ref = self.catalog().ref(name)
        if ref and ref.kind == TAG and ref.commit_id is not None:
            raise RefUpdateRejected(f"{name!r} is a tag, and tags do not move")
        return ref and ref.commit_id

    def _write_and_commit(
        self,
        branch: str,
        write: Callable[[int | None, int], int],
        message: str,
        author: str | None,
        max_attempts: int,
    ) -> CommitResult | None:
        """Call `write(head, commit_id)` and commit unless it reports zero rows. Retry both on a commit conflict."""
        for attempt in range(1, max_attempts + 1):
            head = self._branch_head(branch)
            commit_id = self._journal.claim_commit_id()
            if not (row_count := write(head, commit_id)):
                return None
            commit = CommitRecord(
                message,
                _serialize_schema_changes(self.schema_changes(head)),
                head,
                author=author,
            )
            try:
                return CommitResult(
                    self._commit(branch, commit_id, commit), row_count, attempt
                )
            except CommitConflict as conflict:
                log.info("%s; attempt %d is given up", conflict, attempt)
        raise CommitConflict(
            f"{branch!r} was moved by others during {max_attempts} attempts"
        )

    def _write_rows(
        self, batch_df: DataFrame, commit_id: int, changes: SchemaChanges
    ) -> int:
        schema = self._version(changes).schema
        observation = Observation()
        require_columns(batch_df, *schema.names)
        batch_df = (
            SchemaVersion(schema)
            .adopt(batch_df)
            .observe(observation, F.count("*").alias("rows"))
        )
        batch_df.write.parquet(
            (self._rows_folder(changes) / f"commit_id={commit_id}").uri
        )
        return observation.get["rows"]

    def _commit(self, branch: str, commit_id: int, commit: CommitRecord) -> int:
        self._journal.move(branch, commit.parent_id, Ref(BRANCH, commit_id), commit)
        return commit_id

    def _converted(
        self, rows: DataFrame, changes: SchemaChanges, target_changes: SchemaChanges
    ) -> DataFrame:
        """Downgrade `rows` to the last common schema version, then apply the remaining `target_changes`."""
        prefix_len = max(
            count
            for count in range(len(changes) + 1)
            if changes[:count] == target_changes[:count]
        )
        downgraded_df = downgrade(
            rows,
            [self._version(changes[:prefix_len]), *changes[prefix_len:]],
            keep=["commit_id"],
        )
        return upgrade(downgraded_df, target_changes[prefix_len:], keep=["commit_id"])

    def _version(self, changes: SchemaChanges) -> SchemaVersion:
        return changes[-1] if changes else self._first_version

    def _rows_folder(self, changes: SchemaChanges) -> Folder:
        return self._folder / "rows" / _hash_schema_changes(changes)


def create_working_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a writable table in scratch space that uses the history in `data_dir` as its base."""
    return VersionedTable(
        spark, scratch_folder(spark, "versions").uri, base=History.read(spark, data_dir)
    )


def _serialize_schema_changes(changes: SchemaChanges) -> str:
    return json.dumps(
        [[version.schema.jsonValue(), dict(version.renames)] for version in changes],
        sort_keys=True,
    )


def _deserialize_schema_changes(serialized: str) -> SchemaChanges:
    return tuple(
        SchemaVersion(StructType.fromJson(schema), renames)
        for schema, renames in json.loads(serialized)
    )


def _hash_schema_changes(changes: SchemaChanges) -> str:
    return hashlib.sha256(_serialize_schema_changes(changes).encode()).hexdigest()[:16]


def _with_commit_id(schema: StructType) -> StructType:
    return StructType([StructField("commit_id", LongType()), *schema])


def _read_stored_base(folder: Folder) -> History | None:
    if not (folder / STORED_BASE).exists():
        return None
    return History.read(folder.spark, (folder / folder.claimed_text(STORED_BASE)).uri)


def _create_empty_history(spark: SparkSession, schema: StructType) -> History:
    commits = create_local_dataframe(spark, [], table_schema("catalog_commits"))
    refs = create_local_dataframe(spark, [], table_schema("catalog_refs"))
    return History(
        create_local_dataframe(spark, [], _with_commit_id(schema)),
        Catalog(commits, refs),
    )
