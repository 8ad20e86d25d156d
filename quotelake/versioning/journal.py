"""Transaction log of a versioned table's commits and ref updates, with optimistic concurrency control.

    ids/<number>/     a commit ID reservation, which prevents ID reuse
    log/<number>/     one JSON line: a ref update and its new commit, if any
    folds/<number>/   a log segment ending at this number, compacted into one Parquet table

Only one concurrent writer can claim the next sequence number; the others refresh and retry. Spark
reads the compacted segments and the short log tail as one table, from which the commits and the ref
log are selected. Sequence numbers are contiguous, so binary search finds the last one without any
directory listing.
"""

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import CommitConflict
from quotelake.functions.dates import utc_now
from quotelake.storage import Folder
from quotelake.versioning.graph import CommitNode
from quotelake.versioning.history import Catalog, History, Ref

# Number of log entries between compactions. Must be a power of two.
FOLD_EVERY = 16

_ENTRY_SCHEMA = (
    "seq bigint, ref_name string, kind string, commit_id bigint, moved_at timestamp_ntz, "
    "commit struct<parent_id: bigint, merge_parent_id: bigint, author: string, message: string, changes: string>"
)


@dataclass(frozen=True)
class CommitRecord:
    """Commit metadata stored in the log. `changes` holds the serialized schema changes as of this commit."""

    message: str
    changes: str
    parent_id: int | None
    merge_parent_id: int | None = None
    author: str | None = None


class Journal:
    """The transaction log in a table's directory, which extends the catalog of a `base` history."""

    def __init__(self, folder: Folder, base: History):
        self._log = folder / "log"
        self._ids = folder / "ids"
        self._folds = folder / "folds"
        self._base = base
        self._latest = (0, base.catalog)
        self._known_changes: dict[int | None, str | None] = {None: None}

    def catalog(self) -> Catalog:
        """Return the current catalog of commits and refs."""
        return self._state()[1]

    def move(
        self,
        name: str,
        expected_head: int | None,
        ref: Ref,
        commit: CommitRecord | None = None,
    ) -> None:
        """Compare-and-swap a ref against `expected_head`. Concurrent updates to other refs do not conflict."""
        while True:
            length, catalog = self._state()
            if catalog.head(name) != expected_head:
                raise CommitConflict(f"{name!r} is no longer at commit {expected_head}")
            entry = {
                "seq": self._base_seq + length + 1,
                "ref_name": name,
                **ref._asdict(),
                "moved_at": utc_now().isoformat(),
                "commit": commit and asdict(commit),
            }
            if self._log.claim(str(length + 1), json.dumps(entry)):
                break

        self._fold(length + 1)
        new_nodes = []
        if commit:
            new_nodes.append(
                CommitNode(ref.commit_id, commit.parent_id, commit.merge_parent_id)
            )
            self._known_changes[ref.commit_id] = commit.changes
        updated_catalog = self._read_catalog(length + 1)
        updated_catalog.carry_over(catalog, {name: ref}, new_nodes)
        self._latest = (length + 1, updated_catalog)

    def claim_commit_id(self) -> int:
        """Reserve a commit ID higher than any in use, including those of failed writes."""
        offset = _last_sequence_number(self._ids) + 1
        while not self._ids.claim(str(offset)):
            offset += 1
        return self._base_commit_id + offset

    def changes_of(self, commit_id: int | None) -> str | None:
        """Return a commit's serialized schema changes, or None if the commit is not in this log."""
        if commit_id not in self._known_changes:
            entries_df = self._entries(_last_sequence_number(self._log)).filter(
                F.col("commit_id") == commit_id
            )
            self._known_changes.update(
                entries_df.select("commit_id", "commit.changes").dropna().collect()
            )
        return self._known_changes.get(commit_id)

    @cached_property
    def _base_seq(self) -> int:
        return _max_or_zero(self._base.catalog.refs.select("seq"))

    @cached_property
    def _base_commit_id(self) -> int:
        """The highest commit ID referenced anywhere in the base history, computed once and persisted in `ids/0`."""
        if not (self._ids / "0").exists():
            catalog = self._base.catalog
            ids_df = catalog.commits.select(
                F.greatest("commit_id", "parent_id", "merge_parent_id").alias(
                    "commit_id"
                )
            )
            max_catalog_id = _max_or_zero(
                ids_df.union(catalog.refs.select("commit_id"))
            )
            # Only failed writes can have a higher ID, so file statistics let the scan skip nearly all rows.
            uncommitted_df = self._base.rows.select("commit_id").filter(
                F.col("commit_id") > max_catalog_id
            )
            self._ids.claim("0", str(max(max_catalog_id, _max_or_zero(uncommitted_df))))
        return int(self._ids.claimed_text("0"))

    def _state(self) -> tuple[int, Catalog]:
        """Return the current log length and the catalog built from exactly that many entries."""
        state = self._latest
        if (length := _last_sequence_number(self._log, state[0])) != state[0]:
            state = self._latest = (length, self._read_catalog(length))
        return state

    def _read_catalog(self, length: int) -> Catalog:
        base = self._base.catalog
        entries_df = self._entries(length)
        commits_df = entries_df.filter("commit IS NOT NULL").select(
            "commit_id", "commit.*", F.col("moved_at").alias("committed_at")
        )
        return Catalog(
            base.commits.union(commits_df.select(base.commits.columns)),
            base.refs.union(entries_df.select(base.refs.columns)),
        )

    def _entries(self, length: int) -> DataFrame:
        """Read the first `length` entries, falling back to JSON where a compacted segment is missing or incomplete."""
        segment_uris, entry_uris = [], []
        while length:
            if (
                length % FOLD_EVERY == 0
                and (self._folds / length / "rows" / "_SUCCESS").exists()
            ):
                segment_uris.append((self._folds / length / "rows").uri)
                length = _previous_segment_end(length)
            else:
                entry_uris.append((self._log / length).uri)
                length -= 1
        spark = self._log.spark
        tail_df = spark.read.json(entry_uris, _ENTRY_SCHEMA, mode="FAILFAST")
        return (
            tail_df.union(spark.read.schema(_ENTRY_SCHEMA).parquet(*segment_uris))
            if segment_uris
            else tail_df
        )

    def _fold(self, length: int) -> None:
        """Compact the segments of a log of `length` entries that no writer has claimed yet."""
        end = length - length % FOLD_EVERY
        while end and not (self._folds / end).exists() and self._folds.claim(str(end)):
            segment_df = self._entries(end).filter(
                F.col("seq") > self._base_seq + _previous_segment_end(end)
            )
            segment_df.hint("rebalance").write.parquet((self._folds / end / "rows").uri)
            end = _previous_segment_end(end)


def _previous_segment_end(end: int) -> int:
    """Return the sequence number at which the preceding segment ends.

    A segment's length is the lowest set bit of `end`, so n entries span O(log n) segments.
    """
    return end & (end - 1)


def _last_sequence_number(folder: Folder, lower_bound: int = 0) -> int:
    """Find the highest of the subdirectories 1, 2, 3, ... by exponential search, or 0 if there are none."""
    last, step = lower_bound, 1
    while (folder / (last + step)).exists():
        last, step = last + step, 2 * step
    while step := step // 2:
        if (folder / (last + step)).exists():
            last += step
    return last


def _max_or_zero(df: DataFrame) -> int:
    max_row = df.orderBy(F.desc(df.columns[0])).first()
    return (max_row and max_row[0]) or 0
