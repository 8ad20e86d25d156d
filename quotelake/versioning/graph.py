"""Commit graph traversal. A commit's lineage is the commit itself plus its ancestors through either parent.

An ID missing from the commit table belongs to no lineage, and its own lineage is empty. Traversal
does not assume that parents have lower IDs or that the graph is acyclic.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Container, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.quoting import is_in_list
from quotelake.operators.frames import create_local_dataframe
from quotelake.operators.joins import join_lookup
from quotelake.operators.reach import Reachability, shortest_distances_to_sink
from quotelake.storage import materialize
from quotelake.versioning.trunks import (
    VISIT_SCHEMA,
    keep_earliest_per_trunk,
    compute_visits_distributed,
    iter_euler_tours,
)

MAX_LOADED_COMMITS = 50_000
MAX_LOADED_PAIRS = 250_000


class CommitNode(NamedTuple):
    """A commit ID and its parent IDs."""

    commit_id: int
    parent_id: int | None
    merge_parent_id: int | None


def build_commit_graph(
    commits_df: DataFrame, max_loaded: int = MAX_LOADED_COMMITS
) -> CommitGraph:
    """Build an in-memory graph for up to `max_loaded` commits, or a distributed, join-based graph otherwise."""
    nodes = [
        CommitNode(*row)
        for row in commits_df.select(*CommitNode._fields)
        .orderBy("commit_id")
        .take(max_loaded + 1)
    ]
    return (
        InMemoryCommitGraph(commits_df, nodes)
        if len(nodes) <= max_loaded
        else CommitGraph(commits_df)
    )


class CommitGraph:
    """A commit graph of any size, traversed with Spark."""

    def __init__(self, commits_df: DataFrame):
        self.commits = commits_df.select(*CommitNode._fields)
        self.spark = commits_df.sparkSession

    def grown_to(
        self, commits_df: DataFrame, new_nodes: Sequence[CommitNode]
    ) -> CommitGraph:
        """Return the graph for `commits_df`, which must hold this graph's commits plus `new_nodes`."""
        return CommitGraph(commits_df)

    def edges(self) -> DataFrame:
        """Return a (commit_id, parent) edge for each parent present in the commit table."""
        parents = F.explode(F.array("parent_id", "merge_parent_id")).alias("parent")
        known_ids_df = self.commits.select(F.col("commit_id").alias("parent"))
        edges_df = self.commits.select("commit_id", parents).join(
            known_ids_df, "parent", "left_semi"
        )
        return edges_df.select("commit_id", "parent")

    def lineages(self, heads_df: DataFrame) -> DataFrame:
        """Expand (labels..., commit_id) rows to every commit reachable from each label's heads."""
        label_columns = [name for name in heads_df.columns if name != "commit_id"]
        seeds_df = heads_df.join(self.commits, "commit_id", "left_semi").select(
            F.struct(*label_columns).alias("origin"), F.col("commit_id").alias("node")
        )
        return self._reach.from_seeds(seeds_df).select(
            "origin.*", F.col("node").alias("commit_id")
        )

    def flag(self, rows: DataFrame, **heads: int | None) -> DataFrame:
        """Add a boolean column per keyword argument, true if the row's commit is in that head's lineage."""
        heads_df = create_local_dataframe(
            self.spark, heads.items(), "head string, commit_id bigint"
        )
        flags_df = (
            self.lineages(heads_df)
            .groupBy("commit_id")
            .agg(*(F.bool_or(F.col("head") == name).alias(name) for name in heads))
        )
        return join_lookup(rows, flags_df, ["commit_id"]).fillna(False, list(heads))

    def sees(self, head: int | None, commit_id: int | None) -> bool:
        """Return whether the commit is in the lineage of `head`."""
        commit_df = create_local_dataframe(
            self.spark, [(commit_id,)], "commit_id bigint"
        )
        return self.flag(commit_df, seen=head).first().seen

    def knows(self, commit_id: int | None) -> bool:
        return not self.commits.filter(F.col("commit_id") == F.lit(commit_id)).isEmpty()

    def size(self) -> int:
        return self.commits.count()

    def depths(self) -> DataFrame:
        """Return (commit_id, steps_to_root) for each commit that can reach a root commit."""
        nodes_df = self.commits.select(F.col("commit_id").alias("node"))
        return shortest_distances_to_sink(
            nodes_df, self.edges().toDF("node", "next")
        ).toDF("commit_id", "steps_to_root")

    @cached_property
    def visits(self) -> DataFrame:
        """Euler tour intervals (commit_id, visit) over the forest of first-parent edges whose parent ID is lower."""
        tree_edges_df = (
            self.edges()
            .join(self.commits, "commit_id")
            .filter("parent = parent_id AND parent < commit_id")
        )
        forest_df = self.commits.select("commit_id").join(
            tree_edges_df.select("commit_id", "parent"), "commit_id", "left"
        )
        return materialize(
            compute_visits_distributed(materialize(forest_df.distinct()), self.size())
        )

    @cached_property
    def first_sightings(self) -> DataFrame:
        """Reachability index of (commit_id, visit) pairs.

        `commit_id` is in the lineage of every commit whose trunk (first-parent chain) includes `visit`.
        Each commit reaches itself. Visits propagate to parents and stop at commits already reachable
        earlier on the trunk, so a merge adds entries only for the commits it introduces.
        """
        seeds_df = self.visits.select(
            F.col("visit").alias("origin"), F.col("commit_id").alias("node")
        )
        reachable_df = self._reach.from_seeds(
            seeds_df, lambda rows: keep_earliest_per_trunk(rows, "node", "origin")
        )
        return reachable_df.select(
            F.col("node").alias("commit_id"), F.col("origin").alias("visit")
        )

    @cached_property
    def _reach(self) -> Reachability:
        return Reachability(self.edges().toDF("source", "target"))


class InMemoryCommitGraph(CommitGraph):
    """An equivalent `CommitGraph` for the common case where the commit IDs fit in driver memory.

    A lineage becomes a literal list of IDs, which lets scans skip the files of other commits.
    """

    def __init__(self, commits_df: DataFrame, nodes: Sequence[CommitNode]):
        super().__init__(commits_df)
        self._links = nodes
        self._first_parent = {commit_id: parent for commit_id, parent, _ in nodes}
        self._parents = {
            commit_id: [parent for parent in parents if parent in self._first_parent]
            for commit_id, *parents in nodes
        }

    def grown_to(
        self, commits_df: DataFrame, new_nodes: Sequence[CommitNode]
    ) -> CommitGraph:
        nodes = [*self._links, *new_nodes]
        return (
            InMemoryCommitGraph(commits_df, nodes)
            if len(nodes) <= MAX_LOADED_COMMITS
            else CommitGraph(commits_df)
        )

    def lineages(self, heads_df: DataFrame) -> DataFrame:
        label_columns = [name for name in heads_df.columns if name != "commit_id"]
        heads_df = heads_df.select(*label_columns, "commit_id").filter(
            "commit_id IS NOT NULL"
        )
        max_heads = MAX_LOADED_PAIRS // max(1, len(self._parents))
        head_rows = heads_df.orderBy("commit_id").take(max_heads + 1)
        if len(head_rows) > max_heads:
            return super().lineages(heads_df)
        heads_by_label = defaultdict(list)
        for *label, head in head_rows:
            heads_by_label[tuple(label)].append(head)
        pairs = (
            (*label, node)
            for label, ids in heads_by_label.items()
            for node in _bfs_distances(self._parents, ids)
        )
        return create_local_dataframe(self.spark, pairs, heads_df.schema)

    def flag(self, rows: DataFrame, **heads: int | None) -> DataFrame:
        return rows.withColumns(
            {
                name: is_in_list("commit_id", _bfs_distances(self._parents, [head]))
                for name, head in heads.items()
            }
        )

    def sees(self, head: int | None, commit_id: int | None) -> bool:
        return commit_id in _bfs_distances(self._parents, [head])

    def knows(self, commit_id: int | None) -> bool:
        return commit_id in self._parents

    def size(self) -> int:
        return len(self._parents)

    def depths(self) -> DataFrame:
        children = {commit_id: [] for commit_id in self._parents}
        for commit_id, parents in self._parents.items():
            for parent in parents:
                children[parent].append(commit_id)
        distances = _bfs_distances(
            children,
            (
                commit_id
                for commit_id, parent_ids in self._parents.items()
                if not parent_ids
            ),
        )
        return create_local_dataframe(
            self.spark, distances.items(), "commit_id bigint, steps_to_root bigint"
        )

    @cached_property
    def visits(self) -> DataFrame:
        entry_positions, visits = {}, []
        for position, (root, commit_id, is_entry) in enumerate(
            iter_euler_tours(self._forest)
        ):
            if is_entry:
                entry_positions[commit_id] = position
            else:
                visits.append((root, entry_positions[commit_id], position, commit_id))
        return create_local_dataframe(self.spark, visits, VISIT_SCHEMA).select(
            "commit_id", F.struct("*").alias("visit")
        )

    @cached_property
    def first_sightings(self) -> DataFrame:
        pairs, newly_reachable, reachable = [], {}, set()
        for _, commit_id, is_entry in iter_euler_tours(self._forest):
            if is_entry:
                newly_reachable[commit_id] = _bfs_distances(
                    self._parents, [commit_id], reachable
                )
                reachable.update(newly_reachable[commit_id])
                pairs += (
                    (ancestor_id, commit_id)
                    for ancestor_id in newly_reachable[commit_id]
                )
            else:
                reachable.difference_update(newly_reachable.pop(commit_id))
            if len(pairs) > MAX_LOADED_PAIRS:
                return super().first_sightings
        pairs_df = create_local_dataframe(
            self.spark, pairs, "commit_id bigint, seen_by bigint"
        )
        return pairs_df.join(
            self.visits.withColumnRenamed("commit_id", "seen_by"), "seen_by"
        ).drop("seen_by")

    @cached_property
    def _forest(self) -> dict[int, int | None]:
        first_parents = self._first_parent.items()
        return {
            child: parent if self.knows(parent) and parent < child else None
            for child, parent in first_parents
        }


def _bfs_distances(
    adjacency: Mapping[int, Sequence[int]],
    sources: Iterable[int | None],
    excluded: Container[int] = (),
) -> dict[int, int]:
    """Return the shortest distance to each reachable node, skipping unknown `sources` and `excluded` nodes."""
    distances = {
        source: 0
        for source in sources
        if source in adjacency and source not in excluded
    }
    queue = deque(distances)
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in distances and neighbour not in excluded:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
