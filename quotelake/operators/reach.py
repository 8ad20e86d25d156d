"""Join-based traversal of directed graphs of any size and depth, including graphs with cycles.

A recursive query would need one iteration per edge of the longest path. Pointer jumping instead
doubles the jump length on each iteration. Jumps follow only one outgoing edge per node, which limits
each jump table to one row per node; doubling over all edges would multiply rows at every branch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import join_lookup
from quotelake.storage import (
    materialize,
    materialize_counted,
    materialize_result,
    release_materialized,
)


class Reachability:
    """Reachability queries over (source, target) `edges`. Jump tables are cached across queries."""

    def __init__(self, edges: DataFrame):
        self._moves = [materialize(edges)]
        self._longest_leaps = (
            self._moves[0].groupBy("source").agg(F.max("target").alias("target"))
        )

    def from_seeds(
        self, seeds: DataFrame, prune: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Extend (origin, node) rows with every node reachable from each origin's seeds.

        Jumps of doubling length follow the main path until they find no new nodes. A single hop along
        all edges then enters the branches, and jumping restarts. After each iteration, `prune` may drop
        rows that other rows make permanently redundant.
        """
        reached = materialize(seeds.select("origin", "node").distinct())
        level = 0
        while True:
            visited = reached.select("origin", "node", F.lit(False).alias("is_new"))
            expanded = reached.join(self._move(level), F.col("node") == F.col("source"))
            merged = visited.union(expanded.select("origin", "target", F.lit(True)))
            merged = merged.groupBy("origin", "node").agg(
                F.bool_and("is_new").alias("is_new")
            )
            previous = reached
            reached, new_count = materialize_counted(
                prune(merged) if prune else merged, F.col("is_new")
            )
            release_materialized(previous)
            if not new_count and level == 0:
                return reached.drop("is_new")
            level = level + 1 if new_count else 0

    def _move(self, level: int) -> DataFrame:
        """Return all edges at level 0, or the jump table spanning 2^level edges at higher levels."""
        if level == len(self._moves):
            first = self._longest_leaps.toDF("source", "via")
            second = self._longest_leaps.toDF("via", "target")
            self._longest_leaps = materialize(first.join(second, "via").drop("via"))
            self._moves.append(self._longest_leaps)
        return self._moves[level]


def path_ends(pointers: DataFrame) -> DataFrame:
    """Follow (node, next) pointers to a terminal node, whose `next` is null, and return (node, end, steps).

    Nodes that lead into a cycle have no terminal node and are omitted.
    """
    is_terminal = F.isnull("next")
    paths = pointers.select(
        "node",
        F.coalesce("next", "node").alias("end"),
        (~is_terminal).cast("bigint").alias("steps"),
        is_terminal.alias("has_arrived"),
    )
    previous_count, previous = 0, paths
    while True:
        paths, resolved_count = materialize_counted(paths, F.col("has_arrived"))
        release_materialized(previous)
        resolved = paths.filter("has_arrived")
        if resolved_count == previous_count:
            return resolved.drop("has_arrived")
        jumps = paths.select(
            F.col("node").alias("end"),
            F.struct("end", "steps", "has_arrived").alias("ahead"),
        )
        doubled = join_lookup(
            paths.filter("NOT has_arrived"), jumps, ["end"], "inner"
        ).select(
            "node",
            "ahead.end",
            F.col("steps") + F.col("ahead.steps"),
            "ahead.has_arrived",
        )
        previous = paths
        paths = resolved.union(doubled)
        previous_count = resolved_count


def shortest_distances_to_sink(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, steps), the shortest distance along (node, next) `edges` to a node with no outgoing edge.

    Each node picks one edge, and the resulting path lengths are computed. All nodes with a shorter
    alternative then switch to it simultaneously. This repeats until no path improves.
    """
    edges = materialize(edges)
    pointers = materialize(
        nodes.join(edges, "node", "left")
        .groupBy("node")
        .agg(F.min("next").alias("next"))
    )
    while True:
        distances = materialize_result(partial(path_ends, pointers))
        next_distances = distances.select("node", "steps").toDF("next", "rest")
        candidates = edges.join(next_distances, "next").join(distances, "node", "left")
        shorter = candidates.filter("steps IS NULL OR rest + 1 < steps")
        updates, count = materialize_counted(
            shorter.groupBy("node").agg(F.min_by("next", "rest").alias("next"))
        )
        if not count:
            return distances.drop("end")
        previous = pointers
        pointers = materialize(
            pointers.join(updates, "node", "left_anti").union(updates)
        )
        release_materialized(previous, distances, updates)
