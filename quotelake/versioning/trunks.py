"""Aggregate over all lineages of a commit graph at once, using roughly one row per commit.

A commit inherits its first parent's lineage, and only a merge adds other ancestors. Its trunk is its
first-parent chain, including itself. Each commit in its lineage first becomes reachable at exactly one
commit on that trunk, so any sum over a lineage is a sum of per-commit deltas over a trunk.

First-parent edges form a forest. An Euler tour of a tree enters each commit, visits its descendants
and then exits it. A commit's trunk consists of the commits entered but not yet exited at that point,
so a single running sum along the tour gives the totals for all trunks.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.ordered import OrderedGroups, lead_value, running_sum
from quotelake.operators.reach import path_ends

# A commit's Euler tour interval: its tree (identified by the root) and its entry and exit positions.
VISIT_SCHEMA = "struct<tree: bigint, entered: bigint, left: bigint, commit_id: bigint>"


def is_on_trunk(visit: Column, head_visit: Column) -> Column:
    """Return whether the commit of `visit` is on the trunk of the commit of `head_visit`."""
    return (visit["tree"] == head_visit["tree"]) & head_visit["entered"].between(
        visit["entered"], visit["left"]
    )


def compute_visits_distributed(forest: DataFrame, size_bound: int) -> DataFrame:
    """Compute the `visit` of each commit in a `forest` of (commit_id, parent) rows.

    Each Euler tour is built as a linked list and ranked by pointer doubling.
    """

    def make_event(id_column: str, is_entry: bool) -> Column:
        fields = F.col(id_column).alias("commit_id"), F.lit(is_entry).alias("enters")
        return F.when(F.isnotnull(id_column), F.struct(*fields))

    children = forest.filter("parent IS NOT NULL")
    siblings = OrderedGroups.of(
        children, ["parent"], ["commit_id"], size_bound=size_bound
    )
    next_siblings = (
        siblings.add(sibling=lead_value(F.col("commit_id"))).rows().drop("parent")
    )
    first_children = (
        children.groupBy("parent").agg(F.min("commit_id")).toDF("commit_id", "child")
    )
    after_entry = F.coalesce(make_event("child", True), make_event("commit_id", False))
    after_exit = F.coalesce(make_event("sibling", True), make_event("parent", False))
    edges = F.stack(
        F.lit(2),
        make_event("commit_id", True),
        after_entry,
        make_event("commit_id", False),
        after_exit,
    )
    neighbors = forest.join(next_siblings, "commit_id", "left").join(
        first_children, "commit_id", "left"
    )
    tours = neighbors.select(edges.alias("node", "next"))
    visit = F.struct(
        F.max("end.commit_id"),
        -F.max("steps"),
        -F.min("steps"),
        F.max("node.commit_id"),
    )
    return (
        path_ends(tours)
        .groupBy("node.commit_id")
        .agg(visit.cast(VISIT_SCHEMA).alias("visit"))
    )


def iter_euler_tours(
    parents: Mapping[int, int | None],
) -> Iterator[tuple[int, int, bool]]:
    """Yield the Euler tour events of an in-memory forest as (root, commit_id, is_entry)."""
    children = defaultdict(list)
    for child, parent in parents.items():
        children[parent].append(child)
    for root in children[None]:
        stack = [(root, True)]
        while stack:
            commit_id, is_entry = stack.pop()
            yield root, commit_id, is_entry
            if is_entry:
                stack += [
                    (commit_id, False),
                    *((child, True) for child in children[commit_id]),
                ]


def keep_earliest_per_trunk(
    df: DataFrame, key_column: str, visit_column: str
) -> DataFrame:
    """Deduplicate on `key_column`, keeping the earliest occurrence on each trunk."""
    tour_window = Window.partitionBy(key_column, f"{visit_column}.tree").orderBy(
        f"{visit_column}.entered"
    )
    max_prior_exit = F.max(f"{visit_column}.left").over(
        tour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_first = F.coalesce(
        max_prior_exit < F.col(f"{visit_column}.entered"), F.lit(True)
    )
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def compute_trunk_totals(
    deltas: DataFrame, metrics: Sequence[str], size_bound: int
) -> DataFrame:
    """Sum `deltas` of (visit, metrics...) over each commit's trunk, returning (commit_id, visit, metrics...)."""
    per_commit = deltas.groupBy("visit").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
    )
    events = F.stack(
        F.lit(2), "visit.entered", F.lit(1), "visit.left", F.lit(-1)
    ).alias("moment", "sign")
    tours = OrderedGroups.of(
        per_commit.select("*", "visit.tree", events),
        ["tree"],
        ["moment"],
        size_bound=2 * size_bound,
    )
    totals = tours.add(
        **{name: running_sum(F.col(name) * F.col("sign")) for name in metrics}
    )
    return totals.rows().filter("sign = 1").select("visit.commit_id", "visit", *metrics)
