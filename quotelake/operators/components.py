"""Distributed connected components, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import join_lookup
from quotelake.storage import materialize, materialize_counted, release_materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected, directly or transitively, to a smaller node.

    `edges_df` has two columns of the same sortable type. Direction, duplicates, self-loops and edges
    with a null endpoint are ignored. A component's ID is its smallest node, which has no output row.

    Each iteration hooks every node onto its smallest neighbor, compresses the paths of the resulting
    trees and contracts each tree into its root. Two iterations at least halve the node count, and a
    clique of any size collapses in one. Adjacency lists are never collected: a high-degree node costs
    a partial aggregation and a join that AQE can split. Every iteration is materialized.
    """
    edges_df, num_edges = materialize_counted(_normalize_edges(edges_df))
    components_df = edges_df.toDF("node", "component").limit(0)
    while num_edges:
        roots_df = _compress_paths(
            edges_df.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("component")
            )
        )
        contracted_df = relabel_by_component(
            relabel_by_component(edges_df, "high", roots_df), "low", roots_df
        )
        merged_df = relabel_by_component(
            components_df, "component", roots_df
        ).unionByName(roots_df.select("node", "component"))
        previous_dfs = (edges_df, components_df, roots_df)
        (edges_df, num_edges), components_df = materialize_counted(
            _normalize_edges(contracted_df)
        ), materialize(merged_df)
        release_materialized(*previous_dfs)
    return components_df


def relabel_by_component(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its component ID, leaving unmatched nodes unchanged."""
    lookup_df = components_df.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    return (
        join_lookup(df, lookup_df, [column])
        .withColumn(column, F.coalesce("_component", column))
        .drop("_component")
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("one", "other").filter("one != other")
    return pairs_df.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    ).distinct()


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, which halves the tree depth in each iteration."""
    parents_df, num_changed = materialize_counted(parents_df)
    while num_changed:
        previous_df = parents_df
        updated_df = relabel_by_component(
            parents_df.withColumn("before", F.col("component")), "component", parents_df
        )
        parents_df, num_changed = materialize_counted(
            updated_df, F.col("component") != F.col("before")
        )
        release_materialized(previous_df)
    return parents_df
