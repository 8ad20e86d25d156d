"""Label each group of duplicates with its smallest member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.components import relabel_by_component
from quotelake.operators.joins import join_lookup
from quotelake.storage import materialize


def with_component_representative(
    members: DataFrame, node_col: str, member_col: str, components: DataFrame
) -> DataFrame:
    """Add `first_member`: the minimum `member_col` among all rows whose `node_col` is in the same component."""
    min_per_node = (
        members.groupBy(node_col)
        .agg(F.min(member_col).alias("first_member"))
        .withColumn("component", F.col(node_col))
    )
    nodes = materialize(relabel_by_component(min_per_node, "component", components))
    min_per_component = nodes.groupBy("component").agg(
        F.min("first_member").alias("first_member")
    )
    representatives = join_lookup(
        nodes.drop("first_member"), min_per_component, ["component"]
    ).drop("component")
    return join_lookup(members, representatives, [node_col])
