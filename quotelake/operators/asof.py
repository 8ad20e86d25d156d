"""As-of (point-in-time) join: look up the latest state of a key at a given time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ordered import MAX_GROUP_ROWS, OrderedGroups, forward_fill
from quotelake.storage import materialize_counted


def join_as_of(
    probes_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    probe_order: tuple[str, str],
    update_order: tuple[str, str],
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Join each probe row to its key's latest update at or before the probe time, dropping unmatched probes.

    Each order is a (time column, tiebreaker ID column) pair. Both sides are unioned into one timeline
    per key, so the cost scales with the sum of their row counts; a range join would scale with the product.
    """

    def to_events(df: DataFrame, order: tuple[str, str], side: str) -> DataFrame:
        return df.select(
            *keys,
            F.col(order[0]).alias("_time"),
            F.lit(side == "_probe").alias("_is_probe"),
            F.col(order[1]).alias("_id"),
            F.struct(*(name for name in df.columns if name not in keys)).alias(side),
        )

    events_df = to_events(probes_df, probe_order, "_probe").unionByName(
        to_events(updates_df, update_order, "_update"), allowMissingColumns=True
    )
    events_df, num_events = materialize_counted(events_df)
    return (
        OrderedGroups.of(
            events_df,
            keys,
            ["_time", "_is_probe", "_id"],
            size_bound=num_events,
            max_rows=max_rows,
        )
        .add(_known=forward_fill(F.col("_update")))
        .rows()
        .filter("_is_probe AND _known IS NOT NULL")
        .select(*keys, "_probe.*", "_known.*")
    )
