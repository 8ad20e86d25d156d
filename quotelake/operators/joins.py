"""Skew-tolerant joins that check a side's row count before broadcasting it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.storage import materialize_counted

# A million keys take well under 100 MB in a broadcast.
MAX_BROADCAST_KEYS = 1_000_000

# Allows for five standard errors in the approx_count_distinct estimate.
_SKETCH_MARGIN = 1.25


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table that has one row per join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    step relies on the output partitioning. An aggregation on the same keys, before or after the
    join, would prevent that. Null-safe join keys force a separate shuffle for the join.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def anti_join_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`. Existing keys are deduplicated before the shuffle."""
    return rows.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")


def broadcast_if_small(wanted: DataFrame) -> DataFrame:
    """Count a DataFrame of keys and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Spark estimates an exploded DataFrame's size from its source files. Without a hint, it would
    broadcast the millions of keys that a few kilobytes of backfill requests can expand to.
    """
    return (
        F.broadcast(wanted)
        if wanted.count() <= MAX_BROADCAST_KEYS
        else wanted.hint("merge")
    )


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the `rows` whose key is in `wanted`, without shuffling `rows`.

    Unmatched rows are dropped only if the distinct keys are few enough to broadcast. If the approximate
    count is well over the limit, the keys are never deduplicated, since one task might have to hold them all.
    """
    wanted = wanted.select(*keys)
    if (num_keys := wanted.count()) > MAX_BROADCAST_KEYS:
        if (
            wanted.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
            > _SKETCH_MARGIN * MAX_BROADCAST_KEYS
        ):
            return rows
        wanted, num_keys = materialize_counted(wanted.distinct())
    return (
        rows.join(F.broadcast(wanted), list(keys), "left_semi")
        if num_keys <= MAX_BROADCAST_KEYS
        else rows
    )
