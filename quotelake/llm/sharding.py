"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points on a ring of 64-bit hashes. A document is assigned to the first point after
its own hash. If that point's shard is full, it goes to the next point clockwise whose shard has spare
capacity. Adding a shard or documents therefore reassigns few documents, and no shard exceeds capacity.

All documents between two points share the same probe sequence, so overflow is computed from one count
per point. Each document's shard is then looked up from its position in ring order. Documents are
processed with built-in functions only.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.binding import with_columns_computed_once
from quotelake.llm.documents import text_bytes
from quotelake.llm.ranking import nested_literal, search_sorted_right, with_position
from quotelake.storage import materialize, release_materialized

# Capped because the ring is embedded in the query as a literal and one count is collected per point.
MAX_RING_POINTS = 1 << 20


class _ShardRun(NamedTuple):
    """A run of documents that are consecutive both in ring order and within one shard."""

    position: int
    shard: int
    slot: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    carry: Sequence[Column | str] = ("*",),
    key: Column | None = None,
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Return (row, shard, slot): each document's shard and its consecutive zero-based index in that shard.

    `row` is a struct of the passthrough columns in `carry` (all by default), which may have any names.
    The hash key is the text unless `key` is given. Documents with equal keys are adjacent, ordered by
    `doc_id`, and are split across shards only when a shard reaches capacity.

    Without `slack`, shard sizes differ by at most one. With it, a shard may exceed the mean size by that
    fraction, rounded up, and fewer documents are reassigned when the corpus or the ring changes.

    Every row gets its own slot, including duplicates and null ids. Null text is treated as empty.
    Empty input returns no rows, and small inputs may leave some shards empty.
    """
    if (
        min(num_shards, virtual_nodes) < 1
        or num_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"a ring needs 1 to {MAX_RING_POINTS} points, and the slack cannot be negative"
        )
    points, owners = zip(*_build_hash_ring(num_shards, virtual_nodes), strict=True)
    key_hash = F.xxhash64(text_bytes() if key is None else key)
    hashed_df = materialize(
        docs.select(key_hash.alias("spot"), "doc_id", F.struct(*carry).alias("row"))
    )

    # The last arc wraps around from the highest point to the lowest and belongs to the lowest point's shard.
    counts_by_arc = dict(
        hashed_df.groupBy(search_sorted_right(points, F.col("spot"))).count().collect()
    )
    arc_counts = [counts_by_arc.get(arc, 0) for arc in range(len(points) + 1)]
    runs = _assign_arcs_to_shards(
        arc_counts,
        owners,
        _compute_shard_capacities(sum(arc_counts), num_shards, slack),
    )

    ranked_df = with_position(hashed_df, ["spot", "doc_id"])
    release_materialized(hashed_df)
    lookup = nested_literal(
        [run._asdict() for run in runs],
        "array<struct<position: bigint, shard: int, slot: bigint>>",
    )
    run = F.get(
        lookup,
        search_sorted_right([run.position for run in runs], F.col("position")) - 1,
    )
    slot = F.col("run.slot") + F.col("position") - F.col("run.position")
    return with_columns_computed_once(ranked_df, run=run).select(
        "row", "run.shard", slot.alias("slot")
    )


def write_shards(assigned_df: DataFrame, uri: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Multiple tasks can write one shard. Reading its files in name order yields the documents in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(uri)


def _build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (point, shard) pairs in clockwise order. A shard's points do not depend on the number of shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def _compute_shard_capacities(
    num_docs: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil(num_docs * (1 + slack) / num_shards)] * num_shards
    return [
        num_docs // num_shards + (shard < num_docs % num_shards)
        for shard in range(num_shards)
    ]


def _assign_arcs_to_shards(
    counts: Sequence[int], owners: Sequence[int], capacities: Sequence[int]
) -> list[_ShardRun]:
    """Assign each arc's documents to shards and return the resulting runs in ring order.

    Every arc is assigned to its own point first. Overflow then advances one point at a time, so a
    document is never displaced from its primary shard by another shard's overflow.
    """
    loads, runs = [0] * len(capacities), []
    pending = list(
        zip(range(len(counts)), accumulate(counts, initial=0), counts, strict=False)
    )
    while pending:
        overflow = []
        for point, position, count in pending:
            shard = owners[point % len(owners)]
            if num_assigned := min(count, capacities[shard] - loads[shard]):
                runs.append(_ShardRun(position, shard, loads[shard]))
                loads[shard] += num_assigned
            if num_assigned < count:
                overflow.append(
                    (point + 1, position + num_assigned, count - num_assigned)
                )
        pending = overflow
    return sorted(runs)
