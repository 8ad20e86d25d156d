"""A hierarchical index of 64-bit fingerprints in Gray code order, for Hamming distance self-joins.

When sorted by Gray rank, adjacent fingerprints share most of their leading bits. Each index node covers
a contiguous range and stores a `mask` of the bits common to that range and a `pattern` of their values.
The bits where both masks are set and the patterns differ give a lower bound on the Hamming distance
between two nodes, and that bound never decreases at deeper levels. The search traverses pairs of nodes
top-down and prunes a pair, along with its subtrees, as soon as the bound exceeds the maximum distance.

The upper levels are DataFrames traversed with joins. Leaves have a fixed size regardless of the
fingerprint distribution, and a single task traverses the levels within each pair of leaves.

By the pigeonhole principle, two fingerprints within distance d match exactly on one of d + 1 bands of
`stretch` bits. The index stores each fingerprint once per band (the `turn` column), rotated so that the
band is the prefix, and requires an exact match on it. Each node then has only a few candidate nodes at
any index size, and the search remains exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.buffers import merge_sets
from quotelake.llm.ranking import integer_divide, with_position
from quotelake.storage import materialize, materialize_counted, release_materialized

LEAF_SIZE = 1024

# Fan-out above the leaves, fan-out within a leaf, and the number of node pairs a task expands per batch.
_UPPER_FAN_OUT = 16
_LOWER_FAN_OUT = 4
_PAIRS_AT_ONCE = 1 << 14


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return `fingerprint` edges (left, right) with the same connected components as all near-duplicate pairs.

    Near-duplicates have a Hamming distance of at most `max_distance`. Only a spanning forest is
    returned for each pair of leaves, so dense clusters produce few edges.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    band_width = 64 // (max_distance + 1)
    distinct, count = materialize_counted(fingerprints.select("fingerprint").distinct())
    leaves = materialize(
        _build_leaves(distinct, count, max_distance + 1, band_width, leaf_size)
    )
    release_materialized(distinct)

    leaves_per_node = 1
    while leaves_per_node * leaf_size < count:
        leaves_per_node *= _UPPER_FAN_OUT
    pairs = leaves.filter("node = 0").select(
        "turn", F.col("node").alias("left"), F.col("node").alias("right")
    )
    while leaves_per_node > 1:
        leaves_per_node //= _UPPER_FAN_OUT
        pairs = _expand_candidate_pairs(
            pairs, _build_index_level(leaves, leaves_per_node), max_distance, band_width
        )

    for side in ("left", "right"):
        codes = leaves.select(
            "turn", F.col("node").alias(side), F.col("codes").alias(f"{side}_codes")
        )
        pairs = pairs.join(codes.hint("merge"), ["turn", side])
    return pairs.mapInArrow(
        partial(_find_leaf_edges, max_distance, band_width), "left bigint, right bigint"
    )


def gray_rank(code: Column) -> Column:
    """Return the position of a 64-bit code in the reflected Gray code sequence."""
    shifts = F.array(*(F.lit(1 << step) for step in range(6)))
    return F.aggregate(
        shifts,
        code,
        lambda rank, shift: rank.bitwiseXOR(
            F.call_function("shiftrightunsigned", rank, shift)
        ),
    )


def _build_leaves(
    fingerprints: DataFrame, count: int, num_bands: int, stretch: int, leaf_size: int
) -> DataFrame:
    """Return (turn, node, codes, in_all, in_any): each leaf's codes in Gray order, with their bitwise AND and OR."""
    value = F.col("fingerprint")
    shift = F.col("turn") * stretch
    rotated = F.call_function("shiftleft", value, shift).bitwiseOR(
        F.call_function("shiftrightunsigned", value, 64 - shift)
    )
    codes = fingerprints.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    )
    ranked = codes.select("turn", rotated.alias("code")).withColumn(
        "rank", gray_rank(F.col("code"))
    )
    node = integer_divide(
        F.col("position") - F.col("turn").cast("bigint") * count, leaf_size
    )
    return (
        with_position(ranked, ["turn", "rank"])
        .groupBy("turn", node.alias("node"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "code")))["code"].alias(
                "codes"
            ),
            F.bit_and("code").alias("in_all"),
            F.bit_or("code").alias("in_any"),
        )
    )


def _build_index_level(leaves: DataFrame, leaves_per_node: int) -> DataFrame:
    """Aggregate the leaves into one index level of (turn, node, mask, pattern)."""
    return leaves.groupBy(
        "turn", integer_divide(F.col("node"), leaves_per_node).alias("node")
    ).agg(
        F.bitwise_not(F.bit_and("in_all").bitwiseXOR(F.bit_or("in_any"))).alias("mask"),
        F.bit_and("in_all").alias("pattern"),
    )


def _expand_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int, stretch: int
) -> DataFrame:
    """Expand node pairs into child pairs, pruning those that cannot contain near-duplicates."""
    for side in ("left", "right"):
        parent = integer_divide(F.col("node"), _UPPER_FAN_OUT).alias(side)
        children = nodes.select(
            "turn", parent, F.struct("node", "mask", "pattern").alias(f"{side}_child")
        )
        pairs = pairs.join(children, ["turn", side])
    left = F.col("left_child")
    right = F.col("right_child")
    diff_bits = (
        left["pattern"]
        .bitwiseXOR(right["pattern"])
        .bitwiseAND(left["mask"])
        .bitwiseAND(right["mask"])
    )
    is_candidate = (F.bit_count(diff_bits) <= max_distance) & (
        F.shiftrightunsigned(diff_bits, 64 - stretch) == 0
    )
    candidates = pairs.filter((left["node"] <= right["node"]) & is_candidate)
    return candidates.select(
        "turn", left["node"].alias("left"), right["node"].alias("right")
    )


def _find_leaf_edges(
    max_distance: int, stretch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.uint64)]
        for band, *leaves in zip(
            batch["turn"].to_pylist(),
            batch["left_codes"],
            batch["right_codes"],
            strict=True,
        ):
            left, right = (leaf.values.to_numpy().view(np.uint64) for leaf in leaves)
            codes = left if left[0] == right[0] else np.concatenate([left, right])
            roots = np.arange(len(codes))
            for left_idx, right_idx in _find_close_pairs(
                left, right, max_distance, stretch
            ):
                roots = merge_sets(roots, left_idx, right_idx + len(codes) - len(right))
            non_roots = np.flatnonzero(roots != np.arange(len(codes)))
            endpoints = np.stack([codes[non_roots], codes[roots[non_roots]]])
            shift = band * stretch
            edges.append(endpoints >> shift | endpoints << (64 - shift) % 64)
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1).view(np.int64)), names=["left", "right"]
        )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, stretch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the near-duplicate codes in two leaves."""
    height = 0
    while _LOWER_FAN_OUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_leaf_levels(left, height)
    right_levels = _build_leaf_levels(right, height)
    left_offsets, right_offsets = np.divmod(
        np.arange(_LOWER_FAN_OUT**2), _LOWER_FAN_OUT
    )
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        in_bounds = (left_idx < len(left_masks)) & (right_idx < len(right_masks))
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        diff_bits = (
            (left_patterns[left_idx] ^ right_patterns[right_idx])
            & left_masks[left_idx]
            & right_masks[right_idx]
        )
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits >> 64 - stretch == 0
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if level == 0:
            yield left_idx, right_idx
            continue
        for start in range(0, len(left_idx), _PAIRS_AT_ONCE):
            batch = slice(start, start + _PAIRS_AT_ONCE)
            left_children = left_idx[batch, None] * _LOWER_FAN_OUT + left_offsets
            right_children = right_idx[batch, None] * _LOWER_FAN_OUT + right_offsets
            stack.append((level - 1, left_children.ravel(), right_children.ravel()))


def _build_leaf_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (masks, patterns) of each level within a leaf, from the individual codes up to the root."""
    and_bits, or_bits, levels = codes, codes, []
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        starts = np.arange(0, len(and_bits), _LOWER_FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
    return levels
