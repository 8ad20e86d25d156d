"""Pack document pieces into training sequences by solving a cutting-stock problem.

Spark computes a histogram of piece lengths, whose size is bounded by the sequence length. The solver
turns it into packing patterns: combinations of lengths that fill a sequence. Spark then ranks the
pieces by length and maps each rank to a sequence. Only identifiers and lengths are sorted; the tokens
are joined back at the end.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.binding import with_columns_computed_once
from quotelake.llm.cutting_stock import (
    solve_cutting_stock,
    compute_demand,
    plan_extra_splits,
)
from quotelake.llm.ranking import (
    nested_literal,
    search_sorted_right,
    integer_divide,
    with_position,
)
from quotelake.storage import materialize

_ID_BYTES = 4


class _PlacementRun(NamedTuple):
    """Same-size pieces starting at rank `position`, assigned to consecutive sequences `per_sequence` at a time."""

    position: int
    sequence_id: int
    per_sequence: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    carry: Callable[[Column], Column] | None = None,
    max_padding: float = 0.01,
    max_buckets: int = 512,
) -> DataFrame:
    """Assign each (doc_id, start, length, ids) piece a `sequence_id` and an `offset` in that sequence.

    A sequence holds at most `capacity` contiguous tokens, and sequence ids start at 0. Pieces are split
    only if the padding fraction would otherwise exceed `max_padding`, in which case the worst-fitting
    lengths are split. For planning, lengths are rounded up into at most `max_buckets` size buckets,
    which by default wastes half a token per piece on average.

    Every token is placed exactly once, including those of duplicate rows and rows with null ids. Pieces
    of the same size are assigned in (`doc_id`, `start`) order. All columns are preserved, but existing
    `sequence_id` and `offset` columns are overwritten. Pass `carry` to project each piece's struct down
    to the required fields before the tokens are shuffled. Empty input returns no rows. Raises
    ValueError if a length is null or not between 1 and `capacity`.
    """
    bucket_width = next(
        width
        for width in range(-(-capacity // max_buckets), capacity + 1)
        if capacity % width == 0
    )
    size = F.when(
        F.col("length").between(1, capacity),
        integer_divide(F.col("length") + bucket_width - 1, bucket_width),
    )
    indexed_columns = [
        F.monotonically_increasing_id().alias("whole"),
        size.alias("size"),
        F.struct("*").alias("row"),
    ]
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").select(indexed_columns)
    )
    histogram = dict(indexed_df.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    split_plan = plan_extra_splits(histogram, capacity // bucket_width, max_padding)
    split_df = _split_into_parts(indexed_df, split_plan, bucket_width)
    placements_df = _assign_sequence_offsets(
        split_df.drop("row", "skipped"),
        _build_placement_runs(
            solve_cutting_stock(
                *compute_demand(histogram, split_plan), capacity // bucket_width
            )
        ),
    )

    offset_bytes, length_bytes = (
        (F.col(name) * _ID_BYTES).cast("int") for name in ("skipped", "length")
    )
    token_ids = F.substring("row.ids", offset_bytes + 1, length_bytes)
    row = (
        F.col("row")
        .withField("start", F.col("start"))
        .withField("length", F.col("length"))
        .withField("ids", token_ids)
    )
    payload_df = split_df.select("piece", (carry(row) if carry else row).alias("row"))
    return payload_df.join(placements_df, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def build_training_sequences(
    packed_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: (sequence_id, length, ids, pieces).

    `ids` is padded to `capacity`, unless the unpadded `length` is a power of two. `pieces`
    lists (offset, length, doc_id, start), which can be used to build attention masks.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        token_ids,
        (padded_length * _ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences_df.select(
        "sequence_id", "length", padded_ids.alias("ids"), piece_metadata.alias("pieces")
    )


def _split_into_parts(
    indexed_df: DataFrame, split_plan: dict[int, list[int]], bucket_width: int
) -> DataFrame:
    """Explode each `row` into its planned parts, keyed by `piece`, with `skipped` as the token offset in `row`."""
    parts_by_size = [
        [
            {"size": part_size, "skipped": sum(part_sizes[:index]) * bucket_width}
            for index, part_size in enumerate(part_sizes)
        ]
        for part_sizes in (
            split_plan.get(size, []) for size in range(max(split_plan, default=0) + 1)
        )
    ]
    parts_lookup = nested_literal(
        parts_by_size, "array<array<struct<size: bigint, skipped: bigint>>>"
    )
    exploded_df = indexed_df.select(
        "whole", "row", F.inline_outer(F.get(parts_lookup, F.col("size").cast("int")))
    )
    return exploded_df.select(
        F.struct("whole", "skipped").alias("piece"),
        "row.doc_id",
        (F.col("row.start") + F.col("skipped")).alias("start"),
        F.least(
            F.col("size") * bucket_width, F.col("row.length") - F.col("skipped")
        ).alias("length"),
        "size",
        "skipped",
        "row",
    )


def _assign_sequence_offsets(
    pieces: DataFrame, runs: Sequence[_PlacementRun]
) -> DataFrame:
    """Return (piece, sequence_id, offset), placing the longest piece first in each sequence."""
    fields = "position: bigint, sequence_id: bigint, per_sequence: bigint"
    run_lookup = nested_literal(
        [run._asdict() for run in runs], f"array<struct<{fields}>>"
    )
    run = F.get(
        run_lookup,
        search_sorted_right([run.position for run in runs], F.col("position")) - 1,
    )
    ranked_df = with_columns_computed_once(
        with_position(pieces, ["size", "doc_id", "start", "piece"]), run=run
    )
    sequence_id = F.col("run.sequence_id") + integer_divide(
        F.col("position") - F.col("run.position"), F.col("run.per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("position"))
    )
    placements_df = ranked_df.withColumn("sequence_id", sequence_id).withColumn(
        "offset", cumulative_length - F.col("length")
    )
    return materialize(placements_df.select("piece", "sequence_id", "offset"))


def _build_placement_runs(
    plan: Sequence[tuple[np.ndarray, int]],
) -> list[_PlacementRun]:
    """Allocate each size's rank range to the patterns that use that size, in ascending size order."""
    first_sequence_ids = accumulate((count for _, count in plan), initial=0)
    allocations = sorted(
        (int(size), first_sequence_id, int(pattern[size]), count)
        for (pattern, count), first_sequence_id in zip(
            plan, first_sequence_ids, strict=False
        )
        for size in np.flatnonzero(pattern)
    )
    runs, position = [], 0
    for _, first_sequence_id, per_sequence, count in allocations:
        runs.append(_PlacementRun(position, first_sequence_id, per_sequence))
        position += per_sequence * count
    return runs
