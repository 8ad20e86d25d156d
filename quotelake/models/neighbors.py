"""Approximate nearest-neighbor search over symbol return vectors, avoiding an all-pairs comparison.

As in an inverted file (IVF) index, the vectors are clustered into about sqrt(n) cells and each symbol
probes only its nearest cells. The number of probes needed depends on the data, so it is estimated
first against the exact neighbors of a sample.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.models import kernels
from quotelake.models.vectors import ReturnVectors
from quotelake.operators.frames import create_local_dataframe
from quotelake.storage import materialize

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "symbol string, neighbor string, similarity double"
_MIN_CELL_SYMBOLS = 48
_TRAINING_ITERATIONS = 4
_RECALL_SAMPLE_SIZE = 512
_RECALL_SEARCH_DEPTH = 8


def nearest_symbols(
    vectors: ReturnVectors,
    count: int = 5,
    tolerance: float = 0.02,
    recall: float = 0.97,
    block_size: int = 8192,
) -> DataFrame:
    """Return (symbol, place, neighbor, similarity) for each symbol's top `count` neighbors, or all if fewer exist.

    Similarities are exact. Roughly a `recall` fraction of them are within `tolerance` of the true
    neighbor's similarity at the same rank. Regardless of cell skew, a task compares at most about
    `block_size` queries with `block_size` cell members.
    """
    if vectors.count < 2:
        return _top_k_neighbors(
            create_local_dataframe(vectors.rows.sparkSession, [], _PAIR_SCHEMA), count
        )
    num_cells = max(
        1,
        min(
            math.isqrt(vectors.count),
            vectors.count // max(_MIN_CELL_SYMBOLS, count + 1),
        ),
    )
    sample = vectors.sample(num_cells + _RECALL_SAMPLE_SIZE)
    centroids = fit_cell_centroids(
        vectors, sample[-num_cells:], min_members=min(count + 1, vectors.count)
    )
    num_probes = _estimate_num_probes(
        vectors, sample[:_RECALL_SAMPLE_SIZE], centroids, count, tolerance, recall
    )
    log.info(
        "each of %d symbols searches %d of %d cells",
        vectors.count,
        num_probes,
        len(centroids),
    )
    assigned_df = materialize(_with_probe_cells(vectors, centroids, num_probes))
    tiles_df = _salt_skewed_cells(
        _explode_members_and_queries(assigned_df, count), block_size
    )
    return _top_k_neighbors(_search_tiles(tiles_df, vectors.days, count), count)


def fit_cell_centroids(
    vectors: ReturnVectors, initial_centroids: np.ndarray, min_members: int
) -> np.ndarray:
    """Fit unit-norm centroids with spherical k-means and drop those with fewer than `min_members` vectors.

    At least one centroid remains if there is at most one initial centroid per `min_members` vectors.
    """
    centroids = initial_centroids

    def compute_cell_stats(matrix: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(centroids), matrix.shape[1] + 1))
        np.add.at(
            totals,
            kernels.nearest_cells(matrix, centroids, 1)[:, 0],
            np.insert(matrix, 0, 1, axis=1),
        )
        return totals

    for _ in range(_TRAINING_ITERATIONS):
        sums = centroids + vectors.total(compute_cell_stats)[:, 1:]
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny
        )
    return centroids[
        vectors.total(lambda matrix: compute_cell_stats(matrix)[:, 0]) >= min_members
    ]


def _estimate_num_probes(
    vectors: ReturnVectors,
    queries: np.ndarray,
    centroids: np.ndarray,
    count: int,
    tolerance: float,
    recall: float,
) -> int:
    """Return the minimum number of cells the sample `queries` must probe to reach `recall`, in a single pass."""
    if len(centroids) == 1:
        return 1
    days = vectors.days
    depth = min(count * _RECALL_SEARCH_DEPTH, vectors.count)

    def find_exact_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, matrix in kernels.iter_matrix_chunks(batches, days):
            query_idx, member_idx, similarity = kernels.top_k_dot_products(
                queries, matrix, depth
            )
            cell_ids = kernels.nearest_cells(matrix, centroids, 1)[:, 0]
            yield pa.record_batch(
                {
                    "test": query_idx,
                    "cell": cell_ids[member_idx],
                    "similarity": similarity,
                }
            )

    rank = F.row_number().over(
        Window.partitionBy("test").orderBy(F.desc("similarity"), "cell")
    )
    exact = (
        vectors.rows.mapInArrow(
            find_exact_neighbors, "test bigint, cell bigint, similarity double"
        )
        .withColumn("rank", rank)
        .filter(F.col("rank") <= depth)
        .toArrow()
        .sort_by([("test", "ascending"), ("rank", "ascending")])
    )
    # Skip each query's top match, which is the query itself.
    similarity, cell_ids = (
        exact[name].to_numpy().reshape(len(queries), depth)[:, 1:]
        for name in ("similarity", "cell")
    )
    cell_ranks = np.argsort(
        kernels.nearest_cells(queries, centroids, len(centroids)), axis=1
    )
    neighbor_cell_ranks = np.take_along_axis(cell_ranks, cell_ids, axis=1)
    for num_probes in range(1, len(centroids)):
        approx_similarity = -np.sort(
            np.where(neighbor_cell_ranks < num_probes, -similarity, np.inf), axis=1
        )
        if (
            np.mean(approx_similarity[:, :count] >= similarity[:, :count] - tolerance)
            >= recall
        ):
            return num_probes
    return len(centroids)


def _with_probe_cells(
    vectors: ReturnVectors, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add a `cells` column listing the cells each symbol probes, starting with its assigned cell."""
    days = vectors.days

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in kernels.iter_matrix_chunks(batches, days):
            cells = pa.FixedSizeListArray.from_arrays(
                kernels.nearest_cells(matrix, centroids, num_probes).ravel(), num_probes
            )
            yield batch.append_column("cells", cells.cast(pa.list_(pa.int64())))

    return vectors.rows.mapInArrow(
        assign_cells, f"{vectors.rows.schema.toDDL()}, cells array<bigint>"
    )


def _explode_members_and_queries(assigned_df: DataFrame, count: int) -> DataFrame:
    """Emit each vector as a member of its assigned `cell` and as a query in every cell it probes."""
    # Keep only `count` + 1 copies of identical vectors, which is enough to fill any symbol's top `count`.
    duplicate_rank = F.row_number().over(Window.partitionBy("shape").orderBy("symbol"))
    capped_df = assigned_df.withColumn("copy_no", duplicate_rank).filter(
        F.col("copy_no") <= count + 1
    )
    members_df = capped_df.withColumns(
        {"cell": F.get("cells", 0), "is_member": F.lit(True)}
    )
    queries_df = assigned_df.withColumn("cell", F.explode("cells")).withColumn(
        "is_member", F.lit(False)
    )
    columns = ["symbol", "days", "returns", "cell", "is_member"]
    return members_df.select(columns).union(queries_df.select(columns))


def _salt_skewed_cells(df: DataFrame, block_size: int) -> DataFrame:
    """Salt skewed cells by hashing members and queries into blocks and replicating rows for every block pair."""
    is_member = F.col("is_member")

    def get_block_count(is_member_side: Column) -> Column:
        return F.when(is_member_side, F.col("member_blocks")).otherwise(
            F.col("seeker_blocks")
        )

    block_counts_df = df.groupBy("cell").agg(
        (F.floor(F.count_if(is_member) / block_size) + 1).alias("member_blocks"),
        (F.floor(F.count_if(~is_member) / block_size) + 1).alias("seeker_blocks"),
    )
    own_block = F.pmod(F.xxhash64("symbol"), get_block_count(is_member))
    other_block = F.col("other_block")
    return (
        # Safe to broadcast: three numbers per centroid, and every task already holds the centroids.
        df.join(F.broadcast(block_counts_df), "cell")
        .withColumn(
            "other_block",
            F.explode(F.sequence(F.lit(0), get_block_count(~is_member) - 1)),
        )
        .withColumn("member_block", F.when(is_member, own_block).otherwise(other_block))
        .withColumn("seeker_block", F.when(is_member, other_block).otherwise(own_block))
    )


def _search_tiles(tiles_df: DataFrame, days: np.ndarray, count: int) -> DataFrame:
    """Return each query's top matches within each of its tiles (block pairs), excluding self-matches."""

    def search_tile(tile: pa.Table) -> pa.Table:
        is_member = tile["is_member"].to_numpy()
        members = tile.filter(is_member)
        queries = tile.filter(~is_member)
        query_idx, member_idx, similarity = kernels.top_k_dot_products(
            kernels.to_matrix(queries, days),
            kernels.to_matrix(members, days),
            count + 1,
        )
        symbol_columns = {
            "symbol": queries["symbol"].take(query_idx),
            "neighbor": members["symbol"].take(member_idx),
        }
        return pa.table({**symbol_columns, "similarity": similarity})

    pairs_df = tiles_df.groupBy("cell", "member_block", "seeker_block").applyInArrow(
        search_tile, _PAIR_SCHEMA
    )
    return pairs_df.filter("symbol != neighbor")


def _top_k_neighbors(pairs_df: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("similarity"), "neighbor")
    )
    return pairs_df.select(
        "symbol", rank.alias("place"), "neighbor", "similarity"
    ).filter(F.col("place") <= count)
