"""K-means clustering of symbols by return similarity.

Spark ML's k-means depends on input partitioning and may leave clusters empty, so this implementation
samples initial centroids deterministically from all vectors and runs its own iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import QuoteLakeError
from quotelake.models import kernels
from quotelake.models.vectors import ReturnVectors
from quotelake.operators.frames import create_local_dataframe
from quotelake.storage import materialize

_SCHEMA = "symbol string, return_count bigint, cluster_no int, distance double"
_MAX_ITERATIONS = 200
_CONVERGENCE_FRACTION = 0.99
# Sums of multiples of this step are exact, so they do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-26
# Squared distances below this threshold are treated as rounding error.
_DISTANCE_TOLERANCE = 1e-13


def cluster_symbols(vectors: ReturnVectors, clusters: int = 8) -> DataFrame:
    """Return each symbol's cluster and its distance from that cluster's centroid.

    Clusters are non-empty and numbered in order of their minimum symbol. Iterates over all vectors
    until at least 99% of the symbols are nearest to their own cluster's centroid.
    """
    if not vectors.count:
        return create_local_dataframe(vectors.rows.sparkSession, [], _SCHEMA)
    centroids = _init_centroids(vectors, clusters)
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        sums, sizes, unchanged_count = _compute_cluster_stats(
            vectors, centroids, prev_centroids
        )
        if unchanged_count >= _CONVERGENCE_FRACTION * vectors.count:
            return _renumber_clusters(
                _assign_clusters(vectors, prev_centroids, centroids)
            )
        means = _update_centroids(sums, sizes, vectors)
        centroids, prev_centroids = means, centroids if sizes.all() else None
    raise QuoteLakeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _init_centroids(vectors: ReturnVectors, clusters: int) -> np.ndarray:
    """Choose up to `clusters` initial centroids with k-means++, limited by the number of distinct vectors.

    Each is sampled in proportion to its squared distance from the nearest existing centroid. This takes one
    pass: divide each squared distance by an exponential draw from the vector's hash and take the maximum.
    """
    centroids = vectors.sample(1)

    def score_candidates(matrix: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        min_sq_distances = kernels.squared_distances(matrix, centroids).min(axis=1)
        return (min_sq_distances - _DISTANCE_TOLERANCE) / kernels.exponential_draws(
            hashes, len(centroids)
        )

    while (
        len(centroids) < clusters
        and (next_centroid := vectors.best(score_candidates)) is not None
    ):
        centroids = np.vstack([centroids, next_centroid])
    return centroids


def _update_centroids(
    sums: np.ndarray, sizes: np.ndarray, vectors: ReturnVectors
) -> np.ndarray:
    """Compute cluster means, reinitializing each empty cluster to the vector farthest from its nearest centroid."""
    means = sums / np.maximum(sizes, 1)[:, None]
    has_centroid = sizes > 0
    for empty_cluster in np.flatnonzero(~has_centroid):
        means[empty_cluster] = vectors.best(
            lambda matrix, _: kernels.squared_distances(
                matrix, means[has_centroid]
            ).min(axis=1)
        )
        has_centroid[empty_cluster] = True
    return means


def _compute_cluster_stats(
    vectors: ReturnVectors, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute each cluster's vector sum and size, and the number of unchanged assignments, in one pass."""

    def aggregate_chunk(matrix: np.ndarray) -> np.ndarray:
        labels = kernels.squared_distances(matrix, centroids).argmin(axis=1)
        prev_labels = (
            -1
            if prev_centroids is None
            else kernels.squared_distances(matrix, prev_centroids).argmin(axis=1)
        )
        row_stats = np.column_stack(
            [
                np.rint(matrix / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
                np.ones(len(matrix)),
                labels == prev_labels,
            ]
        )
        return np.eye(len(centroids))[labels].T @ row_stats

    totals = vectors.total(aggregate_chunk)
    return totals[:, :-2], totals[:, -2], totals[:, -1].sum()


def _assign_clusters(
    vectors: ReturnVectors, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Assign vectors to the nearest centroid and compute distances to `means`, the means of the resulting clusters."""
    days = vectors.days

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in kernels.iter_matrix_chunks(batches, days):
            labels = kernels.squared_distances(matrix, centroids).argmin(axis=1)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "return_count": batch["days"].value_lengths().cast(pa.int64()),
                    "cluster_no": labels.astype(np.int32),
                    "distance": np.linalg.norm(matrix - means[labels], axis=1),
                }
            )

    return materialize(vectors.rows.mapInArrow(assign_labels, _SCHEMA))


def _renumber_clusters(assignments: DataFrame) -> DataFrame:
    min_symbols = (
        assignments.groupBy("cluster_no").agg(F.min("symbol").alias("symbol")).collect()
    )
    cluster_order = [
        row.cluster_no for row in sorted(min_symbols, key=lambda row: row.symbol)
    ]
    new_cluster_no = F.array_position(F.lit(cluster_order), F.col("cluster_no")) - 1
    return assignments.withColumn("cluster_no", new_cluster_no.cast("int"))
