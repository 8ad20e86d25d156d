"""The NumPy steps that tasks apply to Arrow batches of return vectors."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions travel with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The most numbers in any one matrix that a task works on.
_CHUNK_CELLS = 1 << 22


def to_matrix(vectors: pa.RecordBatch | pa.Table, days: np.ndarray) -> np.ndarray:
    """One row per vector and one column per day, with 0 where a symbol has no return."""
    rows = np.repeat(
        np.arange(len(vectors)), np.asarray(pc.list_value_length(vectors["days"]))
    )
    columns = np.searchsorted(days, np.asarray(pc.list_flatten(vectors["days"])))
    matrix = np.zeros((len(vectors), len(days)))
    matrix[rows, columns] = np.asarray(pc.list_flatten(vectors["returns"]))
    return matrix


def iter_matrix_chunks(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their matrices, which stay small however long the calendar is."""
    for batch in batches:
        for rows in _row_ranges(len(batch), len(days)):
            yield batch[rows], to_matrix(batch[rows], days)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each point to each centre, by subtraction, so that close vectors stay apart."""
    gaps = (points - centre for centre in centres)
    return np.stack([np.einsum("ij,ij->i", gap, gap) for gap in gaps], axis=1)


def exponential_draws(hashes: np.ndarray, turn: int) -> np.ndarray:
    """An exponentially distributed number for each 64-bit hash, another one in each `turn`."""
    mixed = hashes.view(np.uint64) * pow(0x9E3779B97F4A7C15, turn, 1 << 64)
    return -np.log(((mixed >> 12) + 0.5) / 2**52)


def top_k_dot_products(
    points: np.ndarray, others: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's `count` greatest dot products, as flat arrays of point, other and product."""
    count = min(count, len(others))
    best = np.empty((len(points), count), np.int64)
    products = np.empty((len(points), count))
    for rows in _row_ranges(len(points) if count else 0, len(others)):
        scores = points[rows] @ others.T
        best[rows] = np.argpartition(scores, -count, axis=1)[:, -count:]
        products[rows] = np.take_along_axis(scores, best[rows], axis=1)
    return np.repeat(np.arange(len(points)), count), best.ravel(), products.ravel()


def nearest_cells(points: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The `count` centres most like each point, best first.

    Products are compared to six decimals, and then by centre, so that a point gets the same cells
    in whichever batch it comes.
    """
    cells = np.empty((len(points), count), np.int64)
    for rows in _row_ranges(len(points), len(centres)):
        keys = np.rint(points[rows] @ centres.T * -1e6).astype(np.int64) * len(
            centres
        ) + np.arange(len(centres))
        cells[rows] = np.sort(
            np.partition(keys, count - 1, axis=1)[:, :count], axis=1
        ) % len(centres)
    return cells


def _row_ranges(rows: int, width: int) -> Iterator[slice]:
    step = max(1, _CHUNK_CELLS // max(1, width))
    return (slice(start, start + step) for start in range(0, rows, step))
