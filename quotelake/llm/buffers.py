"""Helpers for vectorized processing of Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum bytes of text a task processes at once, unless a single document is larger.
SHARD_BYTES = 1 << 22


def shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `shard_bytes` of `text`. An oversized document gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start_row = 0
        while start_row < len(batch):
            max_offset = (end_offsets[start_row - 1] if start_row else 0) + shard_bytes
            end_row = max(
                start_row + 1,
                int(np.searchsorted(end_offsets, max_offset, side="right")),
            )
            yield batch.slice(start_row, end_row - start_row)
            start_row = end_row


def concat_text_bytes(
    texts: pa.Array, prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each preceded by `prefix`, and return the bytes and len(texts) + 1 offsets."""
    texts = texts.cast(pa.large_binary())
    texts = pc.binary_join_element_wise(
        pa.scalar(prefix, texts.type), texts, pa.scalar(b"", texts.type)
    )
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Group values into `num_groups` lists. `group_ids` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge (left, right) pairs with vectorized union-find and return the smallest member of each index's set.

    Pass the previous result as `roots`, or `arange(n)` on the first call.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots
