"""Substring deduplication using content-defined chunking.

A rolling Gear hash is computed over each text's bytes. In every window of `span` consecutive words,
a chunk boundary is placed before the word with the minimum hash. Boundaries depend only on local
content, so an insertion does not affect distant ones and a repeated passage is chunked the same way
at any position. A chunk is a duplicate if its digest occurs earlier in the corpus, and long runs of
duplicate chunks are removed.

Using the minimum hash instead of a threshold caps chunks at `span` words. This gives a deterministic
rather than probabilistic guarantee: a repeated passage of 3 * span + 8 words (50 by default) always
contains a run of more than `span` words in shared chunks.

Chinese, Japanese and minified text have long sequences without whitespace. The hash splits these at
character boundaries into segments that are treated as words when choosing chunk boundaries. A run of
duplicates qualifies for removal by word count or byte length, so a repeated passage of
48 * span + 128 bytes (800 by default) without whitespace always contains a qualifying run.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.binding import let, with_columns_computed_once
from quotelake.llm.buffers import concat_text_bytes, concat_ranges, shards
from quotelake.llm.documents import (
    wrap_with_key,
    document_key,
    text_bytes,
    unwrap_with_text,
)
from quotelake.storage import materialize

# Rolling hash window in bytes. It equals the hash width in bits because the hash shifts one bit per byte.
_HASH_BYTES = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# Words longer than _LONGEST_WORD bytes are split so that a segment starts in every window of _PIECE_BYTES bytes.
_LONGEST_WORD, _PIECE_BYTES = 64, 16


def find_repeated_spans(docs: DataFrame, span: int = 14) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed byte ranges.

    The output has `doc_id`, the remaining `text`, `removed_bytes` and `removed`, a list of [start, end)
    UTF-8 byte offsets into the original text. The first occurrence is kept, ordered by `doc_id` (nulls
    last) and then by position. A run is removed if it exceeds `span` words or 16 * `span` bytes; some
    text remains at each end of a passage. Words are delimited by ASCII whitespace or control
    characters and must match exactly. Multibyte characters are never split.

    Returns one row per input row. Null text stays null, text may become empty, and documents are
    chunked in full regardless of length. Rows with the same ID and text count as one document rather
    than as duplicates, and get the same result. Other columns are ignored.
    """
    annotated_docs = _with_removals(docs, span)
    removed_spans = F.coalesce("removed", F.array())
    return annotated_docs.select(
        "row.doc_id",
        F.coalesce("rest", "row.text").alias("text"),
        F.aggregate(
            removed_spans, F.lit(0), lambda acc, x: acc + x.end - x.start
        ).alias("removed_bytes"),
        removed_spans.alias("removed"),
    )


def remove_repeated_spans(docs: DataFrame, span: int = 14) -> DataFrame:
    """Deduplicate text as in `find_repeated_spans`, preserving all rows and columns."""
    return unwrap_with_text(_with_removals(docs, span), F.col("rest"))


def _with_removals(docs: DataFrame, span: int) -> DataFrame:
    """Return wrapped documents with `removed` spans and remaining text (`rest`), both null if nothing is removed."""
    if span < 1:
        raise ValueError("a chunk needs room for at least one word")
    keyed_docs = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    texts = keyed_docs.select("key.doc_id", "key.text_hash", "text")
    schema = "doc_id bigint, text_hash bigint, digest bigint, start int, end int, words int, is_repeat boolean"
    runs = _merge_duplicate_spans(
        _find_duplicate_chunks(
            texts.mapInArrow(partial(_chunk_documents, span=span), schema)
        ),
        span,
    )
    key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash").alias(
        "key"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    removals = runs.groupBy("doc_id", "text_hash").agg(sorted_spans.alias("removed"))
    annotated_docs = wrap_with_key(docs).join(
        materialize(removals.select(key, "removed")), "key", "left"
    )
    return with_columns_computed_once(
        annotated_docs,
        rest=F.when(
            F.col("removed").isNotNull(),
            _remove_spans(F.col("row.text"), F.col("removed")),
        ),
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks whose digest occurs earlier in the corpus.

    Duplicates within a shard are already flagged and are partitioned by position to avoid skew.
    Each digest's window therefore holds at most one chunk per shard, however frequent the digest is.
    """
    position_hash = F.when(
        F.col("is_repeat"), F.xxhash64("doc_id", "text_hash", "start")
    )
    digest_window = Window.partitionBy("group").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "start"
    )
    grouped = chunks.withColumn("group", F.coalesce(position_hash, "digest")).drop(
        "digest"
    )
    ranked = grouped.withColumn("rank", F.rank().over(digest_window))
    return ranked.filter("is_repeat OR rank > 1").select(
        "doc_id", "text_hash", "start", "end", "words"
    )


def _merge_duplicate_spans(duplicate_chunks: DataFrame, span: int) -> DataFrame:
    """Merge adjacent duplicate chunks and keep runs above the word or byte threshold, in a single shuffle."""
    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    distinct_chunks = duplicate_chunks.repartition("doc_id", "text_hash").distinct()
    with_run_starts = distinct_chunks.withColumn(
        "starts_run", ~F.col("start").eqNullSafe(F.lag("end").over(doc_window))
    )
    with_run_ids = with_run_starts.withColumn(
        "run", F.count_if("starts_run").over(doc_window)
    )
    runs = with_run_ids.groupBy("doc_id", "text_hash", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("words").alias("words"),
    )
    return runs.filter(
        (F.col("words") > span) | (F.col("end") - F.col("start") > span * _PIECE_BYTES)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_remaining_text(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(let(text.cast("binary"), extract_remaining_text), "")


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Chunk each shard's distinct documents and flag chunks whose digest occurs earlier in the shard."""
    for shard in shards(batches):
        indexed_keys = (
            pa.table(shard)
            .select(["doc_id", "text_hash"])
            .append_column("row", pa.array(np.arange(len(shard))))
        )
        distinct_keys = indexed_keys.group_by(
            ["doc_id", "text_hash"], use_threads=False
        ).aggregate([("row", "min")])
        sorted_keys = distinct_keys.sort_by(
            [("doc_id", "ascending"), ("text_hash", "ascending")]
        )
        shard = shard.take(sorted_keys["row_min"].to_numpy())
        doc_indices, chunk_columns = _split_into_chunks(shard["text"], span)
        is_repeat = np.ones(len(doc_indices), bool)
        is_repeat[np.unique(chunk_columns["digest"], return_index=True)[1]] = False
        key_columns = {
            name: shard[name].take(doc_indices) for name in ("doc_id", "text_hash")
        }
        yield pa.record_batch(key_columns | chunk_columns | {"is_repeat": is_repeat})


def _split_into_chunks(
    texts: pa.Array, span: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each chunk's document index, plus columns for its digest, start, end and word count."""
    data, doc_offsets = concat_text_bytes(texts, b" " * _HASH_BYTES)
    word_boundaries = np.flatnonzero(np.diff(data > 32, append=False)) + 1
    word_starts = word_boundaries[::2]
    rolling_hashes = _gear_hashes(data)
    split_offsets = _find_long_word_splits(
        data, rolling_hashes, word_starts, word_boundaries[1::2]
    )
    insert_indices = np.searchsorted(word_starts, split_offsets)
    segment_starts = np.insert(word_starts, insert_indices, split_offsets)
    is_word_start = np.insert(np.ones(len(word_starts), np.int32), insert_indices, 0)
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(segment_starts, doc_offsets))
    )
    hashes = rolling_hashes[segment_starts - 1]

    is_boundary = np.diff(doc_indices, prepend=-1) != 0
    min_indices = _sliding_argmin(hashes, span)
    is_boundary[
        min_indices[doc_indices[: len(min_indices)] == doc_indices[span - 1 :]]
    ] = True
    boundary_indices = np.flatnonzero(is_boundary)
    doc_indices = doc_indices[boundary_indices]
    starts = segment_starts[boundary_indices]
    ends = np.minimum(np.append(starts[1:], len(data)), doc_offsets[doc_indices + 1])

    # Seed each digest with its boundary hash so one- or two-word chunks match only with the same preceding context.
    chunks = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    digests = np.fromiter(
        map(xxhash.xxh64_intdigest, chunks, hashes[boundary_indices].tolist()),
        np.uint64,
        len(boundary_indices),
    )
    text_starts = doc_offsets[doc_indices] + _HASH_BYTES
    columns = {
        "start": starts - text_starts,
        "end": ends - text_starts,
        "words": np.add.reduceat(is_word_start, boundary_indices),
    }
    return doc_indices, {"digest": digests.view(np.int64)} | {
        name: values.astype(np.int32) for name, values in columns.items()
    }


def _find_long_word_splits(
    data: np.ndarray, rolling_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return split offsets in long words: the minimum-hash character boundary in each `_PIECE_BYTES`-byte window."""
    long_word_indices = np.flatnonzero(ends - starts > _LONGEST_WORD)
    offsets = concat_ranges(
        starts[long_word_indices] + 1,
        ends[long_word_indices] - starts[long_word_indices] - 1,
    )
    is_continuation_byte = data[offsets] >> 6 == 0b10
    min_indices = _sliding_argmin(
        rolling_hashes[offsets - 1]
        | is_continuation_byte.astype(np.int32) << _HASH_BYTES,
        _PIECE_BYTES,
    )
    is_within_word = (
        offsets[_PIECE_BYTES - 1 :] - offsets[: len(min_indices)] == _PIECE_BYTES - 1
    )
    is_segment_start = np.zeros(len(offsets), bool)
    is_segment_start[min_indices[is_within_word]] = True
    return offsets[is_segment_start]


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at every byte, doubling the window in each vectorized pass."""
    hashes, current_width = _GEAR_TABLE[data], 1
    while current_width < _HASH_BYTES:
        hashes[current_width:] += hashes[:-current_width] << current_width
        current_width *= 2
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` values."""
    packed_mins = values.astype(np.int64) << 32 | np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        current_width = current_width + step
    return packed_mins & 0xFFFFFFFF
