"""Benchmark decontamination: find and remove benchmark text in the training corpus using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. This yields each suffix's longest exact
match, and all positions of the matches that are long enough. The search does not shuffle any text.

A training word outside the benchmark vocabulary cannot be part of a match, so it is encoded as the
same sentinel that ends a document. The benchmark is broadcast in size-limited blocks, with one pass
over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.buffers import (
    SHARD_BYTES,
    sizes_to_offsets,
    concat_text_bytes,
    group_into_lists,
    concat_ranges,
    shards,
    split_at_offsets,
)
from quotelake.llm.documents import KEY_TYPE, wrap_with_key, document_key, text_bytes
from quotelake.llm.suffix_array import QUERY_STOP, TEXT_STOP, SuffixArray
from quotelake.operators.joins import broadcast_if_small
from quotelake.storage import materialize

# Maximum bytes of benchmark text per broadcast, unless a single item is larger.
BLOCK_BYTES = 1 << 23

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array(
    [
        byte > 127 or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_word_in: int = 20,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Report each document's overlap with `benchmark`, a DataFrame of (item_id, text).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within an occurrence of a window. The result has `doc_id`, `n_words`,
    `n_hit`, `hit_words` (zero-based hit positions), `items` (ids of the items with a matching
    window, as sorted strings) and `contaminated` (at least one in `one_word_in` words is a hit).
    `longest_match` is the length in words of the longest match with a single item that starts at a
    window, and `longest_match_word` is its earliest start position. Both are null if there are no hits.

    Documents and items with null text or no words match nothing, and long texts are never truncated.
    Duplicate documents produce one row, and a null `doc_id` is reported as null. Items that share
    an id are listed once; an item with a null id produces hits but is not listed.
    An empty benchmark produces no hits. Other columns are ignored.
    """
    report = _report(docs, benchmark, window, one_word_in, block_bytes, shard_bytes)
    return report.select(
        "key.doc_id",
        "n_words",
        "n_hit",
        "hit_words",
        "items",
        "contaminated",
        "longest.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_word_in: int = 20
) -> DataFrame:
    """Drop the documents that `contamination_report` flags as contaminated, preserving all columns.

    Each row is evaluated on its own text, so null or reused ids have no effect and uncontaminated
    duplicates are kept. Only the benchmark's `text` column is read, and no item list is built.
    """
    benchmark_without_ids = benchmark.select(F.lit(None).alias("item_id"), "text")
    report = _report(
        docs, benchmark_without_ids, window, one_word_in, BLOCK_BYTES, SHARD_BYTES
    )
    contaminated_keys = materialize(report.filter("contaminated").select("key"))
    return (
        wrap_with_key(docs)
        .join(broadcast_if_small(contaminated_keys), "key", "left_anti")
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the longest run of words that each benchmark item shares with any document.

    Returns (item_id, length, item_word, doc_id, doc_word), with `item_id` as a string and zero-based
    word positions. Ties are broken by earliest position in the item, then smallest `doc_id` (nulls
    last), then earliest position in the document. Items with no matching words are omitted.
    """
    schema = "item_id string, length bigint, item_word bigint, doc_id bigint, doc_word bigint"
    matches = _search_shards(
        docs,
        benchmark,
        _find_longest_matches_in_shard,
        schema,
        block_bytes,
        shard_bytes,
    )
    sort_key = F.struct(
        -F.col("length"), "item_word", F.isnull("doc_id"), "doc_id", "doc_word"
    )
    best_match = F.min_by(
        F.struct("length", "item_word", "doc_id", "doc_word"), sort_key
    )
    return (
        matches.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def _report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    one_word_in: int,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    metric_fields = "n_words bigint, hit_words array<bigint>, items array<string>, longest bigint, word bigint"
    schema = f"key {KEY_TYPE}, {metric_fields}"
    hits = _search_shards(
        docs,
        benchmark,
        partial(_find_hits_in_shard, window=window),
        schema,
        block_bytes,
        shard_bytes,
    )
    match = F.struct(
        F.col("longest").alias("longest_match"),
        F.col("word").alias("longest_match_word"),
    )
    report = hits.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        _union_block_lists("hit_words"),
        _union_block_lists("items"),
        F.max_by(match, F.struct("longest", -F.col("word"))).alias("longest"),
    )
    n_hit = F.size("hit_words").cast("bigint")
    return report.withColumns(
        {
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (n_hit * one_word_in >= F.col("n_words")),
        }
    )


def _union_block_lists(column: str) -> Column:
    """Merge a document's arrays from all benchmark blocks into one sorted, deduplicated array."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
        column
    )


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as word ids and concatenated, each terminated by a sentinel."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_ids: np.ndarray, word_counts: np.ndarray, sentinel: int
    ) -> _EncodedTexts:
        return cls(
            np.insert(word_ids, np.cumsum(word_counts), sentinel),
            sizes_to_offsets(word_counts + 1),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of encoded benchmark items. A word's id is its one-based index in `vocabulary`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: _EncodedTexts
    index: SuffixArray

    @classmethod
    def of(cls, items: pa.Table) -> _BenchmarkBlock:
        words, word_counts = _tokenize_words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        texts = _EncodedTexts.of(
            encoded.indices.to_numpy() + 1, word_counts, QUERY_STOP
        )
        index = SuffixArray(np.where(texts.words == QUERY_STOP, TEXT_STOP, texts.words))
        return cls(items["item_id"].combine_chunks(), encoded.dictionary, texts, index)

    @property
    def suffixes(self) -> np.ndarray:
        return np.flatnonzero(self.items.words != QUERY_STOP)

    def numbered(self, texts: pa.Array) -> _EncodedTexts:
        words, word_counts = _tokenize_words(texts)
        word_ids = pc.add(pc.index_in(words, self.vocabulary), 1).fill_null(TEXT_STOP)
        return _EncodedTexts.of(word_ids.to_numpy(), word_counts, TEXT_STOP)


_ShardSearch = Callable[[_BenchmarkBlock, pa.RecordBatch], pa.RecordBatch]


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: _ShardSearch,
    schema: str,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Apply `search_fn` to every (benchmark block, document shard) pair and union the results."""

    def search_partition(
        broadcast_items: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = _BenchmarkBlock.of(broadcast_items.value)
        return (search_fn(block, shard) for shard in shards(batches, shard_bytes))

    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    block_results = []
    for items in _blocks(benchmark, block_bytes):
        broadcast_block = docs.sparkSession.sparkContext.broadcast(items)
        block_results.append(
            materialize(
                texts.mapInArrow(partial(search_partition, broadcast_block), schema)
            )
        )
        broadcast_block.unpersist()
    return reduce(DataFrame.union, block_results)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into blocks that each fit in `block_bytes` or hold a single item."""
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("string"), text_bytes().alias("text")
        ).distinct()
    )
    num_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        sizes = items.groupBy(block_id).agg(
            F.sum(F.length("text") + 1).alias("bytes"), F.count("*").alias("items")
        )
        largest_block_bytes = (
            sizes.filter("items > 1").agg(F.max("bytes")).first()[0] or 0
        )
        if largest_block_bytes <= block_bytes:
            return (items.filter(block_id == i).toArrow() for i in range(num_blocks))
        num_blocks = num_blocks * largest_block_bytes // block_bytes + 1


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in `texts` and the word count of each text."""
    data, offsets = concat_text_bytes(texts, b" ")
    is_word = _IS_WORD_BYTE[data]
    word_boundaries = np.flatnonzero(np.diff(is_word, append=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return split_at_offsets(
        _LOWERCASE_TABLE[data[is_word]], sizes_to_offsets(ends - starts)
    ), np.diff(np.searchsorted(starts, offsets))


def _find_hits_in_shard(
    block: _BenchmarkBlock, shard: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    docs, items, starts = block.numbered(shard["text"]), block.items, block.suffixes
    index = SuffixArray(docs.words)
    match_lengths, ranks = index.longest_matches(items.words, starts)
    min_lengths = np.minimum(items.sizes, window)[items.text_at(starts)]
    starts, min_lengths, ranks = (
        values[match_lengths >= min_lengths] for values in (starts, min_lengths, ranks)
    )
    lo, hi = index.occurrences(items.words, starts, min_lengths, ranks)

    # Identical windows share a suffix array range, so deduplicate the ranges to list each window's positions once.
    (lo, hi, lengths), window_ids = np.unique(
        np.stack([lo, hi, min_lengths]), axis=1, return_inverse=True
    )
    match_windows = np.repeat(np.arange(len(lo)), hi - lo)
    positions = index.order[concat_ranges(lo, hi - lo)]
    size = len(docs.words)
    hits = np.flatnonzero(
        np.cumsum(
            np.bincount(positions, minlength=size)
            - np.bincount(positions + lengths[match_windows], minlength=size)
        )
    )

    window_items = np.stack([window_ids.ravel(), items.text_at(starts)])
    has_id = np.asarray(block.item_ids.is_valid())[window_items[1]]
    doc_idx, item_idx = _join_on_shared_windows(
        np.stack([match_windows, docs.text_at(positions)]),
        window_items[:, has_id],
        len(lo),
    )
    hit_docs = docs.text_at(hits)
    return pa.record_batch(
        {
            "key": shard["key"],
            "n_words": docs.sizes,
            "hit_words": group_into_lists(
                pa.array(hits - docs.bounds[hit_docs]), hit_docs, len(shard)
            ),
            "items": group_into_lists(
                block.item_ids.take(item_idx), doc_idx, len(shard)
            ),
            **_find_longest_match_per_document(block, docs, np.unique(positions)),
        }
    )


def _join_on_shared_windows(
    window_docs: np.ndarray, window_items: np.ndarray, num_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join (window, document) and (window, item) pairs into distinct (document, item) pairs, sorted by document.

    Windows that occur in exactly the same set of items share one join key. The join cost of a preamble
    common to many items and documents is therefore proportional to the output size, regardless of its length.
    """
    window_ids, item_idx = np.ascontiguousarray(np.unique(window_items, axis=1))
    items_by_window = split_at_offsets(
        item_idx.view(np.uint8),
        np.searchsorted(window_ids, np.arange(num_windows + 1)) * item_idx.itemsize,
    )
    item_set_ids = items_by_window.dictionary_encode().indices.to_numpy()
    docs = _distinct(
        pa.table({"item_set": item_set_ids[window_docs[0]], "doc": window_docs[1]})
    )
    items = _distinct(
        pa.table({"item_set": item_set_ids[window_ids], "item": item_idx})
    )
    joined = docs.join(items, "item_set", join_type="inner", use_threads=False)
    pairs = _distinct(joined.select(["doc", "item"])).sort_by("doc")
    return pairs["doc"].to_numpy(), pairs["item"].to_numpy()


def _find_longest_match_per_document(
    block: _BenchmarkBlock, docs: _EncodedTexts, starts: np.ndarray
) -> dict[str, pa.Array]:
    """Return the length and word position of each document's longest match, given sorted window start positions."""
    lengths, _ = block.index.longest_matches(
        np.where(docs.words == TEXT_STOP, QUERY_STOP, docs.words), starts
    )
    order = np.argsort(-lengths, kind="stable")
    doc_idx, first_idx = np.unique(docs.text_at(starts[order]), return_index=True)
    longest, word_pos = np.zeros((2, len(docs.sizes)), np.int64)
    longest[doc_idx], word_pos[doc_idx] = (
        lengths[order[first_idx]],
        starts[order[first_idx]] - docs.bounds[doc_idx],
    )
    return {
        "longest": pa.array(longest, mask=longest == 0),
        "word": pa.array(word_pos, mask=longest == 0),
    }


def _find_longest_matches_in_shard(
    block: _BenchmarkBlock, shard: pa.RecordBatch
) -> pa.RecordBatch:
    shard = shard.take(pc.array_sort_indices(shard["key"].field("doc_id")))
    docs, items, starts = block.numbered(shard["text"]), block.items, block.suffixes
    index = SuffixArray(docs.words)
    match_lengths, ranks = index.longest_matches(items.words, starts)
    order = np.argsort(-match_lengths, kind="stable")[: np.count_nonzero(match_lengths)]
    item_idx, first_idx = np.unique(items.text_at(starts[order]), return_index=True)
    starts, match_lengths, ranks = (
        values[order[first_idx]] for values in (starts, match_lengths, ranks)
    )
    occurrences = zip(
        *index.occurrences(items.words, starts, match_lengths, ranks), strict=True
    )
    positions = np.array([index.order[lo:hi].min() for lo, hi in occurrences], np.int64)
    doc_idx = docs.text_at(positions)
    return pa.record_batch(
        {
            "item_id": block.item_ids.take(item_idx),
            "length": match_lengths,
            "item_word": starts - items.bounds[item_idx],
            "doc_id": shard["key"].field("doc_id").take(doc_idx),
            "doc_word": positions - docs.bounds[doc_idx],
        }
    )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
