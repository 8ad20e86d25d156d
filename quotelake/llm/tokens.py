"""Tokenize documents and split them into pieces that fit in a training sequence.

The `tokenizers` library is the reference for token ids. For plain byte-level BPE, `tiktoken` produces
the same ids from the same vocabulary three times as fast, so it is used wherever it is safe.
"""

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm.buffers import (
    sizes_to_offsets,
    concat_ranges,
    shards,
    split_at_offsets,
)

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in the vocabulary.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = [byte for byte in range(33, 256) if chr(byte).isprintable()]

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_RUN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id` and return pieces as (doc_id, start, length, doc_tokens, ids).

    Documents are split only every `max_length` tokens, so one that fits in a sequence stays intact.
    `start` is the piece's token offset in the document, and `ids` holds its token ids as
    little-endian unsigned 32-bit integers. `tokenizer_file` is in the `tokenizers` library format
    and is read only on the driver. No other special tokens are added.

    Null or empty text produces only `eos_id`. Every row is treated as a document, including
    duplicates and null ids, and texts are never truncated. Other columns are ignored.
    """
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (config_json, _extract_byte_level_ranks(json.loads(config_json)))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(*broadcast_vocab.value)
        for shard in shards(batches):
            encoded = [encode(text.as_py()) for text in shard["text"]]
            token_counts = np.array(list(map(len, encoded)))
            ids = np.insert(
                np.concatenate(encoded, dtype="<u4"), np.cumsum(token_counts), eos_id
            )
            yield _split_into_pieces(shard["doc_id"], ids, token_counts + 1, max_length)

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def _build_encoder(config_json: str, ranks: dict | None) -> Callable[[str], np.ndarray]:
    fast_encoder, fallback = (
        ranks and tiktoken.Encoding("byte-level", pat_str=_BYTE_LEVEL_SPLIT, **ranks),
        None,
    )

    def encode(text: str) -> np.ndarray:
        nonlocal fallback
        if fast_encoder and (
            len(text) < _MAX_WHITESPACE_RUN or not _LONG_WHITESPACE_RUN.search(text)
        ):
            return fast_encoder.encode_to_numpy(text, allowed_special="all")
        fallback = fallback or _load_tokenizer(config_json)
        return np.array(fallback.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _load_tokenizer(config_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _extract_byte_level_ranks(config: dict) -> dict | None:
    """Return the vocabulary in tiktoken format, or None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported += (
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported)
    ):
        return None

    remapped = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    char_to_byte = {
        chr(code): byte
        for code, byte in [
            *zip(_VISIBLE_BYTES, _VISIBLE_BYTES),
            *enumerate(remapped, 256),
        ]
    }
    tokens = [
        *char_to_byte,
        *("".join(merge).replace(" ", "") for merge in model["merges"]),
    ]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        "mergeable_ranks": {
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in zip(tokens, ids, strict=True)
        },
        "special_tokens": {token["content"]: token["id"] for token in added_tokens},
    }


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    num_pieces = -(-counts // max_length)
    doc_idx = np.repeat(np.arange(len(counts)), num_pieces)
    starts = concat_ranges(np.zeros_like(num_pieces), num_pieces) * max_length
    lengths = np.minimum(counts[doc_idx] - starts, max_length)
    packed = split_at_offsets(
        ids.view(np.uint8), sizes_to_offsets(lengths) * ids.itemsize
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": counts[doc_idx],
            "ids": packed,
        }
    )
