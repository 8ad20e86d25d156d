import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm import queries
from quotelake.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from quotelake.llm.packing import pack_pieces, build_training_sequences
from quotelake.llm.tokens import tokenize_into_pieces
from quotelake.operators.frames import create_local_dataframe
from tests.building import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents


def encode_texts(texts, tokenizer_file=None):
    tokenizer = Tokenizer.from_file(tokenizer_file or queries.default_tokenizer_file())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 7, 100, 10**10]), min_size=1
    )
)
def test_packing_plan_assigns_every_piece_once(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = solve_cutting_stock(sizes, demand, 40)
    assert all(pattern @ sizes <= 40 for pattern, _ in plan)
    assert sum(pattern * n_bins for pattern, n_bins in plan).tolist() == demand.tolist()


def test_column_generation_finds_optimum_missed_by_greedy_initialization():
    # Textbook cutting stock instance whose LP relaxation has an optimum of 452.25 bins.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_lp_relaxation(sizes, demand, 100, max_pricings=0)[1].sum() > 480
    assert solve_lp_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(452.25)
    assert sum(n_bins for _, n_bins in solve_cutting_stock(sizes, demand, 100)) == 453


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_full_text_tokenization(spark, vocabulary):
    rng = np.random.default_rng(0)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    parts = [
        *"   \n\t\u00a0\x1f'é😀",
        "the",
        "It",
        "'s",
        "日本",
        "12",
        "...",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choice(parts, size)) for size in range(200)]
    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, _, ids in values(
        tokenize_into_pieces(documents(spark, texts), tokenizer_file, max_length=16)
    ):
        assert (start, 4 * length) == (len(tokens_by_doc[doc_id]), len(ids))
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == encode_texts(texts, tokenizer_file)


def test_tokenizes_million_character_runs_of_spaces_or_letters(spark):
    texts = [" " * 1_100_000 + "a", "ab" * 550_000]
    pieces = values(
        tokenize_into_pieces(
            documents(spark, texts), queries.default_tokenizer_file(), 1 << 21
        ),
        "doc_id",
        "ids",
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in pieces] == encode_texts(
        texts
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_edge_case_documents(spark), queries.default_tokenizer_file()
        )
    )
    actual = []
    for sequence in build_training_sequences(packed_df, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.length :] == (
            [] if sequence.length.bit_count() == 1 else [7] * (1024 - sequence.length)
        )
        for offset, length, doc_id, start in sequence.pieces:
            actual.append((doc_id or 0, start, ids[offset : offset + length]))
    tokenized_rows = zip(
        EDGE_CASE_ROWS, encode_texts(text for _, text in EDGE_CASE_ROWS), strict=True
    )
    expected = [
        (row[0] or 0, pos, ids[pos : pos + 1024])
        for row, ids in tokenized_rows
        for pos in range(0, len(ids), 1024)
    ]
    assert sorted(actual) == sorted(expected)


def make_tokenized_documents(spark, lengths):
    """Create one document per length, with consecutive token IDs starting at its doc_id."""
    rows = (
        (doc_id, 0, length, np.arange(doc_id, doc_id + length, dtype="<u4").tobytes())
        for doc_id, length in enumerate(lengths)
    )
    return create_local_dataframe(
        spark, rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )


def test_splits_poorly_fitting_pieces_to_reduce_padding(spark):
    lengths = [601] * 400 + [1024, 512, 512] * 20
    packed_df = pack_pieces(make_tokenized_documents(spark, lengths))
    assert np.mean(sequence_lengths(packed_df)) > 0.98 * 1024
    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, ids in values(
        packed_df, "doc_id", "start", "length", "ids"
    ):
        assert (start, 4 * length) == (len(tokens_by_doc[doc_id]), len(ids))
        assert start == 0 or lengths[doc_id] == 601
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: list(range(doc_id, doc_id + length))
        for doc_id, length in enumerate(lengths)
    }


def test_packing_preserves_columns_and_rejects_oversized_pieces(spark):
    pieces = make_tokenized_documents(spark, [3, 3, 4, 5, 5] * 20)
    conflicting_columns = {
        name: F.lit("x") for name in ("piece", "row", "size", "offset")
    }
    packed_df = pack_pieces(pieces.withColumns(conflicting_columns), capacity=10)
    assert sequence_lengths(packed_df) == [10] * 40
    assert set(values(packed_df, "piece", "row", "size")) == {("x", "x", "x")}
    with pytest.raises(ValueError, match="40 pieces"):
        pack_pieces(pieces, capacity=4)
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), queries.default_tokenizer_file())
    ).isEmpty()


def test_job_packs_all_tokens_with_little_padding(spark, small_data):
    doc_ids, texts = zip(
        *values(
            spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
        ),
        strict=True,
    )
    expected = [
        (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
        for doc_id, ids in zip(doc_ids, encode_texts(texts), strict=True)
        for start in range(0, len(ids), 1024)
        for piece in [np.array(ids[start : start + 1024], "<u4")]
    ]
    packed_df = queries.sequence_packing(spark, small_data)
    assert values(packed_df.drop("sequence_id", "offset")) == expected
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 1024
    assert np.mean(lengths) > 0.99 * 1024
