import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import queries
from quotelake.llm.decontamination import (
    contamination_report,
    decontaminate,
    longest_matches,
)
from quotelake.llm.documents import WORD_PATTERN
from quotelake.llm.sql import BENCHMARK_CONTAMINATION_SQL
from quotelake.llm.suffix_array import QUERY_STOP, TEXT_STOP, SuffixArray
from quotelake.operators.frames import create_local_dataframe
from tests.building import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def common_prefix_length(left, right):
    pairs = list(zip(left, right, strict=False))
    return next((i for i, (a, b) in enumerate(pairs) if a != b), len(pairs))


def hits_by_brute_force(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    matches = []
    suffixes = [
        item[offset:]
        for item in (tokenize_words(item) for _, item in items)
        for offset in range(len(item))
    ]
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(window, len(item))
        ngrams = (
            [item[start : start + size] for start in range(len(item) - size + 1)]
            if item
            else []
        )
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
                matches += [
                    (common_prefix_length(words[start:], suffix), start)
                    for suffix in suffixes
                ]
    longest = min(
        matches, key=lambda match: (-match[0], match[1]), default=(None, None)
    )
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        *longest,
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(1, 4), max_size=20)
)
def test_suffix_array_finds_longest_matches_and_all_occurrences(text, query):
    index = SuffixArray(np.array([*text, TEXT_STOP]))
    starts = np.arange(len(query))
    words = np.array([*query, QUERY_STOP])
    match_lengths, positions = index.longest_matches(words, starts)
    for start, first, end in zip(
        starts, *index.occurrences(words, starts, match_lengths, positions), strict=True
    ):
        prefix_lengths = [
            common_prefix_length(query[start:], text[offset:])
            for offset in range(len(text))
        ]
        assert match_lengths[start] == max(prefix_lengths, default=0)
        if match_lengths[start]:
            assert sorted(index.order[first:end]) == list(
                np.flatnonzero(prefix_lengths == match_lengths[start])
            )


def test_hits_match_brute_force_across_shards_and_blocks(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng.randrange(80), seed, vocabulary=4)
        .upper()
        .replace(" ", ", ", 3)
        for seed in range(60)
    ]
    items = [
        (seed + 8, generate_text(size, -seed, vocabulary=5))
        for seed, size in enumerate([30, 20, 12, 6, 5, 4, 3, 0])
    ]
    items += [items[0], (9, "w0 w0 w0"), (None, "w1 w1 w1"), (99, None)]
    report = contamination_report(
        documents(spark, texts),
        benchmark(spark, items),
        5,
        block_bytes=200,
        shard_bytes=600,
    )
    expected = [
        (doc_id, *hits_by_brute_force(text, items, 5))
        for doc_id, text in enumerate(texts)
    ]
    assert values(report.drop("n_hit", "contaminated")) == expected
    assert (
        10
        < sum(bool(hit_positions) for _, _, hit_positions, *_ in expected)
        < len(texts)
    )


def test_contamination_requires_five_percent_overlap_and_full_13_gram(spark):
    item = generate_text(13, "item")
    texts = [
        f"{item} {generate_text(247, 1)}",
        f"{item} {generate_text(248, 2)}",
        item.rpartition(" ")[0],
        item.rpartition(" ")[2],
    ]
    assert values(
        decontaminate(documents(spark, texts, 1), benchmark(spark, [(1, item)])),
        "doc_id",
    ) == [1, 2, 3]


def test_shared_preamble_matches_all_items_and_unique_question_matches_one(spark):
    preamble = generate_text(300, "preamble")
    questions = [generate_text(20, seed) for seed in range(400)]
    items = benchmark(
        spark,
        [
            (item_id, f"{preamble} {question}")
            for item_id, question in enumerate(questions)
        ],
    )
    docs = documents(
        spark,
        [
            generate_text(50, "clean"),
            questions[7],
            *(f"{i} {preamble}" for i in range(400)),
        ],
        1,
    )
    matched_ids = [
        item_ids
        for _, item_ids in values(contamination_report(docs, items), "doc_id", "items")
    ]
    assert matched_ids == [[], ["7"], *[sorted(map(str, range(400)))] * 400]
    assert values(decontaminate(docs, items.select("text")), "doc_id") == [0]


def test_finds_longest_match_across_shards(spark):
    texts = ["b c x", "x x B, c d", "b c d x", "e"]
    items = benchmark(spark, [(1, "a b c d e"), (2, "unseen"), (3, None)])
    assert values(longest_matches(documents(spark, texts), items, shard_bytes=1)) == [
        ("1", 3, 1, 1, 2)
    ]


def test_edge_case_rows_are_filtered_by_text_not_id(spark):
    docs = make_edge_case_documents(spark)
    items = benchmark(
        spark,
        [
            (1, LONG_TEXT),
            (2, generate_text(60, "second under one id")),
            (3, generate_text(60, "no id")),
        ],
    )
    clean_df = decontaminate(docs, items)
    assert values(clean_df, "doc_id") == [1, 2, 3, 5, 5, 6, 7]
    assert_columns_preserved(clean_df, docs)


def test_empty_tables(spark):
    assert decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    report = contamination_report(documents(spark, ["a b", None]), benchmark(spark, []))
    assert values(report) == [
        (0, 2, 0, [], [], False, None, None),
        (1, 0, 0, [], [], False, None, None),
    ]


def test_job_matches_reference_sql(spark, medium_data):
    report = queries.benchmark_contamination(spark, medium_data)
    assert_matches_sql(
        report.drop("longest_match", "longest_match_word"),
        medium_data,
        BENCHMARK_CONTAMINATION_SQL,
    )
    assert not report.filter("contaminated").isEmpty()
