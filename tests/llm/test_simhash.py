import random
import re

import numpy as np
import pytest
import xxhash

from quotelake.llm import queries
from quotelake.llm.gray_index import gray_rank, find_near_duplicate_edges
from quotelake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from quotelake.operators.frames import create_local_dataframe
from tests.building import find_connected_components, values
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def fingerprint_by_definition(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match.group().lower(), text)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components_by_brute_force(codes, max_distance):
    codes = np.array(codes, np.uint64)
    return find_connected_components(
        len(codes),
        np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes) <= max_distance)),
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "A b", "a b c d", "É\x1fx\u00a0y\x0bZ w v", "a b " * 20_000],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) % 2**64 == fingerprint_by_definition(text)


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    codes = spark.range(64)
    ranked_codes = [code for _, code in values(codes.select(gray_rank(codes.id), "id"))]
    assert ranked_codes == [rank ^ rank >> 1 for rank in range(64)]


@pytest.mark.parametrize(
    ("max_distance", "leaf_size"), [(2, 5), (2, 1024), (5, 40), (0, 100)]
)
def test_index_connected_components_match_brute_force(spark, max_distance, leaf_size):
    rng = random.Random(max_distance)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    codes += [codes[2] ^ rng.getrandbits(14) << 20 for _ in range(500)]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 2))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        create_local_dataframe(spark, zip(signed_codes), "fingerprint bigint"),
        max_distance,
        leaf_size,
    ).collect()
    first_index = {code: i for i, code in reversed(list(enumerate(signed_codes)))}
    pairs = [(first_index[left], first_index[right]) for left, right in edges] + list(
        enumerate(map(first_index.get, signed_codes))
    )
    assert find_connected_components(len(codes), pairs) == components_by_brute_force(
        codes, max_distance
    )


def test_keeps_first_of_exact_and_near_duplicates(spark):
    text = generate_text(20_000, "original")
    texts = [generate_text(50, "other"), f"{text} appended", *[text] * 20, text.upper()]
    assert values(drop_near_duplicates(documents(spark, texts)), "doc_id") == [0, 1]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert values(find_near_duplicate_groups(docs), "component_id") == [
        None,
        1,
        1,
        1,
        4,
        5,
        5,
        6,
        6,
        7,
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert values(deduplicated_df, "doc_id") == [None, 1, 4, 5, 6, 6, 7]
    assert_columns_preserved(deduplicated_df, docs)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_dedup_job_matches_brute_force(spark, small_data):
    ids, texts = zip(
        *values(
            spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text"
        ),
        strict=True,
    )
    codes = list(map(fingerprint_by_definition, texts))
    roots = components_by_brute_force(codes, 2)
    expected = [
        (doc_id, f"{code:016x}", ids[root])
        for doc_id, code, root in zip(ids, codes, roots, strict=True)
    ]
    assert values(queries.simhash_dedup(spark, small_data)) == expected
    assert len(set(roots)) < len(ids)
