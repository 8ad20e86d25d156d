import random
import re
from re import _parser as regex_syntax

import pytest

from quotelake.llm import queries
from quotelake.llm.license_rules import RULES
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.sql import PLAIN_LICENSE_PHRASES_SQL
from tests.building import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import documents, make_edge_case_documents

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["apache-2-llvm"],
    "Text: CC BY-NC-SA 4.0. Images: CC-BY.": ["cc-by", "cc-by-nc-sa"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License v3.0": ["agpl-3"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "see the GNU General Public License for details": ["gpl"],
    "This part is NOT released under the MIT license.": [],
    "Distributed under the Frobnicator Community License": ["unknown-license"],
    "Copyright (c) 2020 Nobody. Tous droits RÉSERVÉS.": [
        "all-rights-reserved",
        "copyright",
    ],
    "A permit license, a general public holiday, and acc by nc.": [],
}


def example(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex."""
    parts = []
    for opcode, value in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                parts.append(chr(value))
            case "NOT_LITERAL":
                parts.append("x")
            case "RANGE":
                parts.append(chr(rng.randint(*value)))
            case "IN":
                parts.append(example([rng.choice(value)], rng))
            case "BRANCH":
                parts.append(example(rng.choice(value[1]), rng))
            case "SUBPATTERN":
                parts.append(example(value[3], rng))
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts += (
                    example(value[2], rng)
                    for _ in range(rng.randint(value[0], min(value[1], 3)))
                )
    return "".join(parts)


def generate_rule_examples(rule, count):
    rng = random.Random(rule.pattern)
    return [example(regex_syntax.parse(rule.pattern), rng) for _ in range(count)]


def detections_by_brute_force(text):
    """Apply every rule to normalized text without the keyword prefilter and resolve overlaps pairwise."""
    padded = f" {text} "
    matches = [
        (
            padded.count(" ", 0, match.start()),
            padded.count(" ", 0, match.end()),
            rule_index,
            rule.label,
            rule.priority,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded)
    ]

    def suppresses(left, right):
        left_span = set(range(*left[:2]))
        right_span = set(range(*right[:2]))
        wins_tie = left_span > right_span or (
            left_span == right_span and left[2] < right[2]
        )
        return bool(left_span & right_span) and (
            left[4] > right[4] or (left[4] == right[4] and wins_tie)
        )

    return [
        (*match, any(suppresses(other, match) for other in matches))
        for match in sorted(matches)
    ]


def test_every_rule_match_contains_its_keyword():
    assert len(RULES) > 200
    assert [
        rule
        for rule in RULES
        if any(
            rule.keyword not in text.split()
            for text in generate_rule_examples(rule, 40)
        )
    ] == []


def test_common_notices_get_most_specific_label(spark):
    result = values(
        scan_licenses(documents(spark, list(NOTICES))), "doc_id", "labels", "score"
    )
    assert {
        text: labels for text, (_, labels, _) in zip(NOTICES, result, strict=True)
    } == NOTICES
    assert [result[doc_id][2] for doc_id in (0, 7, 9, 8)] == pytest.approx(
        [1, 2 / 3, 1 / 3, 0]
    )


def test_every_rule_fires_and_overlap_resolution_matches_brute_force(spark):
    phrases = [text for rule in RULES for text in generate_rule_examples(rule, 2)]
    random.Random(0).shuffle(phrases)
    texts = [" ".join(phrases[offset::20]) for offset in range(20)]
    result = values(scan_licenses(documents(spark, texts)), "doc_id", "detections")
    assert [list(map(tuple, detections)) for _, detections in result] == list(
        map(detections_by_brute_force, texts)
    )
    assert {match.rule for _, detections in result for match in detections} == set(
        range(len(RULES))
    )


def test_document_with_many_notices_is_fully_scanned(spark):
    (row,) = scan_licenses(documents(spark, ["CC BY-NC. " * 20_000])).collect()
    assert (row.labels, sum(not match.suppressed for match in row.detections)) == (
        ["cc-by-nc"],
        20_000,
    )


def test_returns_one_row_per_edge_case_document(spark):
    result = values(
        scan_licenses(make_edge_case_documents(spark)),
        "n_words",
        "detections",
        "labels",
        "score",
    )
    assert result == [
        (n_words, [], [], 0) for n_words in [0, 0, 0, 3, 60, 60, 60, 60, 60, 150_000]
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_reports_plain_phrase_suppressed_by_longer_match(spark, tmp_path):
    documents(spark, ["See CC BY-NC-SA, or cc by nc sa", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(queries.license_scan(spark, str(tmp_path))) == [
        (0, 10, 2, 1, 6, "cc-by-nc", "cc-by-nc,cc-by-nc-sa", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
    ]


def test_job_matches_reference_sql(spark, medium_data):
    plain_phrases_df = queries.license_scan(spark, medium_data).drop("labels", "score")
    assert_matches_sql(plain_phrases_df, medium_data, PLAIN_LICENSE_PHRASES_SQL)
