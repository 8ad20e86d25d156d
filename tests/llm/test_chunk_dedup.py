import random

from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.chunk_dedup import remove_repeated_spans, find_repeated_spans
from tests.building import values
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)


def test_deduplicates_fifty_word_passages_at_any_offset(spark):
    rng, texts = random.Random(0), []
    passages = [generate_text(50, seed) for seed in range(100)]
    passages += [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=50)) for _ in range(100)
    ]
    for copy_index in range(3):
        for passage_index, passage in enumerate(passages):
            prefix, suffix = (
                generate_text(rng.randrange(40), (copy_index, passage_index, side))
                for side in "<>"
            )
            texts.append(f"{prefix} {passage} {suffix}".strip())
    result = values(find_repeated_spans(documents(spark, texts)))
    for (doc_id, deduped, removed_bytes, removed_spans), text, passage in zip(
        result, texts, passages * 3, strict=True
    ):
        if doc_id < len(passages):
            assert (deduped, removed_spans) == (text, [])
        else:
            ((start, end),), data = removed_spans, text.encode()
            assert data[start:end].decode().strip() in passage
            assert len(data[start:end].split()) > 14
            assert (deduped.encode(), removed_bytes) == (
                data[:start] + data[end:],
                end - start,
            )


def test_deduplicates_unspaced_text_on_character_boundaries(spark):
    rng = random.Random(1)

    def random_string(alphabet, size):
        return "".join(rng.choices(alphabet, k=size))

    # Use random characters to simulate Chinese text and minified code.
    han = [chr(code_point) for code_point in range(0x4E00, 0x5A00)]
    code = "abcdefgh(){};=+."
    passages = [random_string(han, 267) for _ in range(40)] + [
        random_string(code, 800) for _ in range(40)
    ]
    originals = [
        *passages,
        random_string(han, 80),
        "\n".join(random_string(han, 20) for _ in range(5)),
    ]
    contexts = [
        (random_string(han, rng.randrange(99)), random_string(han, rng.randrange(99)))
        for _ in passages
    ]
    long_repeats = [
        prefix + passage + suffix
        for passage, (prefix, suffix) in zip(passages, contexts, strict=True)
    ]
    short_repeats = [
        prefix[::-1] + passages[0][:30] + suffix[::-1] for prefix, suffix in contexts
    ]
    texts = [*originals, *short_repeats, *originals, *long_repeats]
    deduped_texts = [
        text
        for _, text in values(
            find_repeated_spans(documents(spark, texts)), "doc_id", "text"
        )
    ]
    assert deduped_texts[: -len(long_repeats)] == [
        *originals,
        *short_repeats,
        *[""] * len(originals),
    ]
    for text, deduped, (prefix, suffix) in zip(
        long_repeats, deduped_texts[-len(long_repeats) :], contexts, strict=True
    ):
        assert deduped.startswith(prefix) and deduped.endswith(suffix)
        assert set(deduped) <= set(text)
        assert len(deduped.encode()) < len(text.encode()) - 224


def test_insertion_affects_only_adjacent_chunks(spark):
    words = generate_text(2000, "original").split()
    texts = [
        " ".join(words),
        " ".join(["new", *words[:1000], "inserted", *words[1000:]]),
    ]
    original, deduped = (
        text
        for _, text in values(
            find_repeated_spans(documents(spark, texts)), "doc_id", "text"
        )
    )
    assert original == texts[0]
    assert {"new", "inserted"} <= set(deduped.split())
    assert len(deduped.split()) < 70


def test_keeps_short_phrases_and_deduplicates_within_document(spark):
    phrase = generate_text(14, "phrase")
    paragraph = generate_text(200, "paragraph")
    texts = [
        f"{generate_text(30, seed)} {phrase} {generate_text(30, -seed)}"
        for seed in range(1, 200)
    ]
    result = values(
        find_repeated_spans(documents(spark, [f"{paragraph}\n{paragraph}", *texts])),
        "doc_id",
        "text",
    )
    assert [text for _, text in result[1:]] == texts
    assert result[0][1].startswith(paragraph)
    assert len(result[0][1].split()) < 240


def test_result_is_independent_of_partitioning(spark):
    texts = [
        generate_text(120, seed % 3) + " " + generate_text(seed, seed)
        for seed in range(90)
    ]
    assert values(find_repeated_spans(documents(spark, texts, 1))) == values(
        find_repeated_spans(documents(spark, texts, 7))
    )


def test_empties_exact_duplicates_and_updates_n_chars(spark):
    docs = documents(spark, [generate_text(40, "copy")] * 3).withColumn(
        "n_chars", F.length("text")
    )
    assert values(remove_repeated_spans(docs))[1:] == [(1, "", 0), (2, "", 0)]


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    result = remove_repeated_spans(docs)
    assert values(result, "doc_id", "text") == values(docs, "doc_id", "text")
    assert_columns_preserved(result, docs)
    assert find_repeated_spans(documents(spark, [])).isEmpty()
    assert values(find_repeated_spans(documents(spark, [None]))) == [(0, None, 0, [])]


def test_job_returns_all_documents_and_empties_duplicates(spark, small_data):
    texts = dict(
        values(spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id", "text")
    )
    deduped_texts = dict(
        values(queries.substring_dedup(spark, small_data), "doc_id", "text")
    )
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert deduped_texts.keys() == texts.keys()
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and len(text.split()) > 14
    ]
    assert {deduped_texts[doc_id] for doc_id in duplicate_ids} == {""}
