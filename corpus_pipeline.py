"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes a session, the previous stage's output, and the dataset folder. All but the last
preserve the input columns, regardless of their names. Every stage handles an empty table, null or
duplicate ids, and null, empty or very long texts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import decontaminate
from quotelake.llm.packing import pack_pieces
from quotelake.llm.quality import (
    fit_quality_model,
    labels_to_ratings,
    select_by_quality,
)
from quotelake.llm.queries import SEQUENCE_LENGTH, default_tokenizer_file
from quotelake.llm.secret_scan import redact_secrets
from quotelake.llm.simhash import drop_near_duplicates
from quotelake.llm.tokens import tokenize_into_pieces
from quotelake.operators.frames import spread
from quotelake.sources.dataset import read_with_inferred_schema
from quotelake.storage import materialize_result, release_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `labels` and drop documents more likely to be toxic or low quality than good.

    Identical texts get the same prediction, and null text is scored as empty. If none of the documents
    are labelled, all are kept.
    """
    return select_by_quality(
        docs,
        fit_quality_model(
            docs, labels_to_ratings(read_with_inferred_schema(spark, sf_dir, "labels"))
        ),
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents within a SimHash Hamming distance of 2, keeping one lowest-id row per group.

    Null texts and texts with no words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from `benchmark`.

    Null texts, texts with no words and duplicates of uncontaminated rows are kept.
    """
    return decontaminate(
        docs,
        read_with_inferred_schema(spark, sf_dir, "benchmark"),
        window=13,
        one_word_in=20,
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, their checksum and its sequence position.

    Every row is packed; a null text yields only the end token. Use `packing.build_training_sequences`
    to convert the result to padded sequences.
    """
    chunks = tokenize_into_pieces(docs, default_tokenizer_file(), SEQUENCE_LENGTH)
    return pack_pieces(chunks, SEQUENCE_LENGTH).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared scratch storage."""
    docs = spread(read_with_inferred_schema(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
