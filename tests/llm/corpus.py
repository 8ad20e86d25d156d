"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.frames import create_local_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "score",
    "position",
    "fingerprint",
    "removed",
    "shard",
    "scan",
    "a.b",
]


def generate_text(num_words: int, seed: object, vocabulary: int = 5000) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def documents(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of texts with IDs starting at 0, hash-partitioned by `doc_id`."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(num_partitions, "doc_id")


LONG_TEXT = generate_text(150_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(60, "repeated row")),
    (5, generate_text(60, "repeated row")),
    (6, generate_text(60, "first under one id")),
    (6, generate_text(60, "second under one id")),
    (None, generate_text(60, "no id")),
    (7, "Ünïcode\u00a0日本語 😀 \x00 İK"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build null, empty, very long and duplicate documents, with conflicting column names and a null `lang`."""
    df = create_local_dataframe(spark, EDGE_CASE_ROWS, "doc_id bigint, text string")
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.lit(None).cast("string").alias("lang"),
    )


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert {
        tuple(row)
        for row in result_df.select(
            *(f"`{name}`" for name in CONFLICTING_COLUMNS)
        ).collect()
    } == {tuple(CONFLICTING_COLUMNS)}
