"""Shared helpers for document operators.

A documents DataFrame has an integer `doc_id`, a string `text` and any number of other columns.
Operators that return documents wrap each row in a struct, which preserves those columns regardless
of their names. Null text is treated as an empty string and remains null in the output.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Matches a word in lowercased text: a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Key fields are nullable to match the stored schema. Casting between key types would add a shuffle.
KEY_TYPE = "struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>"


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies documents even if ids are null or reused.

    The key itself is never null, so joining on it drops no rows. It sorts by id, nulls last.
    """
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")).cast(KEY_TYPE)


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct alongside its `key`. Use `select("row.*")` to unwrap it."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def unwrap_with_text(wrapped_docs: DataFrame, text: Column) -> DataFrame:
    """Unwrap documents, replacing their text wherever the `text` argument is not null.

    An int or bigint `n_chars` column is assumed to hold the text length and is updated to match.
    """
    updated = F.col("row").withField("text", text)
    length_type = dict(wrapped_docs.select("row.*").dtypes).get("n_chars")
    if length_type in ("int", "bigint"):
        updated = updated.withField("n_chars", F.length(text).cast(length_type))
    return wrapped_docs.select(
        F.when(text.isNull(), F.col("row")).otherwise(updated).alias("row")
    ).select("row.*")


def apply_text_udf(
    func: Callable[[bytes], object], result_type: pa.DataType, column: str = "text"
) -> Column:
    """Apply `func` to each text's bytes using an Arrow UDF. Only the text column leaves the JVM."""

    @F.arrow_udf(from_arrow_type(result_type))
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], result_type)

    # Mark the UDF as nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return process_batch.asNondeterministic()(text_bytes(column))
