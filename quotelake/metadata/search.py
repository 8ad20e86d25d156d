"""Data discovery: keyword search for columns and natural-language search for tables."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.variants import get_string_field
from quotelake.metadata.documents import (
    current_documents,
    current_schema,
    schema_fields,
    table_schemas,
)
from quotelake.operators.joins import join_lookup
from quotelake.storage import materialize

# Relevance weight of a term, by the metadata field it appears in.
PLACE_WEIGHTS = {
    "name": 4.0,
    "database": 2.0,
    "comment": 0.75,
    "columns": 1.0,
    "descriptions": 0.5,
}

# Glossary synonyms are weighted lower than terms from the question itself.
GLOSSARY_WEIGHT = 0.8

_UUID_SUFFIX = r"_[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def find_columns(files: DataFrame, term: str) -> DataFrame:
    """Return the current columns whose name, former name or description contains `term`.

    Matching is case-insensitive for ASCII letters. `matched_on` is the highest-priority match type.
    """

    def ascii_lower(text: Column) -> Column:
        return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    search_term = ascii_lower(F.lit(term))
    current_field = F.col("current")

    def contains_term(text: Column) -> Column:
        return ascii_lower(text).contains(search_term)

    matched_on = (
        F.when(ascii_lower(current_field["name"]) == search_term, "exact_name")
        .when(contains_term(current_field["name"]), "name")
        .when(F.col("ever_named"), "former_name")
        .when(contains_term(current_field["doc"]), "doc")
    )
    return (
        table_schemas(files)
        .withColumn("field", F.explode("fields"))
        .groupBy("table_dir", F.col("field.id").alias("field_id"))
        .agg(
            F.max(F.when(F.col("is_current"), F.col("field"))).alias("current"),
            F.bool_or(contains_term(F.col("field.name"))).alias("ever_named"),
        )
        .filter(current_field.isNotNull() & matched_on.isNotNull())
        .select(
            "table_dir",
            "field_id",
            current_field["name"].alias("column_name"),
            current_field["type"].alias("column_type"),
            matched_on.alias("matched_on"),
        )
    )


def tokenize(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Null input returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def stem_of(word: Column) -> Column:
    """Stem a word by stripping a common suffix."""
    return F.regexp_replace(word, r"(?<=...)(ies|ing|ed|es|[esy])\z", "")


def index_tables(files: DataFrame) -> DataFrame:
    """Build a search index of (table_dir, term, weight).

    The weight is the metadata field's weight times the term's inverse document frequency (IDF) in that field.
    Only a term's highest-scoring field is used, so repetition in descriptions cannot outweigh a table's name.
    """
    document = F.col("document")
    tables_df = current_documents(
        files,
        get_string_field(document, "properties", "comment").alias("comment"),
        schema_fields(current_schema(document)).alias("fields"),
    )
    search_fields = {
        "name": F.regexp_replace(
            F.substring_index("table_dir", "/", -1), _UUID_SUFFIX, ""
        ),
        "database": F.regexp_extract("table_dir", r"([^/]*)/[^/]*\z", 1),
        "comment": F.col("comment"),
        "columns": F.array_join("fields.name", " "),
        "descriptions": F.array_join("fields.doc", " "),
    }
    field_structs = (
        F.struct(
            F.lit(field).alias("place"),
            text.alias("text"),
            F.lit(PLACE_WEIGHTS[field]).alias("weight"),
        )
        for field, text in search_fields.items()
    )
    tokens = tokenize(F.regexp_replace("text", r"(?<=\p{Ll})(?=\p{Lu})", " "))
    terms = F.explode(F.array_distinct(F.transform(tokens, stem_of))).alias("term")
    fields_df = tables_df.select("table_dir", F.inline(F.array(*field_structs)))
    postings_df = materialize(fields_df.select("table_dir", "place", "weight", terms))
    table_count = postings_df.select("table_dir").distinct().count()
    idf_df = postings_df.groupBy("place", "term").agg(
        F.log1p(table_count / F.count("*")).alias("rarity")
    )
    weighted_df = join_lookup(postings_df, idf_df, ["place", "term"])
    return weighted_df.groupBy("table_dir", "term").agg(
        F.max(F.col("weight") * F.col("rarity")).alias("weight")
    )


def rank_tables(
    index: DataFrame, questions: DataFrame, glossary: DataFrame, top: int = 10
) -> DataFrame:
    """Return the `top` tables and their matched terms for each (question_id, question) in `questions`.

    `glossary` has the columns (phrase, meaning) and maps user phrases to synonyms used in the lake. Words in
    a phrase with no meaning are stop words. Questions with no matches are omitted.
    """
    rank = F.row_number().over(
        Window.partitionBy("question_id").orderBy(F.desc("score"), "table_dir")
    )
    return (
        index.join(_question_terms(questions, glossary), "term")
        .groupBy("question_id", "question", "table_dir")
        .agg(
            F.round(F.sum(F.col("strength") * F.col("weight")), 6).alias("score"),
            F.array_join(F.sort_array(F.collect_list("word")), ",").alias(
                "matched_words"
            ),
        )
        .select(
            "question_id",
            "question",
            rank.alias("place"),
            "table_dir",
            "score",
            "matched_words",
        )
        .filter(F.col("place") <= top)
    )


def _question_terms(questions: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return (question_id, question, term, word, strength) after synonym expansion and stop word removal."""

    def join_and_pad(tokens_col: str) -> Column:
        return F.concat(F.lit(" "), F.array_join(tokens_col, " "), F.lit(" "))

    entries_df = glossary.select(
        *(tokenize(F.col(name)).alias(name) for name in ("phrase", "meaning"))
    )
    tokenized_df = questions.select(
        "question_id", "question", tokenize(F.col("question")).alias("words")
    )
    words_df = tokenized_df.withColumn(
        "word", F.explode(F.array_distinct("words"))
    ).withColumn("strength", F.lit(1.0))
    matches_df = words_df.join(entries_df, F.col("word") == F.get("phrase", 0)).filter(
        join_and_pad("words").contains(join_and_pad("phrase"))
    )
    synonyms_df = matches_df.withColumn("word", F.explode("meaning")).withColumn(
        "strength", F.lit(GLOSSARY_WEIGHT)
    )
    stop_words_df = entries_df.filter(F.size("meaning") == 0).select(
        F.explode("phrase").alias("word")
    )
    keywords_df = words_df.union(synonyms_df.select(words_df.columns)).join(
        stop_words_df, "word", "left_anti"
    )
    return keywords_df.groupBy(
        "question_id", "question", stem_of(F.col("word")).alias("term")
    ).agg(F.min("word").alias("word"), F.max("strength").alias("strength"))
