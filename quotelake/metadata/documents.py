"""Parse metadata documents: one JSON file per version of each table in the lake.

Input DataFrames have the columns (file_path, body). Fields that are missing or have an unexpected type
are treated as null, or as empty where an array is expected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.binding import let, with_columns_computed_once
from quotelake.functions.variants import (
    get_boolean_field,
    get_integer_field,
    is_object,
    json_type,
    get_array_field,
    member,
    parse_json_strict,
    get_string_field,
)
from quotelake.operators.latest import first_per_key


def read_documents(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each file matching a path pattern into one row. The body is null if it is not valid UTF-8.

    Uses the RDD API because Spark's DataFrame readers skip the zero-byte files that a crashed writer leaves.
    """
    files = spark.createDataFrame(
        spark.sparkContext.binaryFiles(pattern), "file_path string, content binary"
    )
    return files.select(
        "file_path", F.try_validate_utf8(F.col("content").cast("string")).alias("body")
    )


def list_members(files: DataFrame) -> DataFrame:
    """Return one row per top-level JSON member, or a single 'unreadable' row if a file is not a JSON object."""
    df = with_columns_computed_once(
        files, members=parse_json_strict(F.col("body"), "map<string, variant>")
    )
    # Extracting a nested value from the raw JSON is several times faster than serializing its variant.
    members = F.map_zip_with(
        "members",
        F.from_json("body", "map<string, string>"),
        lambda _, value, text: F.struct(value.alias("parsed"), text.alias("text")),
    )
    value = F.col("value.parsed")
    text = F.col("value.text")
    df = with_columns_computed_once(
        df.select(
            "file_path",
            F.isnull("members").alias("unreadable"),
            F.explode_outer(members),
        ),
        array_size=F.array_size(value.try_cast("array<boolean>")),
        object_size=F.array_size(F.map_keys(value.try_cast("map<string, boolean>"))),
    )
    entry_count = F.coalesce("array_size", "object_size")
    value_type = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.isnotnull("array_size"), "array")
        .when(F.isnotnull("object_size"), "object")
        .otherwise(json_type(value))
    )
    return df.filter("unreadable OR key IS NOT NULL").select(
        "file_path",
        F.coalesce("key", F.lit("")).alias("member"),
        value_type.alias("value_type"),
        F.when(value_type == "string", text).alias("text_value"),
        F.when(entry_count.isNull(), get_integer_field(value)).alias("integer_value"),
        entry_count.alias("entries"),
        F.when(entry_count.isNull(), F.to_json(value))
        .otherwise(text)
        .alias("value_json"),
    )


def table_dir() -> Column:
    """Extract the table directory from `file_path`."""
    return F.substring_index("file_path", "/metadata/", 1).alias("table_dir")


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse files into (table_dir, file_path, document). The document is null unless it is a single JSON object."""
    document = let(
        parse_json_strict(F.col("body")), lambda value: F.when(is_object(value), value)
    )
    return with_columns_computed_once(files, document=document).select(
        table_dir(), "file_path", "document"
    )


def current_documents(files: DataFrame, *columns: Column) -> DataFrame:
    """Select `table_dir` and `columns` from each table's latest readable document, ordered by file path."""
    readable_df = parse_documents(files).filter("document IS NOT NULL")
    latest_df = first_per_key(readable_df, ["table_dir"], F.desc("file_path"))
    return latest_df.select("table_dir", F.inline(F.array(F.struct(*columns))))


def items_by_id(items: Column, id_field: str) -> Column:
    """Return (id, item) structs sorted by id, dropping null ids and keeping the first item for each id."""

    def to_sort_key(item: Column, position: Column) -> Column:
        return F.struct(
            get_integer_field(item, id_field).alias("id"), position.alias("place")
        )

    def deduplicate(keys: Column) -> Column:
        # Null ids sort first and match the null returned for index -1, so they are all dropped.
        return F.filter(
            keys, lambda key, index: ~key["id"].eqNullSafe(F.get(keys, index - 1)["id"])
        )

    def build_entries(items: Column) -> Column:
        keys = let(F.sort_array(F.transform(items, to_sort_key)), deduplicate)
        return F.transform(
            keys,
            lambda key: F.struct(
                key["id"].alias("id"), items[key["place"]].alias("item")
            ),
        )

    return let(items, build_entries)


def find_referenced_item(
    document: Column, reference_field: str, array_field: str, id_field: str
) -> Column:
    """Return the first item in `array_field` whose id equals the document's `reference_field`, or null."""

    def find_by_id(target_id: Column) -> Column:
        items = get_array_field(document, array_field)
        return F.get(
            F.filter(
                items, lambda item: get_integer_field(item, id_field) == target_id
            ),
            0,
        )

    return let(get_integer_field(document, reference_field), find_by_id)


def current_schema(document: Column) -> Column:
    return find_referenced_item(document, "current-schema-id", "schemas", "schema-id")


def schema_fields(schema: Column) -> Column:
    """Return a schema's top-level fields as structs of (id, name, type, required, doc)."""

    def parse_field(entry: Column) -> Column:
        field = entry["item"]
        field_type = F.when(is_object(member(field, "type")), "nested").otherwise(
            get_string_field(field, "type")
        )
        return F.struct(
            entry["id"].alias("id"),
            get_string_field(field, "name").alias("name"),
            field_type.alias("type"),
            get_boolean_field(field, "required").alias("required"),
            get_string_field(field, "doc").alias("doc"),
        )

    return F.transform(
        items_by_id(get_array_field(schema, "fields"), "id"), parse_field
    )


def table_schemas(files: DataFrame) -> DataFrame:
    """Return (table_dir, schema_id, is_current, fields) for each schema in a table's current document."""
    document = F.col("document")
    tables_df = current_documents(
        files,
        get_integer_field(document, "current-schema-id").alias("current_id"),
        items_by_id(get_array_field(document, "schemas"), "schema-id").alias("schemas"),
    )
    return tables_df.select("table_dir", "current_id", F.inline("schemas")).select(
        "table_dir",
        F.col("id").alias("schema_id"),
        F.col("id").eqNullSafe(F.col("current_id")).alias("is_current"),
        schema_fields(F.col("item")).alias("fields"),
    )
