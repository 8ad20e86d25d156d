"""Table inventory, metadata version checks and schema evolution reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.binding import let
from quotelake.functions.dates import from_epoch_millis
from quotelake.functions.variants import (
    get_integer_field,
    get_array_field,
    get_string_field,
)
from quotelake.metadata.documents import (
    current_schema,
    items_by_id,
    find_referenced_item,
    parse_documents,
    table_dir,
    table_schemas,
)
from quotelake.operators.ordered import OrderedGroups, previous
from quotelake.tables.catalog import FORMAT_PROPERTY

NO_SNAPSHOT = -1

_VERSION_IN_PATH = r"/metadata/([0-9]+)[^/]*\z"


def inventory(files: DataFrame) -> DataFrame:
    """Return one row per table with its metadata file counts and attributes from its current document."""
    document = F.col("document")
    readable_path = F.when(document.isNotNull(), F.col("file_path"))
    tables_df = (
        parse_documents(files)
        .groupBy("table_dir")
        .agg(
            F.count("*").alias("files"),
            F.count_if(document.isNull()).alias("unreadable_files"),
            F.max(readable_path).alias("current_file"),
            F.max_by(document, readable_path).alias("document"),
        )
    )

    def count_columns(schema: Column) -> Column:
        return F.when(
            schema.isNotNull(),
            F.size(items_by_id(get_array_field(schema, "fields"), "id")),
        )

    def format_partition_spec(spec: Column) -> Column:
        names = F.transform(
            get_array_field(spec, "fields"),
            lambda field: get_string_field(field, "name"),
        )
        return F.when(spec.isNotNull(), F.array_join(names, ","))

    attributes = {
        "format_version": get_integer_field(document, "format-version"),
        "last_updated": from_epoch_millis(
            get_integer_field(document, "last-updated-ms")
        ),
        "file_format": F.coalesce(
            get_string_field(document, "properties", FORMAT_PROPERTY), F.lit("parquet")
        ),
        "column_count": let(current_schema(document), count_columns),
        "partitioning": let(
            find_referenced_item(
                document, "default-spec-id", "partition-specs", "spec-id"
            ),
            format_partition_spec,
        ),
        "snapshot_count": F.size(
            items_by_id(get_array_field(document, "snapshots"), "snapshot-id")
        ),
        "current_snapshot_id": F.nullif(
            get_integer_field(document, "current-snapshot-id"), F.lit(NO_SNAPSHOT)
        ),
    }
    attribute_columns = {
        name: F.when(document.isNotNull(), expr) for name, expr in attributes.items()
    }
    return tables_df.withColumns(attribute_columns).drop("document")


def find_version_anomalies(files: DataFrame) -> DataFrame:
    """Find duplicates and gaps in each table's metadata version sequence, using only file paths.

    A version is 'forked' if it has several files, e.g. after a race between writers. A range of versions is
    'missing' only if it lies between two existing versions, since older ones may have been cleaned up.
    """
    version = F.col("version")
    prev_version = F.col("before")
    parsed_version = (
        F.regexp_extract("file_path", _VERSION_IN_PATH, 1)
        .try_cast("int")
        .alias("version")
    )
    versions_df = (
        files.groupBy(table_dir(), parsed_version)
        .agg(F.count("*").alias("files"))
        .filter(version.isNotNull())
    )
    ordered_versions = OrderedGroups.of(
        versions_df, ["table_dir"], ["version"], size_bound=files.count()
    )

    def build_anomaly(name: str, first: Column, last: Column, count: Column) -> Column:
        return F.struct(
            F.lit(name).alias("fault"),
            first.alias("first_version"),
            last.alias("last_version"),
            count.alias("files"),
        )

    anomalies = F.array(
        F.when(
            F.col("files") > 1,
            build_anomaly("forked", version, version, F.col("files")),
        ),
        F.when(
            prev_version < version - 1,
            build_anomaly("missing", prev_version + 1, version - 1, F.lit(0)),
        ),
    )
    return (
        ordered_versions.add(before=previous(version))
        .rows()
        .select("table_dir", F.inline(F.array_compact(anomalies)))
    )


def schema_changes(files: DataFrame) -> DataFrame:
    """Return the changes between consecutive schemas of each table, matching fields by id."""
    old_field, new_field = F.col("old"), F.col("new")

    def index_by_id(fields: Column) -> Column:
        return F.map_from_arrays(fields["id"], fields)

    def detect_change(attribute: str, change_type: str) -> Column:
        return F.when(
            ~old_field[attribute].eqNullSafe(new_field[attribute]), change_type
        )

    modifications = F.array(
        detect_change("name", "renamed"),
        detect_change("type", "retyped"),
        detect_change("required", "nullability"),
    )
    changes = (
        F.when(old_field.isNull(), F.array(F.lit("added")))
        .when(new_field.isNull(), F.array(F.lit("dropped")))
        .otherwise(F.array_compact(modifications))
    )
    field_pairs = F.map_zip_with(
        index_by_id(F.col("fields_before")),
        index_by_id(F.col("fields")),
        lambda field_id, before, after: F.struct(
            field_id.alias("field_id"), before.alias("old"), after.alias("new")
        ),
    )
    return (
        table_schemas(files)
        .withColumn(
            "fields_before",
            F.lag("fields").over(Window.partitionBy("table_dir").orderBy("schema_id")),
        )
        .select("table_dir", "schema_id", F.inline(F.map_values(field_pairs)))
        .select(
            "table_dir",
            "schema_id",
            "field_id",
            F.explode(changes).alias("change"),
            old_field["name"].alias("old_name"),
            new_field["name"].alias("new_name"),
            old_field["type"].alias("old_type"),
            new_field["type"].alias("new_type"),
        )
    )
