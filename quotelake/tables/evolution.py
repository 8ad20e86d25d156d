"""Read-time schema evolution: old data is upgraded on read, without rewriting files.

Each later schema version is applied in order. Dropping a column is therefore permanent, and
its values do not reappear if a later version reuses the name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from quotelake.errors import SchemaMismatch
from quotelake.functions.quoting import quote_name

# Maps each type to the types it can be widened to losslessly.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint"),
    "smallint": ("int", "bigint"),
    "int": ("bigint",),
    "float": ("double",),
}


@dataclass(frozen=True)
class SchemaVersion:
    """A schema and its column renames (old name to new name) relative to the previous version."""

    schema: StructType
    renames: Mapping[str, str] = field(default_factory=dict)

    def changed(
        self,
        rename: Mapping[str, str] | None = None,
        drop: Sequence[str] = (),
        widen: Mapping[str, DataType] | None = None,
        add: Mapping[str, DataType] | None = None,
    ) -> SchemaVersion:
        """Return the next schema version. Arguments refer to existing columns by their current names."""
        rename, widen, add = dict(rename or {}), widen or {}, add or {}
        unknown_columns = {*rename, *drop, *widen} - set(self.schema.names)
        if unknown_columns:
            raise SchemaMismatch(f"no such columns: {sorted(unknown_columns)}")
        for name, wider_type in widen.items():
            _require_widening(name, self.schema[name].dataType, wider_type)
        fields = [
            StructField(
                rename.get(old_field.name, old_field.name),
                widen.get(old_field.name, old_field.dataType),
            )
            for old_field in self.schema
            if old_field.name not in drop
        ] + [StructField(name, data_type) for name, data_type in add.items()]
        names = [*(new_field.name for new_field in fields), *drop]
        if len(set(names)) < len(names):
            raise SchemaMismatch(
                "a name is used twice, or is dropped and reused in one change"
            )
        return SchemaVersion(StructType(fields), rename)

    def adopt(self, df: DataFrame) -> DataFrame:
        """Migrate `df` from the previous schema version to this one."""
        source_fields = {
            old_field.name: old_field
            for old_field in df.schema
            if old_field.name not in self.renames
        }
        source_fields |= {
            new_name: df.schema[old_name] for old_name, new_name in self.renames.items()
        }

        def resolve_column(new_field: StructField) -> Column:
            if new_field.name not in source_fields:
                return F.lit(None)
            _require_widening(
                new_field.name,
                source_fields[new_field.name].dataType,
                new_field.dataType,
            )
            return F.col(quote_name(source_fields[new_field.name].name))

        return df.select(
            *(resolve_column(f).cast(f.dataType).alias(f.name) for f in self.schema)
        )


def upgrade(
    df: DataFrame, later_versions: Sequence[SchemaVersion], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `later_versions` to `df` in order, passing through the unversioned columns in `keep`."""
    passthrough_fields = [df.schema[name] for name in keep]
    for version in later_versions:
        df = SchemaVersion(
            StructType([*passthrough_fields, *version.schema]), version.renames
        ).adopt(df)
    return df


def downgrade(
    df: DataFrame, versions: Sequence[SchemaVersion], keep: Sequence[str] = ()
) -> DataFrame:
    """Migrate `df` from the last of the consecutive `versions` back to the first, preserving all rows.

    Renames are reversed. Dropped columns and values that overflow their old type become null.
    """
    for old_version, new_version in reversed(list(pairwise(versions))):
        source_names = (
            new_version.renames.get(name, name) for name in old_version.schema.names
        )
        exprs = (
            F.col(quote_name(name)) if name in new_version.schema.names else F.lit(None)
            for name in source_names
        )
        expr_field_pairs = zip(exprs, old_version.schema, strict=True)
        df = df.select(
            *keep,
            *(expr.try_cast(f.dataType).alias(f.name) for expr, f in expr_field_pairs),
        )
    return df


def read_evolved(
    spark: SparkSession,
    versions: Sequence[SchemaVersion],
    paths_by_version: Mapping[int, str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read files from multiple schema versions into the latest schema, adding a `schema_version` column.

    `paths_by_version` maps each 1-based version number to the folder written with that schema.
    """
    upgraded_dfs = []
    for version_number, path in paths_by_version.items():
        df = spark.read.load(path, file_format, versions[version_number - 1].schema)
        upgraded_dfs.append(
            upgrade(df, versions[version_number:]).withColumn(
                "schema_version", F.lit(version_number)
            )
        )
    return reduce(DataFrame.unionByName, upgraded_dfs)


def _require_widening(name: str, old_type: DataType, new_type: DataType) -> None:
    if isinstance(old_type, DecimalType) and isinstance(new_type, DecimalType):
        is_lossless = (
            new_type.scale == old_type.scale
            and new_type.precision >= old_type.precision
        )
    else:
        is_lossless = new_type.simpleString() in (
            old_type.simpleString(),
            *_WIDER_TYPES.get(old_type.simpleString(), ()),
        )
    if not is_lossless:
        raise SchemaMismatch(
            f"{name}: {old_type.simpleString()} does not widen to {new_type.simpleString()}"
        )
