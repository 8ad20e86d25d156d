"""Strictly typed access to JSON stored as Spark variants.

`from_json` and `variant_get` coerce types, so the string "7" would be accepted as a number.
These accessors return null when a field is missing or does not have the requested type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.binding import let

# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
_END_SENTINEL = "quotelake: end of document"


def parse_json_strict(text: Column, as_type: str = "variant") -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value castable to `as_type`.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array and followed by a sentinel, which must parse as the second element.
    """
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return let(
        with_sentinel,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(pair, "$[0]", as_type),
        ),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return type_map[F.regexp_extract(F.schema_of_variant(value), "[A-Z]+", 0)]


def is_object(value: Column) -> Column:
    """Check for a JSON object. Only objects cast to a struct, and the cast does not inspect their fields."""
    return value.try_cast("struct<_: boolean>").isNotNull()


def member(value: Column, *path: str, as_type: str = "variant") -> Column:
    """Extract the nested field at `path`."""
    return F.try_variant_get(
        value, "$" + "".join(f"['{name}']" for name in path), as_type
    )


def get_array_field(value: Column, *path: str) -> Column:
    """Return the array at `path`, or an empty array if the field is missing or not an array."""
    return F.coalesce(member(value, *path, as_type="array<variant>"), F.array())


def get_string_field(value: Column, *path: str) -> Column:
    return _get_scalar_field(value, path, "STRING")


def get_integer_field(value: Column, *path: str) -> Column:
    """Return the field's exact value if it is an integer literal that fits in 64 bits, otherwise null."""
    return _get_scalar_field(value, path, "BIGINT")


def get_boolean_field(value: Column, *path: str) -> Column:
    return _get_scalar_field(value, path, "BOOLEAN")


def _get_scalar_field(
    value: Column, path: tuple[str, ...], expected_type: str
) -> Column:
    actual_type = F.schema_of_variant(member(value, *path))
    return F.when(
        actual_type == expected_type, member(value, *path, as_type=expected_type)
    )
