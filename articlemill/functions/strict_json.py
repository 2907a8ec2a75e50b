"""Strict JSON validation for cases where Spark's reader is too permissive.

``from_json`` ignores trailing content after the first value, accepts single quotes and ``NaN``,
and coerces numbers and objects in string fields to strings. These expressions detect such lines
without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    schema_of_variant,
    size,
    substring,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StringType

from articlemill.schemas import build_schema

#: Lifts the parser's limits on strings, numbers and nesting, for files with an explicit schema.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

#: Variants are built recursively, so the nesting limit is kept to prevent a stack overflow.
_STRICT_JSON_OPTIONS = {
    "maxStringLen": UNLIMITED_JSON_OPTIONS["maxStringLen"],
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_with_sentinel(line: Column, item_type: DataType) -> Column:
    """Parse a line wrapped in a JSON array and followed by its own hash as a sentinel.

    The parser only reaches the sentinel after it has accepted the entire line. Pass the result
    to ``extract_single_object``. ``item_type`` is a struct or map type.
    """
    sentinel = xxhash64(line).cast("string")
    envelope_json = concat(
        lit('{"items":['), line, lit('],"seal":'), sentinel, lit("}")
    )
    envelope_schema = build_schema(
        items=ArrayType(item_type), seal=LongType(), error=StringType()
    )
    return from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)


def extract_single_object(line: Column, envelope: Column) -> Column:
    """Return the parsed value if the line is exactly one valid JSON object, otherwise null."""
    is_valid = envelope["error"].isNull() & (envelope["seal"] == xxhash64(line))
    return when(is_valid & (size(envelope["items"]) == 1), get(envelope["items"], 0))


def has_type(variant: Column, expected_type: DataType) -> Column:
    """Return whether a variant is missing, null or of the expected string or nested array type."""
    return variant.isNull() | schema_of_variant(variant).isin(
        _variant_types(expected_type)
    )


def _variant_types(data_type: DataType) -> list[str]:
    if isinstance(data_type, ArrayType):
        return [
            "VOID",
            *(f"ARRAY<{inner}>" for inner in _variant_types(data_type.elementType)),
        ]
    return ["VOID", data_type.simpleString().upper()]


def json_kind(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    names = {
        "STRI": "string",
        "BOOL": "boolean",
        "ARRA": "array",
        "OBJE": "object",
        "VOID": "null",
    }
    type_by_prefix = map_from_arrays(lit(list(names)), lit(list(names.values())))
    type_name = coalesce(schema_of_variant(variant), lit("VOID"))
    return coalesce(
        try_element_at(type_by_prefix, substring(type_name, 1, 4)), lit("number")
    )
