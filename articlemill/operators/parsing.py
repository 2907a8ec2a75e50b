"""Parse raw JSON lines into typed articles and profile their top-level fields."""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    inline,
    inline_outer,
    lit,
    map_entries,
    map_keys,
    reverse,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from articlemill.functions.evaluation import evaluate_once
from articlemill.functions.json_members import (
    decode_json_value,
    matches_json_type,
    parse_json_members,
)
from articlemill.functions.strict_json import (
    has_type,
    json_kind,
    parse_with_sentinel,
    extract_single_object,
)
from articlemill.schemas import ARTICLE, TEXT, build_schema

GOOD = "good"
BLANK = "blank"
WRONG_TYPE = "wrong_type"
MALFORMED = "malformed"

#: Fields outside the article schema: their names and a JSON object containing them.
EXTRA_FIELDS = build_schema(extra_names=ArrayType(TEXT), extra_json=TEXT)

_UNTYPED_ARTICLE = build_schema(**dict.fromkeys(ARTICLE.names, VariantType()))
_ARTICLE_WITH_STATUS = build_schema(ARTICLE, status=TEXT)
_FIELD_TYPES_SCHEMA = ArrayType(build_schema(field_name=TEXT, json_kind=TEXT))

#: Maps the first character of a JSON value to its type. Any other character indicates a number.
_JSON_TYPE_BY_PREFIX = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
    "n": "null",
}


def is_valid_line() -> Column:
    """Return a predicate that matches rows whose ``status`` is ``good``."""
    return col("status") == GOOD


def _with_json_object(lines_df: DataFrame, schema: DataType) -> DataFrame:
    """Add an ``_object`` column with the parsed JSON object, or null if Spark cannot parse one."""
    line = col("line")
    wrapped_df = lines_df.withColumn(
        "_object", evaluate_once(parse_with_sentinel(line, schema))
    )
    return wrapped_df.withColumn(
        "_object", evaluate_once(extract_single_object(line, col("_object")))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate raw lines, adding ``status`` and the five article columns.

    A line is ``good`` if it is a single valid JSON object whose article fields are missing, null
    or of their declared types; extra fields are allowed. Any other object is ``wrong_type``,
    empty or whitespace-only lines are ``blank``, and everything else is ``malformed``.

    Valid rows have their article columns populated and ``line`` set to null. Invalid rows keep
    ``line`` for the quarantine output and have null in all five article columns.
    """
    line, record = col("line"), col("_object")
    matches_schema = reduce(
        and_, (has_type(record[field.name], field.dataType) for field in ARTICLE)
    )
    typed_columns = (
        record[field.name].cast(field.dataType).alias(field.name) for field in ARTICLE
    )
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in ARTICLE
    )
    validated_record = when(
        matches_schema, struct(*typed_columns, lit(GOOD).alias("status"))
    ).otherwise(struct(*null_columns, lit(WRONG_TYPE).alias("status")))
    fallback_record = parse_json_members(
        _validate_article, _ARTICLE_WITH_STATUS, line, record.isNull()
    )
    parsed_df = (
        _with_json_object(lines_df, _UNTYPED_ARTICLE)
        .withColumn(
            "_object", evaluate_once(when(record.isNotNull(), validated_record))
        )
        .withColumn("_object", evaluate_once(coalesce(record, fallback_record)))
    )
    unparsed_status = when(line.rlike(r"[^ \t\r\n]"), MALFORMED).otherwise(BLANK)
    parsed_df = parsed_df.withColumn(
        "status", coalesce(record["status"], unparsed_status)
    )
    fields = {name: record[name] for name in ARTICLE.names}
    return parsed_df.withColumns({**fields, "line": when(~is_valid_line(), line)}).drop(
        "_object"
    )


def _validate_article(found: dict[str, str]) -> dict:
    values = {field: found.get(field.name, "null") for field in ARTICLE}
    if not all(
        matches_json_type(value, field.dataType) for field, value in values.items()
    ):
        return {"status": WRONG_TYPE}
    return {"status": GOOD} | {
        field.name: decode_json_value(value) for field, value in values.items()
    }


def with_extra_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``EXTRA_FIELDS`` columns for non-null fields outside the article schema, kept as raw JSON."""
    extra_fields = parse_json_members(
        _extract_extra_fields, EXTRA_FIELDS, col("line"), lit(True)
    )
    return lines_df.select("*", inline_outer(array(extra_fields)))


def _extract_extra_fields(found: dict[str, str]) -> tuple[list[str], str]:
    names = sorted(
        name for name in found if name not in ARTICLE.names and found[name] != "null"
    )
    members_json = ",".join(
        f"{json.dumps(name, ensure_ascii=False)}:{found[name]}" for name in names
    )
    # Line breaks would split a JSON Lines record. They only occur between tokens, so replacing them is safe.
    return names, "{" + members_json.replace("\r", " ").replace("\n", " ") + "}"


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file, top-level field and JSON type.

    Lines that are not JSON objects are skipped. For duplicate keys in a line, the last value is used.
    """
    record = col("_object")
    entries = map_entries(record)
    keys = map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return size(keys) - array_position(reverse(keys), entry["key"]) == index

    def infer_field_type(entry: Column) -> Column:
        json_type = json_kind(entry["value"])
        return struct(entry["key"].alias("field_name"), json_type.alias("json_kind"))

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    deduplicated_entries = when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
    fallback_types = parse_json_members(
        _infer_field_types, _FIELD_TYPES_SCHEMA, col("line"), record.isNull()
    )
    return (
        _with_json_object(lines_df, MapType(TEXT, VariantType()))
        .withColumn(
            "_object", evaluate_once(transform(deduplicated_entries, infer_field_type))
        )
        .select("file_name", "line_id", inline(coalesce(record, fallback_types)))
        .groupBy("file_name", "field_name", "json_kind")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def _infer_field_types(found: dict[str, str]) -> list[tuple[str, str]]:
    return [
        (name, _JSON_TYPE_BY_PREFIX.get(value[0], "number"))
        for name, value in found.items()
    ]
