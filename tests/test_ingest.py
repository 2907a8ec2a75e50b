"""Tests for parsing raw lines and upserting into the counted articles table."""

import json

import pyarrow.parquet as pq
import pytest

from articlemill.functions.json_members import members
from articlemill.operators.parsing import profile_json_fields, parse_lines


def make_lines_df(spark, lines):
    rows = [(line_id, "file", line) for line_id, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_parses_valid_json_regardless_of_length_or_nesting_depth(spark):
    long_name = "n" * 60_000
    nested_array = "[" * 100_000 + "]" * 100_000
    values = {"number": "9" * 5000, "array": nested_array, "object": '{"k": 1, "k": 2}'}
    prefix = '{"article_id": "a\\ud800", "sections": [["é", null], null]'
    valid_lines = [f'{prefix}, "meta": {value}}}' for value in values.values()]
    valid_lines.append(f'{prefix}, "{long_name}": true}}')
    wrong_type_lines = [f'{{"article_text": {value}}}' for value in values.values()]
    lines_df = make_lines_df(
        spark, [*valid_lines, *wrong_type_lines, f'{{"meta": [{nested_array}}}']
    )

    parsed_df = (
        parse_lines(lines_df)
        .orderBy("line_id")
        .select("status", "article_id", "sections")
    )
    assert parsed_df.collect() == [
        *[("good", "a?", [["é", None], None])] * 4,
        *[("wrong_type", None, None)] * 3,
        ("malformed", None, None),
    ]
    assert {row[1:4] for row in profile_json_fields(lines_df).collect()} == {
        *(
            (name, json_type, 1)
            for name in ("meta", "article_text")
            for json_type in values
        ),
        ("article_id", "string", 4),
        ("sections", "array", 4),
        (long_name, "boolean", 1),
    }


JSON_PIECES = [
    *'{}[]:," \\',
    '"a"',
    '"b":',
    '"\\u00e9"',
    "0",
    "-1.5e3",
    "01",
    "null",
    "true",
    "\t",
]


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    profile_df = profile_json_fields(
        make_lines_df(spark, ['{"a": 1, "b": null, "a": "x"}'])
    )
    actual = {
        (row.field_name, row.json_kind, row.line_count) for row in profile_df.collect()
    }
    assert actual == {("a", "string", 1), ("b", "null", 1)}
