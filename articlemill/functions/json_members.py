"""Extract the top-level members of a JSON object verbatim, without size or depth limits.

Spark's parser rejects very long numbers and keys, deep nesting and duplicate keys in nested
objects, and it does not preserve the raw text of values. This scanner is a fallback for the few
lines that Spark rejects, and also extracts fields that must be passed through unchanged.
"""

import json
import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from articlemill.runtime.session import ship_package

_WHITESPACE = " \t\r\n"
_STRING_PATTERN = r'''"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'''
_SCALAR_PATTERN = (
    r"true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
)
_TOKEN_PATTERN = re.compile(
    rf"[{_WHITESPACE}]*+(?:(?P<s>{_STRING_PATTERN})|(?P<v>{_SCALAR_PATTERN})|([\[\]{{}},:]))"
)

#: Token kinds: ``s`` (string), ``v`` (other scalar), ``n`` (member name) or the punctuation itself.
_VALUE, _NAME = "sv{[", "n"


def members(line: str) -> dict[str, str] | None:
    """Return each member's raw JSON by name, or ``None`` if the line is not one valid object.

    For duplicate names, the last value is kept.
    """
    fields = {}
    bracket_stack = []
    expected = "{"
    pos = 0
    while token := _TOKEN_PATTERN.match(line, pos):
        kind = token.lastgroup or token[token.lastindex]
        pos = token.end()
        if kind == "s" and _NAME in expected:
            kind = _NAME
        if kind not in expected:
            return None
        if kind in "{[":
            bracket_stack.append("}" if kind == "{" else "]")
            expected = (_NAME if kind == "{" else _VALUE) + bracket_stack[-1]
        elif kind == ",":
            expected = _NAME if bracket_stack[-1] == "}" else _VALUE
        elif kind == _NAME:
            expected = ":"
            if len(bracket_stack) == 1:
                name = decode_json_value(token["s"])
        elif kind == ":":
            expected = _VALUE
            if len(bracket_stack) == 1:
                value_start = pos
        else:
            if kind in "}]":
                bracket_stack.pop()
            if not bracket_stack:
                return None if line[pos:].strip(_WHITESPACE) else fields
            if len(bracket_stack) == 1:
                fields[name] = line[value_start:pos].lstrip(_WHITESPACE)
            expected = "," + bracket_stack[-1]
    return None


def matches_json_type(raw_json: str, expected_type: DataType) -> bool:
    """Return whether valid JSON is null or matches the expected string or nested array type."""

    def build_pattern(data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            return rf"null|\[(?:[{_WHITESPACE},]|{build_pattern(data_type.elementType)})*+\]"
        return f"null|{_STRING_PATTERN}"

    return re.fullmatch(build_pattern(expected_type), raw_json) is not None


def decode_json_value(raw_json: str) -> str | list | None:
    """Decode a JSON string or nested array. As in Spark, unpaired surrogates become ``?``."""

    def replace_lone_surrogates(item: str | list | None) -> str | list | None:
        if isinstance(item, list):
            return [replace_lone_surrogates(element) for element in item]
        return item and item.encode(errors="replace").decode()

    return replace_lone_surrogates(json.loads(raw_json))


def parse_json_members(
    convert: Callable[[dict[str, str]], object],
    return_type: DataType,
    line: Column,
    condition: Column,
) -> Column:
    """Apply ``convert`` to the ``members`` of each JSON object line where ``condition`` is true.

    Other rows yield null. Their lines are still sent to the UDF, unparsed, so that the byte limit
    ends each batch and bounds the number of rows buffered in the JVM while awaiting results.
    """
    arrow_type = to_arrow_type(return_type)

    def read_lines(lines: pa.Array, mask: pa.Array) -> pa.Array:
        values = [None] * len(lines)
        for row in pc.indices_nonzero(mask).to_pylist():
            fields = members(
                lines[row].as_buffer().to_pybytes().decode(errors="replace")
            )
            values[row] = None if fields is None else convert(fields)
        return pa.array(values, arrow_type)

    ship_package(SparkSession.active())
    return arrow_udf(read_lines, return_type)(line, condition & line.isNotNull())
