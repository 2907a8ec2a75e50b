"""Helpers for reading and writing test tables without Spark and for comparing results."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from articlemill.schemas import TABLES


def write_tables(root: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write each table as a folder of ``files`` Parquet files and return the data root."""
    for name, rows in tables.items():
        folder = root / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        start_index = len(list(folder.iterdir()))
        for index in range(files):
            part = pa.Table.from_pylist(
                rows[index::files], to_arrow_schema(TABLES[name])
            )
            pq.write_table(part, folder / f"part-{start_index + index}.parquet")
    return str(root)


def read_table_rows(root: str, name: str) -> list[dict]:
    return pq.read_table(
        Path(root) / f"{name}.parquet", columns=TABLES[name].names
    ).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_columns(rows, *columns) -> list[dict]:
    return [{name: row.get(name) for name in columns} for row in rows]


def write_records(path: Path, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(record) + "\n" for record in records))


def read_records(path: Path) -> list[dict]:
    """Read a JSON Lines file or a folder of part files. Return ``[]`` if the path is missing."""
    files = [path] if path.is_file() else sorted(path.glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows match, ignoring order, with a float tolerance of 1e-9."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)

    def sort_key(row):
        values = (row[name] for name in sorted(row))
        return repr(
            [round(value, 5) if isinstance(value, float) else value for value in values]
        )

    def with_approx_floats(row):
        return {
            name: (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for name, value in row.items()
        }

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == with_approx_floats(
            expected_row
        ), f"{actual_row!r:.600} instead of {expected_row!r:.600}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
