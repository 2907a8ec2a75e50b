"""Check that each job with a DuckDB reference query returns the same rows as that query."""

from pathlib import Path

import duckdb
import pytest

import articlemill
from articlemill.catalog import JOBS
from articlemill.schemas import TABLES
from tests.helpers import assert_same_rows

STATEMENTS = {
    file.stem: file for file in sorted(Path(articlemill.__path__[0]).rglob("*.sql"))
}


def _assert_matches_sql(spark, root, name):
    job, sql_path = JOBS[name], STATEMENTS[name]
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(root, f"{table}.parquet")
            conn.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
                table
            )
        expected = conn.sql(sql_path.read_text(encoding="utf-8")).to_arrow_table()
    result = job(spark, root)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


def test_every_sql_file_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_root, name):
    _assert_matches_sql(spark, data_root, name)


@pytest.mark.parametrize(
    "name",
    ["filter_articles_job", "filter_verdicts", "funnel_stage_profile"],
)
def test_selection_matches_sql_when_eligible_articles_exceed_limit(
    spark, large_root, name
):
    _assert_matches_sql(spark, large_root, name)
