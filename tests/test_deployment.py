"""Tests for cluster conditions: workers without the package installed, and task retries."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext

import articlemill
from articlemill.operators.funnel import select_articles
from articlemill.operators.sampling import mark_fraction, shuffle
from articlemill.operators.splitting import split_articles
from articlemill.sources.outputs import write_splits
from articlemill.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows

_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from articlemill.plans.counting import count_tokens_job
from articlemill.runtime.session import build_session
from articlemill.streaming.jobs import stream_count_tokens

spark = build_session("local[2]")
for job in (stream_count_tokens, count_tokens_job):
    assert not job(spark, sys.argv[2]).isEmpty()
"""


def inject_task_failure(df):
    """Return the same rows from tasks that fail midway once and reorder their output on retry."""

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch[::-1] if is_retry else batch
            if not is_retry:
                raise ConnectionError

    return df.mapInArrow(fail_first_attempt, df.schema)


OPERATIONS = {
    "shuffle": lambda df, _: shuffle(df),
    "fraction": lambda df, _: mark_fraction(df, 0.5),
    "selection": lambda df, _: select_articles(df, limit=30).articles,
    "split": lambda df, output_dir: write_splits(split_articles(df), output_dir),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_results_are_deterministic_under_task_retries(
    spark, awkward_root, tmp_path, name
):
    operation = OPERATIONS[name]
    df = read_table(spark, awkward_root, "counted_articles")
    expected = collect_rows(operation(df, str(tmp_path)))
    assert_same_rows(operation(inject_task_failure(df), str(tmp_path)), expected)
