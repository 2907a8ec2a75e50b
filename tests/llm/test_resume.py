"""Tests for resuming an interrupted pipeline. The password in this file is fake."""

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from articlemill.llm.stages import resume_stages
from tests.llm.corpora import make_documents_df, collect_sorted_tuples


def add_documents(spark, directory, rows) -> str:
    make_documents_df(spark, rows).write.mode("append").parquet(
        f"{directory}/documents.parquet"
    )
    return str(directory)


def test_runs_only_incomplete_and_stale_stages(spark, tmp_path):
    root = add_documents(spark, tmp_path, [(1, "a"), (2, "b"), (3, None)])
    started = []

    def make_filter_stage(name, condition):
        def stage(_, docs, __):
            started.append(name)
            return docs.filter(condition)

        return name, stage

    def resume(*stages):
        started.clear()
        return resume_stages(spark, root, stages, str(tmp_path / "out"))

    first = make_filter_stage("first", "doc_id > 1")
    second = make_filter_stage("second", "doc_id > 3")
    with pytest.raises(Exception, match="stopped"):
        resume(
            first,
            make_filter_stage(
                "second", assert_true(col("doc_id") < 3, "stopped").isNull()
            ),
        )
    outputs = resume(first, second)
    assert started == ["second"] and [output.rows for output in outputs] == [2, 0]
    assert resume(first, second) == outputs and started == []

    add_documents(spark, tmp_path, [(4, "d")])
    latest_df = spark.read.parquet(resume(first, second)[-1].folder)
    assert started == ["first", "second"] and collect_sorted_tuples(
        latest_df, "doc_id", "text"
    ) == [(4, "d")]
    assert spark.read.parquet(outputs[0].folder).count() == 2


def test_cli_reports_selected_stages(spark, tmp_path, capsys):
    root = add_documents(
        spark, tmp_path, [(1, "use password=madeupword here"), (2, None)]
    )
    skip_args = [f"--skip={name}" for name, _ in corpus_pipeline.STAGES[:3]]
    corpus_pipeline.main([root, str(tmp_path / "out"), *skip_args])
    scan_report, packing_report = (
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert (scan_report[:2], packing_report[:2]) == (
        ["secret_scan", "2"],
        ["packing", "2"],
    )
    texts = dict(spark.read.parquet(scan_report[2]).collect())
    assert texts == {1: "use [REDACTED] here", 2: None}
