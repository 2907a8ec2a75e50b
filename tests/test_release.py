"""Tests for the release step, the resumable end-to-end pipeline and the CLI."""

import pytest

from articlemill import cli
from articlemill.plans import release
from tests import awkward
from tests.helpers import (
    assert_same_rows,
    read_records,
    collect_rows,
    write_tables,
)

SPLITS = ("train", "validation", "test")
STAGES = ("stages/counted", "stages/selected", "stages/split", "processed/basic/parts")


def read_released_parts(root, split):
    return read_records(root / "processed" / "basic" / "parts" / f"split={split}")


def stage_files(root):
    return [sorted((root / stage).rglob("part-*")) for stage in STAGES]


@pytest.mark.parametrize(
    "folder, next_step",
    [("counted", "select"), ("splits", "release"), ("parts", "profile")],
)
@pytest.mark.usefixtures("spark")
def test_rejects_incomplete_upstream_output(tmp_path, folder, next_step):
    (tmp_path / folder / "_temporary").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="unfinished"):
        cli.main([next_step, str(tmp_path)])


def test_resumes_interrupted_run(spark, awkward_root, tmp_path, monkeypatch):
    original_write_table = release.write_table

    def interrupt_split_stage(df, output_dir):
        if output_dir.endswith("split"):
            original_write_table(df.limit(3), output_dir)
            raise InterruptedError
        return original_write_table(df, output_dir)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "write_table", interrupt_split_stage)
        release.build_corpus_job(spark, awkward_root, tmp_path)
    completed_stage_files = stage_files(tmp_path)[:2]

    resumed_df = release.build_corpus_job(spark, awkward_root, tmp_path)

    assert stage_files(tmp_path)[:2] == completed_stage_files
    assert_same_rows(
        resumed_df, collect_rows(release.build_corpus_job(spark, awkward_root))
    )


def test_reruns_only_stages_affected_by_a_change(spark, tmp_path):
    lines = awkward.tables()["article_lines"]

    def run_and_flag_rebuilt_stages(**job_kwargs):
        files_before = stage_files(tmp_path)
        release.build_corpus_job(spark, tmp_path, tmp_path, **job_kwargs)
        return [old != new for old, new in zip(files_before, stage_files(tmp_path))]

    write_tables(tmp_path, {"article_lines": lines[:100]})
    assert run_and_flag_rebuilt_stages() == [True, True, True, True]
    assert run_and_flag_rebuilt_stages() == [False, False, False, False]
    assert run_and_flag_rebuilt_stages(seed=1) == [False, False, True, True]
    write_tables(tmp_path, {"article_lines": lines[100:]})
    assert run_and_flag_rebuilt_stages(seed=1) == [True, True, True, True]
    part_file = tmp_path / "article_lines.parquet" / "part-0.parquet"
    part_file.write_bytes(part_file.read_bytes())
    assert run_and_flag_rebuilt_stages(seed=1) == [True, True, True, True]
