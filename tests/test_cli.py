"""Tests for CLI job execution, help text and argument validation."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from articlemill import cli
from articlemill.catalog import JOBS, get_job_description


@pytest.mark.parametrize("name", JOBS)
def test_job_has_description_and_help_lists_options(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    options = set(inspect.signature(JOBS[name]).parameters)
    options -= {"spark", "data_root", "vocabularies", "shares", "tables"}
    assert all("--" + option.replace("_", "-") in help_text for option in options)
    assert get_job_description(JOBS[name]).endswith(".")


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.usefixtures("spark")
def test_prints_or_saves_report(sample_root, tmp_path, capsys):
    cli.main(["topk_longest", sample_root, "--limit", "3"])
    assert "rank_no" in capsys.readouterr().out
    cli.main(
        ["topk_longest", sample_root, "--limit", "3", "--result", str(tmp_path / "top")]
    )
    assert pq.read_table(tmp_path / "top")["rank_no"].to_pylist() == [1, 2, 3]


def test_rejects_zero_batches(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["upsert_counted_articles", str(tmp_path), "--batches", "0"])
    assert "at least 1" in capsys.readouterr().err


def test_rejects_unknown_vocabulary(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["count", str(tmp_path), "--vocabulary", "other=file.json"])
    assert "NAME=FILE with a name from ['led', 'px']" in capsys.readouterr().err
