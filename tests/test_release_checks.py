"""Tests for labelling a release's sections and auditing its articles."""

import re
from articlemill.operators.keywords import load_keywords
from articlemill.operators.sections import label_sections
from articlemill.plans import profiling, release
from articlemill.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows, write_records


def test_join_based_keyword_lookup_produces_same_labels(spark, sample_root):
    articles = read_table(spark, sample_root, "split_articles")
    joined_keywords = load_keywords(
        read_table(spark, sample_root, "section_keywords"), max_listed=5
    )
    assert_same_rows(
        label_sections(articles, joined_keywords),
        collect_rows(label_sections(articles)),
    )


def test_split_files_are_labelled_profiled_and_audited(spark, tmp_path):
    headings = ["Results and Discussion"]
    article = {"article_id": "a", "section_names": headings, "sections": [[], ["x"]]}
    for split in ("train", "val", "test"):
        write_records(tmp_path / f"{split}.txt", [article] * (split != "train"))
    labelled_df = release.label_sections_job(spark, tmp_path, tmp_path).filter(
        "split = 'test'"
    )
    assert sorted(labelled_df["section_id", "section_text"].collect()) == [
        ("c", ""),
        ("o", "x"),
    ]
    sections_dir = tmp_path / "processed" / "sections"
    assert (
        profiling.profile_sections_job(
            spark, sections_dir, summary_column="heading"
        ).count()
        == 12
    )
    audit_df = release.audit_release_job(spark, tmp_path, tmp_path)["split", "faults"]
    assert dict(audit_df.collect()) == {"val": [], "test": ["leaked_id"]}
