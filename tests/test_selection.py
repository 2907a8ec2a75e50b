"""Tests for article selection, filtering and keyword matching."""

import pytest

from articlemill.functions.text import RAW_HEADING_TOKENIZER
from articlemill.operators.headings import kind_coverage, top_unmatched_words
from articlemill.operators.keywords import (
    DEFAULT_KEYWORDS,
    KeywordList,
    KeywordTable,
    load_keywords,
)
from articlemill.operators.selection import eligible
from articlemill.plans import selection
from articlemill.schemas import COUNTED_ARTICLE
from articlemill.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    write_tables,
)


def test_rescans_only_files_containing_selected_articles(spark, tmp_path):
    articles = [
        {
            "article_id": str(n),
            "article_text": ["word"] * n,
            "section_names": ["results"],
        }
        for n in range(40)
    ]
    root = write_tables(tmp_path, {"articles": articles}, files=10)
    result = selection.curate_articles(spark, root, limit=2)
    for number in range(8):
        # Corrupt the files that should be skipped so that reading any of them fails.
        (tmp_path / "articles.parquet" / f"part-{number}.parquet").write_text(
            "no Parquet"
        )
    assert sorted(row.article_id for row in result.collect()) == ["38", "39"]


def test_funnel_logs_zero_counts_for_empty_input(spark, empty_root, tmp_path):
    selection.funnel_counts(spark, empty_root, tmp_path)
    log = (tmp_path / "filterLog.txt").read_text()
    assert [line[-3:] for line in log.splitlines()] == [": 0"] * 3


def test_default_keywords_match_sample_table(spark, sample_root):
    stored = load_keywords(read_table(spark, sample_root, "section_keywords"))
    assert stored.keywords == DEFAULT_KEYWORDS.keywords


def test_nothing_matches_without_keywords(spark, awkward_root):
    articles = read_table(spark, awkward_root, "counted_articles")
    empty_keywords = KeywordList([])
    assert eligible(articles, empty_keywords).count() == 0
    assert [row.kinds for row in kind_coverage(articles, empty_keywords).collect()] == [
        ""
    ]


def test_large_keyword_table_falls_back_to_join_with_same_results(spark, awkward_root):
    keyword_table = load_keywords(
        read_table(spark, awkward_root, "section_keywords"), max_listed=5
    )
    assert isinstance(keyword_table, KeywordTable)
    articles = read_table(spark, awkward_root, "counted_articles")
    for transform in (
        eligible,
        kind_coverage,
        lambda df, keywords: top_unmatched_words(df, keywords, 100),
        lambda df, keywords: keywords.with_match(df, RAW_HEADING_TOKENIZER, "hit"),
    ):
        assert_same_rows(
            transform(articles, keyword_table),
            collect_rows(transform(articles, DEFAULT_KEYWORDS)),
        )
    assert eligible(articles, keyword_table).columns == COUNTED_ARTICLE.names
