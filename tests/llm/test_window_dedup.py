"""Tests for removing word windows (n-grams) that already occur in an earlier document."""

import random

import pytest
from pyspark.sql.functions import lit

from articlemill.llm.window_dedup import remove_repeated_windows
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

COLUMNS = ("doc_id", "n_words", "n_removed", "removed", "kept_text")


def assert_matches_brute_force(spark, rows, window_size, partitions=3):
    result = remove_repeated_windows(
        make_documents_df(spark, rows, partitions), window_size
    )
    assert collect_sorted_tuples(result, *COLUMNS) == sort_rows(
        brute.without_repeated_windows(rows, window_size)
    )


@pytest.mark.parametrize("window, partitions", [(13, 1), (1, 3)])
def test_matches_brute_force(spark, window, partitions):
    assert_matches_brute_force(
        spark, corpora.make_corpus_with_duplicates(), window, partitions
    )


def test_matches_brute_force_when_records_are_relayed(spark, relayed):
    assert_matches_brute_force(
        spark, corpora.make_corpus_with_duplicates(seed=4), 13, partitions=9
    )


def test_null_ids_duplicate_ids_and_duplicate_rows(spark):
    assert_matches_brute_force(spark, corpora.make_corpus_with_edge_case_ids(), 13)


def test_removes_all_occurrences_from_text_longer_than_a_chunk(spark):
    rng = random.Random(3)
    passage = corpora.random_prose(rng, 20)
    long_text = f" {passage} ".join(
        corpora.random_prose(rng, 110_000) for _ in range(3)
    )
    assert_matches_brute_force(spark, [(1, passage), (2, long_text)], 13)


def test_empty_table_and_table_without_words(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).collect() == []
    assert_matches_brute_force(spark, [(1, None), (2, " ")], 13)


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    extra_columns = ["id", "variant", "row", "starts", "a.b"]
    docs = make_documents_df(spark, [(1, "a b"), (2, "a b c")]).select(
        "*", *(lit(name).alias(name) for name in [*extra_columns, "N_WORDS"])
    )
    result = remove_repeated_windows(docs, 2)
    assert result.columns == ["doc_id", "text", *extra_columns, *COLUMNS[1:]]
    assert collect_sorted_tuples(result, "starts", "n_words", "kept_text") == [
        ("starts", 2, "a b"),
        ("starts", 3, "c"),
    ]
