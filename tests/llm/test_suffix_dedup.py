"""Tests for suffix array construction and byte-level substring deduplication."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from articlemill.llm.suffix_array import build_suffix_arrays
from articlemill.llm.suffix_dedup import remove_repeated_strings
from articlemill.llm.texts import Texts
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed", "kept_bytes")

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00a\xff"), max_size=60).map(bytes)
periodic_bytes = st.builds(bytes.__mul__, st.binary(max_size=4), st.integers(0, 20))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(small_alphabet_bytes | periodic_bytes | st.binary(max_size=40), max_size=6)
)
def test_suffix_arrays_match_sorted_suffixes(strings):
    texts = Texts.of(pa.array(strings, pa.binary()))
    expected = [
        offset + start
        for offset, string in zip(texts.offsets.tolist(), strings)
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]
    assert build_suffix_arrays(texts).tolist() == expected


def assert_matches_brute_force(spark, rows, min_length, partitions=3):
    result = remove_repeated_strings(
        make_documents_df(spark, rows, partitions), min_length
    )
    assert collect_sorted_tuples(result, *COLUMNS) == sort_rows(
        brute.remove_repeated_substrings(rows, min_length)
    )


@pytest.mark.parametrize("length, partitions", [(200, 1), (21, 3), (5, 3)])
def test_matches_brute_force(spark, length, partitions):
    assert_matches_brute_force(
        spark, corpora.make_corpus_with_duplicates(), length, partitions
    )


def test_length_threshold_overlaps_and_document_boundaries(spark):
    rng = random.Random(5)
    a, b, c = (rng.randbytes(100).hex() for _ in range(3))
    texts = [
        f"<{a}>",
        f"[{a}]",
        f"<{b[1:]}>",
        f"[{b[1:]}]",
        c[:100],
        c[100:],
        c,
        "x" * 200,
    ]
    rows = list(enumerate([*texts, "y" * 201]))
    removed = collect_sorted_tuples(
        remove_repeated_strings(make_documents_df(spark, rows, 1)),
        "doc_id",
        "n_removed",
    )
    assert [count for _, count in removed] == [200, 200, 0, 0, 0, 0, 0, 0, 201]


def test_matches_brute_force_when_records_are_relayed(spark, relayed):
    assert_matches_brute_force(
        spark, corpora.make_corpus_with_duplicates(seed=4), 200, partitions=9
    )


def test_null_ids_duplicate_ids_and_duplicate_rows(spark):
    assert_matches_brute_force(spark, corpora.make_corpus_with_edge_case_ids(), 200)


def test_texts_longer_than_a_chunk(spark):
    rng = random.Random(3)
    filler = rng.randbytes(1_100_000).hex()
    passage = corpora.random_prose(rng, 3000)
    rows = [(1, f"<{passage}>{filler}({passage})"), (2, "ho " * 800_000)]
    result = remove_repeated_strings(make_documents_df(spark, rows))
    assert collect_sorted_tuples(result, "doc_id", "kept_bytes") == [
        (1, f"<>{filler}()".encode()),
        (2, b""),
    ]


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The multibyte characters next to the passage share a UTF-8 byte across the two documents.
    passage = random.Random(2).randbytes(120).hex()
    docs = make_documents_df(spark, [(1, f"1é{passage}ä1"), (2, f"2ĩ{passage}ö2")])
    assert collect_sorted_tuples(remove_repeated_strings(docs), "kept_bytes")[0] == (
        b"1\xc3\xa41",
    )
    char_aligned_df = remove_repeated_strings(docs, whole_characters=True)
    assert collect_sorted_tuples(char_aligned_df, "kept_bytes") == [(b"11",), (b"22",)]


def test_empty_table_and_table_without_text(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []
    assert_matches_brute_force(spark, [(1, None), (2, "")], 200)


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    extra_columns = ["id", "variant", "row", "starts", "anchor"]
    docs = make_documents_df(spark, [(1, "abcx"), (2, "yabc")]).withColumns(
        {name: lit(name) for name in [*extra_columns, "n_bytes"]}
    )
    result = remove_repeated_strings(docs, 3)
    assert result.columns == ["doc_id", "text", *extra_columns, *COLUMNS[1:]]
    assert collect_sorted_tuples(result, "id", "n_bytes", "kept_bytes") == [
        ("id", 4, b"x"),
        ("id", 4, b"y"),
    ]
