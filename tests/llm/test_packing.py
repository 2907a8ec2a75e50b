"""Tests for packing documents into sequences."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from articlemill.llm.packing import (
    PackingConfig,
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from articlemill.llm.token_ids import pack_ids
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df, collect_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=70))
def test_first_fit_decreasing_matches_brute_force(sizes):
    bin_ids = first_fit_decreasing(np.array(sizes), 20)
    assert bin_ids.tolist() == brute.first_fit_decreasing(sizes, 20)


@pytest.mark.parametrize("min_gap", [16, 1, None])
def test_every_token_is_packed_exactly_once(spark, library_tokenizer, min_gap):
    rows = [
        *corpora.make_corpus_with_duplicates(),
        (9000, corpora.random_prose(random.Random(0), 30_000)),
    ]
    config = PackingConfig(min_gap=min_gap, group_bytes=200_000)
    pieces = collect_rows(
        pack_documents(make_documents_df(spark, rows), packing=config)
    )
    token_ids = {
        doc_id: [*library_tokenizer.encode(text or "").ids, 0] for doc_id, text in rows
    }
    assert brute.concatenate_pieces(pieces, "doc_id", "start") == {
        doc_id: pack_ids(token_ids[doc_id]) for doc_id in token_ids
    }
    assert all(
        piece["doc_tokens"] == len(token_ids[piece["doc_id"]]) for piece in pieces
    )
    sequences = brute.concatenate_pieces(pieces, "sequence_id", "offset")
    sizes = [len(sequence) // 4 for sequence in sequences.values()]
    assert max(sizes) == 1024
    if min_gap is None:
        assert len(pieces) == sum(
            -(-len(doc_tokens) // 1024) for doc_tokens in token_ids.values()
        )
        groups = {sequence_id >> 32 for sequence_id in sequences}
        assert sum(size <= 512 for size in sizes) <= len(groups)
    else:
        assert sum(sizes) > 0.97 * 1024 * len(sizes)


def test_splits_documents_to_fill_remaining_gaps(spark):
    docs = make_documents_df(
        spark, [(doc_id, "a" + " a" * 598) for doc_id in range(100)]
    )
    assert pack_documents(docs).select("sequence_id").distinct().count() == 59


def test_result_is_independent_of_partitioning(spark):
    rows = corpora.make_corpus_with_duplicates()
    config = PackingConfig(group_bytes=50_000)
    single_partition, multi_partition = (
        pack_documents(make_documents_df(spark, rows, n), packing=config)
        for n in (1, 5)
    )
    assert_same_rows(single_partition, collect_rows(multi_partition))


def test_duplicate_rows_with_null_ids_are_all_packed_without_skew(spark):
    docs = make_documents_df(spark, [(None, "one two")] * 900 + [(None, None)])
    docs = docs.withColumns(
        {name: lit(name) for name in ("group", "lot", "id", "start")}
    )
    pieces = collect_rows(pack_documents(docs, packing=PackingConfig(group_bytes=8000)))
    assert Counter((p["doc_id"], p["length"]) for p in pieces) == {
        (None, 3): 900,
        (None, 1): 1,
    }
    assert max(Counter(piece["sequence_id"] >> 32 for piece in pieces).values()) < 200


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs = make_documents_df(spark, [(1, "a a a"), (2, "a a a a")])
    pieces = pack_documents(docs, packing=PackingConfig(capacity=8))
    sequences = assemble_sequences(pieces, capacity=8, padding=7)
    assert collect_sorted_tuples(
        sequences, "n_tokens", "piece_lengths", "token_ids"
    ) == [
        (4, [4], pack_ids([64, 257, 257, 0])),
        (5, [5], pack_ids([64, 257, 257, 257, 0, 7, 7, 7])),
    ]


def test_empty_table(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
