"""Tests comparing the BPE encoders and decoder with the ``tokenizers`` library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from articlemill.llm import bpe
from articlemill.llm.backtracking import BacktrackingTables
from articlemill.llm.texts import Texts
from articlemill.llm.token_ids import (
    DEFAULT_TOKENIZER,
    ByteVocabulary,
    WordEncoder,
    pack_ids,
)
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

SPACES = " \n\t\r\x1c\x85\xa0\u2003\u2028\u3000\u180e"
EDGE_CASE_FRAGMENTS = [*SPACES, *"as'é文1²-=.<\u088f\u1c89", "<|endoftext|>", "'re"]
texts = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(DEFAULT_TOKENIZER)


@pytest.fixture(scope="module", params=["backtracking", "compiled"])
def encoder(request, vocabulary):
    if request.param == "compiled":
        return WordEncoder(vocabulary)
    return bpe.BacktrackingEncoder(vocabulary, BacktrackingTables(vocabulary))


def assert_matches_library(encoder, library_tokenizer, strings):
    encoded = encoder.encode(pa.array(strings, pa.string())).to_arrow().to_pylist()
    expected = [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in strings
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


@settings(deadline=None, max_examples=500)
@given(st.lists(texts, max_size=4))
def test_encode_matches_library(encoder, library_tokenizer, strings):
    assert_matches_library(encoder, library_tokenizer, strings)


def test_encodes_long_words_requiring_backtracking(
    encoder, library_tokenizer, vocabulary
):
    rng = random.Random(0)
    alpha_tokens = [token.decode() for token in vocabulary.tokens if token.isalpha()]
    words = [
        "".join(rng.choices(alpha_tokens, k=rng.randint(2, 9))) for _ in range(3000)
    ]
    runs = [char * size for char in "a-=.0 \n" for size in (*range(1, 140), 20_001)]
    assert_matches_library(encoder, library_tokenizer, [*words, "".join(words), *runs])


def test_encodes_long_whitespace_runs(encoder, library_tokenizer):
    texts = [
        "a" + " " * length + "b" for length in (255, 256, 257, 258, 513, 1_100_000)
    ]
    assert_matches_library(encoder, library_tokenizer, texts)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)), max_size=4)
)
def test_decode_matches_library(vocabulary, library_tokenizer, rows):
    encoded = Texts.of(pa.array([pack_ids(ids) for ids in rows], pa.binary()))
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in rows
    ]
    assert bpe.Decoder(vocabulary).decode(encoded).to_pylist() == expected


def test_round_trip_with_edge_cases_and_column_name_collisions(spark):
    long_text = corpora.random_prose(random.Random(0), 330_000)
    rows = [
        *enumerate([*corpora.EDGE_CASE_TEXTS, long_text, "a<|endoftext|>"]),
        *corpora.make_corpus_with_edge_case_ids(),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in ("token_ids", "col")}
    )
    result = bpe.decode(bpe.encode(docs))
    assert result.columns == [
        "doc_id",
        "text",
        "col",
        "n_tokens",
        "token_ids",
        "decoded_text",
    ]
    assert collect_sorted_tuples(result, "doc_id", "decoded_text") == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_table(spark):
    assert bpe.encode(make_documents_df(spark, []), decoded=True).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.read("word_bpe_49k.json")
