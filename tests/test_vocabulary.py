"""Tests that counts computed from distinct words exactly match full-text counts."""

import random
import tracemalloc
from dataclasses import replace

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from articlemill.functions import lexicon, tokens
from tests import awkward

SPACES = [" ", " ", " ", "\n", "\x1c", "\x85", "\xa0", " ", "᠎", " ", "　", "▁"]
PIECES = st.sampled_from(
    awkward.FRAGMENTS + SPACES + ["'", "s", "Σ", "İ", "à", "ß", "р", "́"]
)
TEXTS = st.lists(PIECES | st.text(max_size=2), max_size=12).map("".join)

pytestmark = pytest.mark.usefixtures("spark")


def test_slice_size_is_bounded_for_consecutive_long_texts(spark):
    def measure_slice_bytes(texts):
        return pa.StructArray.from_arrays(
            [pa.array([texts.nbytes] * len(texts), "int32")], ["n"]
        )

    text_col = expr("repeat('a', if(id < 100, 200000, 1))")
    size_col = tokens._make_count_udf(measure_slice_bytes, ["n"])(text_col)["n"]
    slice_sizes = [
        size
        for (size,) in spark.range(0, 5000, numPartitions=1).select(size_col).collect()
    ]
    assert len(slice_sizes) == 5000 and max(slice_sizes) < tokens._SLICE_BYTES + 300_000


def test_word_cache_uses_little_memory_and_counts_each_word_once(monkeypatch):
    monkeypatch.setattr(lexicon, "_lexicon", lexicon._WordCountCache())
    texts = pa.array([f"w{n}" for n in range(100_000)])
    cache_miss_counts = []

    def get_word_lengths(words):
        cache_miss_counts.append(len(words))
        return list(map(len, words))

    lexicon.BatchWords(texts[500:510]).sums(get_word_lengths)
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    total = lexicon.BatchWords(texts).sums(get_word_lengths).sum()
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert total == sum(map(len, texts.to_pylist())) and cache_miss_counts == [
        10,
        99_990,
    ]
    assert retained_bytes < 30 * len(texts)
