"""Tests for document statistics, boosted trees and quality classification."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit, xxhash64

from articlemill.llm.boosting import BoostingConfig, fit_boosted_trees
from articlemill.llm.quality import fit_quality_model, evaluate_quality
from articlemill.llm.text_statistics import TextCounts, extract_features
from articlemill.llm.texts import Texts
from articlemill.sources.tables import read_table_as_stored
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

PARTS = [
    "a",
    "b ",
    "a b c ",
    "é文",
    "#<",
    "\n",
    "\r\n",
    " ",
    "\x0b",
    "\xa0",
    "\x00",
    "lengthy-word",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(PARTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_counts_match_brute_force(texts):
    counts, features = extract_features(Texts.of(pa.array(texts, pa.string())))
    assert list(zip(*counts)) == [brute.text_statistics(text) for text in texts]
    assert np.isfinite(features).all()


@pytest.mark.parametrize("feature, direction", [(0, 1), (1, -1)])
def test_monotonic_constraints_hold_on_non_monotonic_data(feature, direction):
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    non_monotonic = features + 0.3 * np.sin(12 * features)
    labels = (
        non_monotonic[:, 0] - non_monotonic[:, 1] + np.abs(features[:, 2] - 0.5) > 0.25
    )
    sweeps = rng.random((40, 1, 3)).repeat(100, axis=1)
    sweeps[:, :, feature] = np.linspace(0, 1, 100)

    def min_signed_score_delta(constraints):
        model = fit_boosted_trees(
            features, labels, constraints, BoostingConfig(trees=25)
        )
        assert ((model.probabilities(features) > 0.5) == labels).mean() > 0.8
        scores = model.probabilities(sweeps.reshape(-1, 3)).reshape(40, 100)
        return (direction * np.diff(scores)).min()

    assert (
        min_signed_score_delta([0, 0, 0]) < -0.01
        and min_signed_score_delta([1, -1, 0]) > -1e-12
    )


def test_accuracy_on_held_out_labels(spark, large_root):
    docs, labels = (
        read_table_as_stored(spark, large_root, t) for t in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") > 0
    model = fit_quality_model(docs, labels.filter(~is_held_out), max_rows=1500)
    scored = evaluate_quality(docs.join(labels.filter(is_held_out), "doc_id"), model)
    is_correct = (col("quality_score") >= 0.5) == (col("quality") == 1)
    accuracies = scored.groupBy("quality").agg(avg(is_correct.cast("int"))).collect()
    assert len(accuracies) == 2 and all(accuracy > 0.95 for _, accuracy in accuracies)


def test_only_rule_based_filters_apply_without_usable_labels(spark):
    distinct_words = [f"w{n}" for n in range(50)]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        corpora.random_prose(random.Random(0), 330_000),
        *(" ".join(distinct_words[:size]) for size in (49, 50)),
        *(" ".join(distinct_words + ["x"] * size) for size in (50, 51)),
    ]
    rows = [*enumerate(texts), *corpora.make_corpus_with_edge_case_ids()]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in ("kept", "quality", "features")}
    )
    labels = spark.createDataFrame(
        [(None, 0), (1, None), (-1, 0)], "doc_id long, quality int"
    )
    scored = evaluate_quality(docs, fit_quality_model(docs, labels))
    expected = []
    for doc_id, text in rows:
        counts = TextCounts(*brute.text_statistics(text))
        failed = counts.n_words < 50 or 2 * counts.n_repeat_words > counts.n_words
        expected.append((doc_id, "quality", *counts, failed, not failed))
    columns = "doc_id", "quality", *TextCounts._fields, "base_failed", "kept"
    assert collect_sorted_tuples(scored, *columns) == sort_rows(expected)


def test_empty_tables(spark):
    docs = make_documents_df(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert evaluate_quality(docs, fit_quality_model(docs, labels)).collect() == []
