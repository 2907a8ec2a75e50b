"""Tests for the masked window network and pseudo-likelihood document scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from articlemill.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_documents,
)
from articlemill.llm.texts import Texts, Words
from articlemill.llm.window_network import Sequences, WindowNetwork
from articlemill.llm.word_counts import word_keys
from articlemill.llm.word_trees import WordTrees
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df

TRAINING = TrainingConfig(embedded_words=30, shard_bytes=150_000)


def generate_sentences(rng: random.Random) -> str:
    """Generate synthetic sentences whose function words are predictable from context."""
    templates = ["The {} of it is so.", "A {} was here and there."]
    return " ".join(
        rng.choice(templates).format(word) for word in corpora.words(rng, 40)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    return (
        [(doc_id, generate_sentences(rng)) for doc_id in range(900)]
        + [(None, "The end")] * 2
        + [(1, None)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_masked_model(make_documents_df(spark, corpus), TRAINING)


def reference_word_classes(counts: Counter) -> list[list]:
    """Return each class's words in leaf order; word shape ids represent out-of-vocabulary words."""
    keys = dict(zip(counts, word_keys(Words.of(Texts.of(pa.array(list(counts)))))))
    classes = {}
    for rank, word in enumerate(
        sorted(counts, key=lambda word: (-counts[word], keys[word]))
    ):
        frequency_band = rank < TRAINING.embedded_words, counts[word].bit_length()
        classes.setdefault(
            rank if rank < TRAINING.class_words else frequency_band, []
        ).append(word)
    *other_classes, rarest_class = (
        sorted(words, key=keys.get) for words in classes.values()
    )
    return [*other_classes, [*rarest_class, *range(8)]]


def reference_score(model, counts: Counter, text: str | None) -> float:
    """Compute the pseudo-log-likelihood of ``text``, one word and one tree node at a time."""
    network = model.network
    classes = reference_word_classes(counts)
    n_shared = 2**TRAINING.tree_levels
    word_lookup = {}
    inputs = [0, 0]
    targets = []
    log_likelihood = 0.0
    for class_id, words in enumerate(classes):
        for leaf, word in enumerate(words, len(words)):
            word_lookup[word] = len(word_lookup), class_id, leaf
    for word in brute.words(text):
        ends_with_symbol = word[-1].isascii() and not word[-1].isalnum()
        shape = (
            4 * ("A" <= word[0] <= "Z")
            + 2 * ends_with_symbol
            + (len(word.encode()) > 6)
        )
        word_id, *target = word_lookup.get(word, word_lookup[shape])
        inputs.append(9 + word_id if word_id < TRAINING.embedded_words else 1 + shape)
        targets.append(target)
    inputs += [0, 0]
    for i, (class_id, node) in enumerate(targets):
        context = network.embeddings[inputs[i : i + 2] + inputs[i + 3 : i + 5]].reshape(
            -1, 1
        )
        hidden = np.tanh(network.hidden @ context + network.hidden_bias)
        outputs = (network.output @ hidden + network.output_bias).ravel()
        exp_logits = np.exp(outputs[: len(classes)])
        query = outputs[len(classes) :]
        log_likelihood += math.log(exp_logits[class_id] / exp_logits.sum())
        node_vectors = network.forks[
            sum(min(len(words), 2 * n_shared) - 1 for words in classes[:class_id]) :
        ]
        while node > 1:
            node, is_right = divmod(node, 2)
            right_odds = math.exp(
                node_vectors[
                    (node if node < n_shared else n_shared + node % n_shared) - 1
                ]
                @ query
            )
            log_likelihood += math.log(right_odds**is_right / (1 + right_odds))
    return log_likelihood


def test_edge_case_scores_match_brute_force(spark, corpus, model):
    counts = Counter(word for _, text in corpus for word in brute.words(text))
    assert model.class_counts.sum() == counts.total()
    rows = [
        *corpus[:5],
        *enumerate(corpora.EDGE_CASE_TEXTS),
        *corpora.make_corpus_with_edge_case_ids(),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in ("n_tokens", "shard")}
    )
    scored = collect_rows(score_documents(docs, model))
    assert Counter((row["doc_id"], row["text"]) for row in scored) == Counter(rows)
    for row in scored:
        expected = reference_score(model, counts, row["text"])
        n_tokens = len(brute.words(row["text"]))
        assert (row["shard"], row["n_tokens"]) == ("shard", n_tokens)
        assert row["log_likelihood"] == pytest.approx(expected, rel=1e-5)
        perplexity = (
            pytest.approx(math.exp(-expected / n_tokens), rel=1e-3)
            if n_tokens
            else None
        )
        assert row["pseudo_perplexity"] == perplexity


def test_unseen_documents_have_lower_perplexity_than_shuffled_at_any_length(
    spark, model
):
    rng = random.Random(1)
    texts = [generate_sentences(rng) for _ in range(20)]
    texts.append(" ".join(texts * 120))
    shuffled = [" ".join(rng.sample(text.split(), len(text.split()))) for text in texts]
    scored = score_documents(
        make_documents_df(spark, list(enumerate(texts + shuffled))), model
    )
    scores = [
        row[0] for row in scored.orderBy("doc_id").select("pseudo_perplexity").collect()
    ]
    assert 3 * max(scores[: len(texts)]) < min(scores[len(texts) :])


@pytest.mark.parametrize("embedded_words", [4, 30])
def test_context_distinguishes_words_with_same_shape_and_frequency(
    spark, embedded_words
):
    # Synthetic sentences. The last words share a shape and frequency; only their context differs.
    plausible = ["we drink tea", "we drink rum", "they drive car", "they drive bus"]
    implausible = ["we drink car", "we drink bus", "they drive tea", "they drive rum"]
    config = TrainingConfig(embedded_words=embedded_words, class_words=2)
    model = fit_masked_model(
        make_documents_df(spark, list(enumerate(plausible * 5000))), config
    )
    scored = score_documents(
        make_documents_df(spark, list(enumerate(plausible + implausible))), model
    )
    scores = [row.log_likelihood for row in scored.orderBy("doc_id").collect()]
    assert min(scores[:4]) > max(scores[4:]) + 2


def test_word_probabilities_sum_to_one():
    trees = WordTrees(np.array([1, 2, 5, 1, 300]), levels=3)
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(2, 5, 2, 4, 8, seed=0, forks=trees.n_vectors)
    network = network.with_weights(0.4 * rng.standard_normal(len(network.flattened())))
    (classes, leaves), ones = trees.place(np.arange(trees.n_words)), np.ones(
        trees.n_words, int
    )
    probabilities = np.exp(
        network.log_probabilities(Sequences(ones, classes, ones, leaves, trees))
    )
    assert (
        probabilities.sum() == pytest.approx(1, rel=1e-5)
        and len(set(zip(classes, leaves))) == 309
    )


def test_training_dataframe_scores_match_fresh_copy(spark, corpus, model):
    expected = collect_rows(score_documents(make_documents_df(spark, corpus), model))
    assert_same_rows(score_documents(model.trained_on.corpus.docs, model), expected)


@pytest.mark.parametrize("side", [-2, 1])
def test_network_uses_bidirectional_context_without_leaking_masked_token(side):
    inputs = np.random.default_rng(0).integers(1, 5, (2, 150_000))
    network = WindowNetwork.untrained(
        inputs=5, classes=5, radius=2, dimensions=4, units=8, seed=0
    )

    def held_out_probability(shift):
        train, test = (
            Sequences(row, np.roll(row, -shift), np.array([len(row)])) for row in inputs
        )
        return math.exp(
            network.trained(train, 0.5, seed=0).log_probabilities(test).mean()
        )

    assert held_out_probability(side) > 0.9 and held_out_probability(0) < 0.26


def test_model_is_independent_of_partitioning_and_shuffle_stages(
    spark, corpus, model, relayed
):
    refitted_model = fit_masked_model(
        make_documents_df(spark, corpus[::-1], 7), TRAINING
    )
    assert np.allclose(
        refitted_model.network.flattened(), model.network.flattened(), atol=1e-5
    )
    docs = make_documents_df(spark, corpus[:30])
    expected = collect_rows(score_documents(docs, model))
    assert_same_rows(
        score_documents(docs, model._replace(word_counts=refitted_model.word_counts)),
        expected,
    )


def test_model_fitted_on_empty_table_can_score(spark):
    untrained = fit_masked_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), untrained).collect() == []
    assert (
        score_documents(make_documents_df(spark, [(1, "a b")]), untrained)
        .first()
        .log_likelihood
        < 0
    )
