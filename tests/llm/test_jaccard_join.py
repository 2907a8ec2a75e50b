"""Tests for the grouped prefix-filtering Jaccard join and its connected components step."""

import random

import pytest
from pyspark.sql.functions import lit

from articlemill.llm import prefix_blocks
from articlemill.llm.components import connected_components
from articlemill.llm.frames import Workspace
from articlemill.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm import brute, corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def assert_matches_brute_force(spark, rows, width, threshold_percent):
    result = cluster_near_duplicates(
        make_documents_df(spark, rows), width, threshold_percent / 100
    )
    assert collect_sorted_tuples(result, *COLUMNS) == sort_rows(
        brute.jaccard_classes(rows, width, threshold_percent)
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_matches_brute_force(spark, width, percent):
    assert_matches_brute_force(
        spark, corpora.make_corpus_with_duplicates(), width, percent
    )


def test_clusters_spanning_many_blocks_keep_all_links(spark, relayed, monkeypatch):
    monkeypatch.setattr(prefix_blocks, "BLOCK_LOAD", 8000)
    assert_matches_brute_force(
        spark, corpora.make_corpus_with_duplicates(seed=2), 2, 45
    )


def test_clustering_without_link_counts_prunes_candidate_pairs(spark, monkeypatch):
    original_candidate_pairs = prefix_blocks.candidate_pairs
    pair_counts = []

    def candidate_pairs_spy(members, threshold):
        pairs = original_candidate_pairs(members, threshold)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(prefix_blocks, "candidate_pairs", candidate_pairs_spy)
    monkeypatch.setattr(prefix_blocks, "BLOCK_LOAD", 20_000)
    rng = random.Random(0)
    base_text = corpora.random_prose(rng, 200)
    cluster_texts = [corpora.apply_random_edits(rng, base_text, 1) for _ in range(900)]
    borderline_texts = [
        corpora.apply_random_edits(rng, text, rng.randint(3, 6))
        for text in cluster_texts[:20]
    ]
    rows = list(enumerate(borderline_texts + cluster_texts))
    result = cluster_near_duplicates(make_documents_df(spark, rows), count_links=False)
    expected = [
        (doc_id, root) for doc_id, *_, root in brute.jaccard_classes(rows, 5, 80)
    ]
    assert collect_sorted_tuples(result, "doc_id", "component_id") == sort_rows(
        expected
    )
    # The cluster spans over 50 blocks, so there would be more than 1250 pairs without pruning.
    assert 1 < len({root for _, root in expected}) < 20 and pair_counts[0] < 250


def test_threshold_ties_case_folding_and_extreme_text_lengths(spark):
    rng = random.Random(0)
    nine_shingles = "a b c d e f g h i j k"
    long_text = corpora.random_prose(rng, 300_000)
    texts = [
        nine_shingles,
        f"{nine_shingles} l",
        f"{nine_shingles} m n",
        "Two WORDS",
        "two\twords",
        "words two",
        "É",
        "é",
    ]
    rows = list(
        enumerate([*texts, long_text, corpora.apply_random_edits(rng, long_text, 500)])
    )
    assert brute.jaccard_classes(rows[:3], 3, 90) == [
        (0, 9, 1, 0),
        (1, 10, 1, 0),
        (2, 11, 0, 2),
    ]
    assert_matches_brute_force(spark, rows, 3, 90)


def test_null_ids_duplicate_ids_and_duplicate_rows(spark):
    assert_matches_brute_force(spark, corpora.make_corpus_with_edge_case_ids(), 3, 90)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [*corpora.make_corpus_with_edge_case_ids(), (None, None)]
    extra_columns = ["root", "n_links", "node", "row"]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, rows).withColumns(
            {name: lit(name) for name in extra_columns}
        )
    )
    assert deduplicated.columns == ["doc_id", "text", *extra_columns]
    expected = [(*rows[n], "root") for n in (0, 1, 2, 6, 7, 8, 9)]
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "root") == sort_rows(
        expected
    )


def test_empty_table_with_column_name_collision(spark):
    result = cluster_near_duplicates(
        make_documents_df(spark, []).withColumn("n_links", lit("x"))
    )
    assert result.columns == ["doc_id", "text", *COLUMNS[1:]] and result.collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(200, 300)), (7, 7)]
    with Workspace(spark) as workspace:
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        assert dict(collect_sorted_tuples(components, "node", "root")) == {
            **dict.fromkeys(range(1, 100), 0),
            **dict.fromkeys([*range(201, 300), 500], 200),
        }
