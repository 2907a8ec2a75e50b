"""Tests comparing near-duplicate vector search with a brute-force all-pairs search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from articlemill.llm import nn_descent, vector_pools
from articlemill.llm.frames import Workspace
from articlemill.llm.jobs import embedding_near_dedup
from articlemill.llm.nn_descent import SearchConfig, find_near_duplicate_vectors
from articlemill.llm.vector_pools import count_links
from articlemill.runtime.session import ship_package
from tests.llm import brute
from tests.llm.corpora import sort_rows, collect_sorted_tuples

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def random_vector_at_cosine(rng, vector, cosine):
    """Return a vector of random magnitude with the given cosine similarity to ``vector``."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ direction) * direction
    unit_vector = cosine * direction + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)
    return unit_vector * rng.uniform(0.1, 10)


def brute_force_components(ids, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    summary = brute.link_summary(ids, lambda a, b: adjacency[a][b])
    return sort_rows(
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (n_links, root) in zip(ids, summary)
    )


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_pairs_chains_duplicates_and_clusters_larger_than_neighbour_lists(spark):
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((700, 48)))
    vectors += [
        random_vector_at_cosine(rng, vectors[n], 0.895 + n / 1000 + 1e-6)
        for n in range(100)
    ]
    for _ in range(12):
        vectors.append(random_vector_at_cosine(rng, vectors[-1], 0.93))
    vectors += [random_vector_at_cosine(rng, vectors[200], 0.997) for _ in range(450)]
    vectors += [random_vector_at_cosine(rng, vectors[201], 0.95) for _ in range(60)]
    for centre in (vectors[202], random_vector_at_cosine(rng, vectors[202], 0.93)):
        vectors += [random_vector_at_cosine(rng, centre, 0.9999) for _ in range(30)]
    vectors += [vectors[50]] * 40
    ids = rng.permutation(len(vectors)).tolist()
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(zip(ids, np.array(vectors).tolist())))
    )
    assert collect_sorted_tuples(result.rows, *COLUMNS) == brute_force_components(
        ids, np.array(vectors)
    )
    assert result.recall == 1


def test_large_cluster_links_are_counted_but_not_materialized(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((200, 32)))
    vectors += [random_vector_at_cosine(rng, vectors[0], 0.999) for _ in range(2000)]
    vectors += [
        random_vector_at_cosine(rng, vectors[0], cosine)
        for cosine in rng.uniform(0.89, 0.98, 150)
    ]
    vectors += [vectors[300]] * 5 + [vectors[-1]] * 3
    ids = rng.permutation(len(vectors)).tolist()
    row_counts, original_store = [], Workspace.store

    def store_spy(workspace, rows):
        table = original_store(workspace, rows)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(Workspace, "store", store_spy)
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(zip(ids, np.array(vectors).tolist())))
    )
    assert collect_sorted_tuples(result.rows, *COLUMNS) == brute_force_components(
        ids, np.array(vectors)
    )
    assert max(row_counts) < 200 * len(vectors)


def test_dense_ring_without_cluster_centre_matches_brute_force(spark):
    angles = np.linspace(0, 2 * math.pi, 300, endpoint=False)
    ring = np.column_stack([np.cos(angles), np.sin(angles)])
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(ring.tolist())))
    )
    assert collect_sorted_tuples(result.rows, *COLUMNS) == brute_force_components(
        list(range(len(ring))), ring
    )


@pytest.mark.parametrize("strangers", [0, 3])
def test_count_links_skips_only_intra_group_pairs(spark, strangers):
    ship_package(spark)
    size = 5000
    nodes = spark.range(size).selectExpr(
        "id AS node", "array(1D) AS vector", "2L AS copies"
    )
    pools = nodes.selectExpr(
        "0L AS pool", "node", f"IF(node < {strangers}, NULL, 7L) AS party"
    )
    counts = count_links(pools, nodes, 0.9)
    n_output_rows, linked_rows = counts.agg(count("*"), F.sum("linked_rows")).first()
    expected_pairs = math.perm(size, 2) - math.perm(size - strangers, 2)
    assert n_output_rows < 1.1 * size and (linked_rows or 0) == 2 * expected_pairs


def test_low_recall_search_has_accurate_audit_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((700, 96))
    rows = list(
        enumerate(
            np.vstack(
                [
                    base_vectors,
                    [random_vector_at_cosine(rng, v, 0.901) for v in base_vectors],
                ]
            ).tolist()
        )
    )
    config = SearchConfig(neighbours=1, tables=1, tolerance=1, max_starts=1)
    result = find_near_duplicate_vectors(make_embeddings_df(spark, rows), search=config)
    linked = collect_sorted_tuples(
        result.rows.filter("n_links > 0"), "vec_id", "n_links", "component_id"
    )
    assert all((n_links, root) == (1, vec_id % 700) for vec_id, n_links, root in linked)
    assert 0.3 < result.recall < 0.9 and math.isclose(
        result.recall, len(linked) / len(rows)
    )


@pytest.mark.parametrize("cosine", [0.7, 0.9, 0.99])
def test_lsh_table_count_is_minimal_for_target_collision_probability(cosine):
    for bits in range(1, 32):
        miss_probability = 1 - (1 - math.acos(cosine) / math.pi) ** bits
        n_tables = vector_pools.required_lsh_tables(bits, cosine, 0.999)
        assert miss_probability**n_tables <= 0.001 < miss_probability ** (n_tables - 1)


def test_finds_isolated_pairs_with_fine_grained_lsh_buckets(spark, monkeypatch):
    # Single-vector buckets need as many hyperplanes as a table of a million vectors would.
    monkeypatch.setattr(nn_descent, "SLICE_SIZE", 2)
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((2100, 64))
    rows = list(
        enumerate(
            np.vstack(
                [
                    base_vectors,
                    [random_vector_at_cosine(rng, v, 0.9001) for v in base_vectors],
                ]
            ).tolist()
        )
    )
    config = SearchConfig(neighbours=1, tolerance=1, max_starts=1)
    result = find_near_duplicate_vectors(make_embeddings_df(spark, rows), search=config)
    n_pairs = result.rows.filter("NOT kept").count()
    assert n_pairs >= 0.995 * len(base_vectors)


@pytest.mark.parametrize("crowd, probes", [(1500, 2048), (0, 64)])
def test_audit_detects_missed_rare_pairs_despite_noise_or_large_cluster(
    spark, crowd, probes
):
    rng = np.random.default_rng(4)
    vectors = list(rng.standard_normal((20, 96)))
    vectors += [random_vector_at_cosine(rng, vector, 0.901) for vector in vectors]
    vectors += list(rng.standard_normal((1400, 96)))
    vectors += [
        random_vector_at_cosine(rng, vectors[100], 0.99999) for _ in range(crowd)
    ]
    rows = list(enumerate(np.array(vectors).tolist()))
    config = SearchConfig(
        neighbours=1, tables=1, tolerance=1, probes=probes, max_starts=1
    )
    result = find_near_duplicate_vectors(make_embeddings_df(spark, rows), search=config)
    true_recall = result.rows.filter("vec_id < 40 AND n_links > 0").count() / 40
    assert true_recall < config.target_recall
    assert result.recall == pytest.approx(true_recall)


def test_recall_is_null_when_there_are_no_links(spark, tmp_path):
    vectors = make_embeddings_df(spark, list(enumerate(np.eye(5).tolist())))
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = embedding_near_dedup(spark, str(tmp_path))
    assert dict(result.dtypes)["audited_recall"] == "double"
    assert collect_sorted_tuples(result, "kept", "audited_recall") == [(True, None)] * 5


def test_edge_cases_threshold_ties_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    # The first two vectors have a cosine similarity of exactly 0.9.
    rows += [
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, 1.0]),
    ]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 0, 22, True),
    ]
    rows += [(20, [-1e300, 0.0]), (None, [-1e-300, 0.0]), (None, [0.0, 1.0])]
    expected += [(20, 1, 20, True), (None, 1, 20, False), (None, 0, None, True)]
    extra_columns = {name: lit(name) for name in ("vector", "row", "root", "kept")}
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows).withColumns(extra_columns)
    ).rows
    assert result.columns == [
        "vec_id",
        "embedding",
        "vector",
        "row",
        "root",
        *COLUMNS[1:],
    ]
    assert collect_sorted_tuples(result, *COLUMNS) == sort_rows(expected)


def test_empty_table(spark):
    result = find_near_duplicate_vectors(make_embeddings_df(spark, []))
    assert (result.rows.collect(), result.recall) == ([], None)
