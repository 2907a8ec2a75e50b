"""Tests that splits have exact sizes and disjoint IDs, and depend only on the data and seed."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from articlemill.functions.hashing import random_key
from articlemill.operators import splitting as operators
from articlemill.operators.joins import exclude_ids, skew_aware_left_join
from articlemill.operators.splitting import (
    SplitRatios,
    split_articles,
    split_articles_by_row,
)
from articlemill.plans import splitting
from articlemill.runtime.session import settings
from articlemill.schemas import ARTICLE, TABLES
from articlemill.sources.tables import read_table
from tests.awkward import SKEWED_ID
from tests.helpers import (
    assert_same_rows,
    select_columns,
    get_physical_plan,
    read_records,
    collect_rows,
    read_table_rows,
    write_records,
    write_tables,
)


def split_in_order(rows, ratios=SplitRatios()):
    """Label ordered rows as train/val/test, or dropped if the ID is null or in an earlier split."""
    labelled = [row | {"split": "dropped"} for row in rows if row["article_id"] is None]
    remaining = [row for row in rows if row["article_id"] is not None]
    for split, fraction in (
        ("train", ratios.train),
        ("val", ratios.val_of_rest),
        ("test", 1),
    ):
        size = round(len(remaining) * fraction)
        split_ids = {row["article_id"] for row in remaining[:size]}
        labelled += [row | {"split": split} for row in remaining[:size]]
        labelled += [
            row | {"split": "dropped"}
            for row in remaining[size:]
            if row["article_id"] in split_ids
        ]
        remaining = [
            row for row in remaining[size:] if row["article_id"] not in split_ids
        ]
    return labelled


def collect_in_seeded_id_order(articles, seed):
    row_hash = random_key(seed, *articles.columns)
    return collect_rows(
        articles.orderBy(random_key(seed, "article_id"), row_hash, *articles.columns)
    )


def expected_split_sizes(count, val_label):
    train_size = round(0.8 * count)
    val_size = round((count - train_size) / 2)
    return Counter(
        {
            "train": train_size,
            val_label: val_size,
            "test": count - train_size - val_size,
        }
    )


@pytest.mark.parametrize("train", [0, 0.2, 0.4, 0.6, 0.9, 1])
def test_split_handles_cutoffs_within_id_groups_and_duplicates(
    spark, awkward_root, train
):
    articles = read_table(spark, awkward_root, "articles")
    ratios = SplitRatios(train)
    expected = split_in_order(collect_in_seeded_id_order(articles, 5), ratios)
    assert_same_rows(split_articles(articles.repartition(5), 5, ratios), expected)


@pytest.mark.parametrize("by_row", [False, True])
def test_split_handles_both_cutoffs_within_duplicates(
    spark, awkward_root, monkeypatch, by_row
):
    monkeypatch.setattr(operators, "_label", label_spy := Mock(wraps=operators._label))
    distinct_df = (
        read_table(spark, awkward_root, "articles")
        .filter("article_id < '002'")
        .distinct()
    )
    articles = spark.createDataFrame(collect_rows(distinct_df) * 37, ARTICLE)
    hash_ordered_df = articles.orderBy(
        random_key(42, *articles.columns), *articles.columns
    )
    ordered = (
        collect_rows(hash_ordered_df)
        if by_row
        else collect_in_seeded_id_order(articles, 42)
    )
    result = (split_articles_by_row if by_row else split_articles)(
        articles, 42, SplitRatios(0.61, 0.37)
    )
    *_, train_cutoff, val_cutoff = label_spy.call_args.args
    assert (
        train_cutoff.surplus
        and val_cutoff.surplus
        and get_physical_plan(result).count("Window [") == 1
    )
    assert_same_rows(result, split_in_order(ordered, SplitRatios(0.61, 0.37)))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 7, 13, 15, 25])
def test_split_sizes_round_half_to_even(spark, count):
    articles = spark.range(count).select(col("id").cast("string").alias("article_id"))
    sizes = Counter(row.split for row in split_articles(articles).collect())
    assert sizes == expected_split_sizes(count, "val")


@pytest.mark.parametrize("train", [0.3, 0.8])
def test_row_level_split_follows_seeded_row_order(spark, data_root, train):
    articles = read_table(spark, data_root, "articles")
    ordered = collect_rows(
        articles.orderBy(random_key(42, *articles.columns), *articles.columns)
    )
    result = split_articles_by_row(articles, shares=SplitRatios(train))
    assert_same_rows(result, split_in_order(ordered, SplitRatios(train)))


def test_job_supports_row_level_split(spark, awkward_root):
    expected = collect_rows(
        split_articles_by_row(read_table(spark, awkward_root, "articles"))
    )
    assert_same_rows(splitting.split_rows_independently(spark, awkward_root), expected)
    assert_same_rows(
        splitting.split_articles_job(spark, awkward_root, by_row=True), expected
    )


def test_job_reads_json_lines_and_writes_returned_splits(spark, awkward_root, tmp_path):
    write_records(
        tmp_path / "selectedSamples.txt", read_table_rows(awkward_root, "articles")
    )
    first_run = collect_rows(
        splitting.split_articles_job(
            spark, tmp_path, tmp_path, seed=1, single_file=True
        )
    )
    labelled = collect_rows(splitting.split_articles_job(spark, tmp_path, tmp_path))

    assert_same_rows(splitting.split_articles_job(spark, awkward_root), labelled)
    assert Counter(map(repr, first_run)) != Counter(map(repr, labelled))
    assert not (tmp_path / "splits" / "split=dropped").exists()
    for split in ("train", "val", "test"):
        expected = select_columns(
            (row for row in labelled if row["split"] == split), *ARTICLE.names
        )
        for output in (
            tmp_path / "splits" / f"split={split}",
            tmp_path / f"{split}.txt",
        ):
            assert_same_rows(
                select_columns(read_records(output), *ARTICLE.names), expected
            )


def test_sections_are_split_by_article_id(spark, data_root, tmp_path):
    assignments = collect_rows(
        splitting.split_sections_by_article(spark, data_root, tmp_path)
    )
    sections = [
        r
        for r in read_table_rows(data_root, "article_sections")
        if r["article_id"] is not None
    ]
    section_counts = Counter(row["article_id"] for row in sections)
    actual_counts = [(row["article_id"], row["row_count"]) for row in assignments]
    assert sorted(actual_counts) == sorted(section_counts.items())

    split_by_id = {row["article_id"]: row["new_split"] for row in assignments}
    assert Counter(split_by_id.values()) == expected_split_sizes(
        len(section_counts), "validation"
    )
    written_df = read_table(spark, tmp_path / "section_splits", "article_sections")
    assert written_df.columns == TABLES["article_sections"].names
    assert_same_rows(
        written_df,
        [row | {"split": split_by_id[row["article_id"]]} for row in sections],
    )
    assert splitting.split_overlap_audit(spark, tmp_path / "section_splits").isEmpty()


def test_split_sizes_are_exact_despite_hash_collision_at_cutoff(spark, monkeypatch):
    def hash_with_first_seed_collision(seed, *columns):
        return lit(0).cast("long") if seed == 42 else random_key(seed, *columns)

    monkeypatch.setattr(operators, "random_key", hash_with_first_seed_collision)
    ids_df = spark.range(20).select(col("id").cast("string").alias("article_id"))
    splits = ids_df.select(operators.exact_id_split(ids_df)).collect()
    assert Counter(split for split, in splits) == expected_split_sizes(20, "val")


def test_extend_splits_preserves_released_assignments(spark, data_root):
    released_splits = {}
    for split in ("test", "val", "train"):
        rows = read_table_rows(data_root, "split_articles")
        released_splits |= {
            row["article_id"]: split for row in rows if row["split"] == split
        }
    ids = {
        *released_splits,
        *(row["article_id"] for row in read_table_rows(data_root, "articles")),
    } - {None}

    assignments = collect_rows(splitting.extend_splits(spark, data_root))

    expected = [
        {"article_id": id_, "old_split": released_splits.get(id_)} for id_ in ids
    ]
    assert_same_rows(select_columns(assignments, "article_id", "old_split"), expected)
    assert all(
        row["split"] == row["old_split"] for row in assignments if row["old_split"]
    )
    new_id_counts = Counter(row["split"] for row in assignments if not row["old_split"])
    assert new_id_counts == expected_split_sizes(len(ids - set(released_splits)), "val")


def test_stored_assignments_never_change(spark, tmp_path):
    def run_batch(ids):
        articles = [{"article_id": str(id_)} for id_ in ids]
        root = write_tables(tmp_path, {"articles": articles, "split_articles": []})
        return collect_rows(splitting.extend_splits(spark, root, root))

    initial = run_batch(range(30))
    stored_paths = sorted((tmp_path / "assignments").iterdir())
    assert_same_rows(run_batch([]), initial)
    assert sorted((tmp_path / "assignments").iterdir()) == stored_paths

    extended = run_batch(range(20, 50))
    assert len(extended) == 50
    assert Counter(
        row["split"] for row in extended if row not in initial
    ) == expected_split_sizes(20, "val")


def test_approx_split_is_stable_and_close_to_target_ratios(spark, large_root, tmp_path):
    def collect_assignments(root):
        return set(
            map(
                tuple,
                splitting.approx_split(spark, root)["article_id", "split"].collect(),
            )
        )

    articles = read_table_rows(large_root, "articles")
    assignments = collect_assignments(large_root)
    assert len(assignments) == len({row["article_id"] for row in articles} - {None})
    sizes = Counter(split for _, split in assignments)
    ratios = {split: size / len(assignments) for split, size in sizes.items()}
    assert ratios == pytest.approx({"train": 0.8, "val": 0.1, "test": 0.1}, abs=0.015)
    assert (
        collect_assignments(write_tables(tmp_path, {"articles": articles[::9]}))
        < assignments
    )


def test_approx_split_keeps_all_rows_with_non_null_id(spark, data_root):
    expected = [
        row
        for row in read_table_rows(data_root, "articles")
        if row["article_id"] is not None
    ]
    assert_same_rows(splitting.approx_split(spark, data_root).drop("split"), expected)


@pytest.mark.parametrize("limit, shuffled", [(0, True), (5000, False)])
def test_excludes_ids_with_broadcast_or_sort_merge_join(
    spark, awkward_root, limit, shuffled
):
    articles = read_table(spark, awkward_root, "articles")
    released_df = read_table(spark, awkward_root, "split_articles").filter(
        "split = 'train'"
    )
    unrelated_df = spark.range(1000).selectExpr("concat('other-', id) AS article_id")
    train_ids_df = released_df.select("article_id").union(unrelated_df)
    excluded_ids = {None, *(row["article_id"] for row in collect_rows(train_ids_df))}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = exclude_ids(articles, train_ids_df, broadcast_bytes=limit)
        assert ("SortMergeJoin" in get_physical_plan(result)) == shuffled
        assert_same_rows(
            result,
            [
                row
                for row in collect_rows(articles)
                if row["article_id"] not in excluded_ids
            ],
        )


@pytest.mark.parametrize("known", [["abc", ""], ["abc", SKEWED_ID]])
def test_skew_aware_join_matches_plain_left_join(spark, awkward_root, known):
    articles = read_table(spark, awkward_root, "articles")
    lookup_df = spark.createDataFrame(
        [(id_, len(id_)) for id_ in known], "article_id string, size int"
    )
    expected = collect_rows(articles.join(lookup_df, "article_id", "left"))
    for hot_key_rows in (1, 5, 1000):
        joined_df = skew_aware_left_join(
            articles,
            lookup_df,
            "article_id",
            broadcast_bytes=0,
            hot_key_rows=hot_key_rows,
        )
        assert_same_rows(joined_df, expected)
