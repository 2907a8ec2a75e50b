"""Tests for seeded shuffling, exact-fraction selection and sampling."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, spark_partition_id

from articlemill.functions.hashing import random_key
from articlemill.operators import joins
from articlemill.operators.cuts import flag_before_cutoff, random_order
from articlemill.operators.numbering import number_duplicate_rows
from articlemill.operators.sampling import (
    mark_fraction,
    sample_rows,
    fraction_to_row_count,
    shuffle,
)
from articlemill.plans import splitting
from articlemill.runtime.session import settings
from articlemill.schemas import SECTION
from articlemill.sources.tables import read_table
from tests.awkward import SKEWED_ID
from tests.helpers import (
    assert_same_rows,
    select_columns,
    collect_rows,
    read_table_rows,
)


def test_fraction_to_row_count_is_exact_for_any_size():
    assert [fraction_to_row_count(row_count, 0.5) for row_count in (0, 1, 3, 5, 7)] == [
        0,
        0,
        2,
        2,
        4,
    ]
    assert fraction_to_row_count(10**18 + 5, 0.1) == 10**17
    with pytest.raises(ValueError, match="between 0 and 1"):
        fraction_to_row_count(10, 80)


def expected_fraction_flags(articles, fraction):
    ordered = collect_rows(
        articles.orderBy(random_key(42, *articles.columns), *articles.columns)
    )
    cutoff = round(fraction * len(ordered))
    return [row | {"taken": index < cutoff} for index, row in enumerate(ordered)]


def test_fraction_take_flags_first_rows_in_seeded_order(spark, data_root):
    expected = expected_fraction_flags(read_table(spark, data_root, "articles"), 0.8)
    assert_same_rows(splitting.fraction_take(spark, data_root), expected)


@pytest.mark.parametrize("fraction", [0, 0.25, 0.5, 0.75, 1])
def test_mark_fraction_is_independent_of_partitioning(spark, awkward_root, fraction):
    articles = read_table(spark, awkward_root, "articles")
    marked_df = mark_fraction(articles.repartition(5), fraction)
    assert_same_rows(marked_df, expected_fraction_flags(articles, fraction))


def test_cutoff_is_exact_for_clustered_keys(spark):
    extremes_df = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "key long")
    keys_df = (
        spark.range(-9000, 9000)
        .select(expr("id div 3 * 1001 AS key"))
        .union(extremes_df)
    )
    sorted_keys = sorted(row.key for row in keys_df.collect())
    with random_order(keys_df, col("key")) as order:
        for position in (1, 2, 9001, 12_345, 18_001):
            flagged_df = flag_before_cutoff(
                keys_df, order.cut(position), "first"
            ).filter("first")
            assert (
                sorted(row.key for row in flagged_df.collect())
                == sorted_keys[:position]
            )


def test_numbering_skewed_duplicates_is_balanced_across_partitions(spark):
    duplicates_df = spark.range(30_000).select((col("id") < 10).alias("rare"))
    numbered = (
        number_duplicate_rows(duplicates_df, "number")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.number for row in numbered) == list(range(1, 30_001))
    assert sum(row.rare for row in numbered) == 10
    ideal_rows_per_task = 30_000 / spark.sparkContext.defaultParallelism
    assert max(Counter(row.task for row in numbered).values()) <= max(
        2 * ideal_rows_per_task, 2000
    )


def test_shuffle_assigns_each_row_a_unique_position(spark, data_root):
    shuffled = collect_rows(splitting.seeded_shuffle(spark, data_root))
    sections = read_table_rows(data_root, "article_sections")
    assert sorted(row["shuffle_no"] for row in shuffled) == list(
        range(1, len(sections) + 1)
    )
    assert_same_rows(
        select_columns(shuffled, *SECTION.names),
        select_columns(sections, *SECTION.names),
    )


def test_shuffle_depends_on_seed_not_input_order(spark, awkward_root):
    sections = read_table(spark, awkward_root, "article_sections")
    shuffled = collect_rows(shuffle(sections).orderBy("shuffle_no"))
    reordered_df = sections.repartition(7).sortWithinPartitions("section_text")
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        assert_same_rows(shuffle(reordered_df), shuffled)
    assert collect_rows(shuffle(sections, seed=43).orderBy("shuffle_no")) != shuffled


def test_shuffle_distributes_skewed_id_uniformly(spark, awkward_root):
    shuffled = collect_rows(splitting.seeded_shuffle(spark, awkward_root))
    positions = [
        r["shuffle_no"] / len(shuffled)
        for r in shuffled
        if r["article_id"] == SKEWED_ID
    ]
    assert statistics.quantiles(positions) == pytest.approx([0.25, 0.5, 0.75], abs=0.1)


@pytest.mark.parametrize("groups, copies", [(3000, 2), (300, 16), (12_000, 17)])
def test_shuffle_rarely_leaves_duplicates_contiguous(spark, groups, copies):
    df = spark.range(groups * copies).select((col("id") % groups).alias("value"))
    spans_df = (
        shuffle(df).groupBy("value").agg(F.max("shuffle_no") - F.min("shuffle_no"))
    )
    assert sum(span == copies - 1 for _, span in spans_df.collect()) < 10


def test_shuffle_distributes_skewed_duplicates_across_partitions(spark):
    df = spark.range(30_000).select(greatest("id", lit(10_000)).alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shuffled = shuffle(df).select("value", spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition for value, partition in shuffled if value == 10_000
            ).values()
        )
        < 2500
    )


def test_shuffle_position_is_uncorrelated_with_value(spark):
    assert abs(shuffle(spark.range(20_000)).corr("id", "shuffle_no")) < 0.03


def test_duplicates_are_sampled_proportionally_with_either_join_strategy(
    spark, awkward_root, monkeypatch
):
    sections = read_table(spark, awkward_root, "article_sections").select(
        "split", "section_text"
    )
    sample = collect_rows(sample_rows(sections, "split", 10))
    input_counts = Counter(
        (row["split"], row["section_text"]) for row in collect_rows(sections)
    )
    sample_counts = Counter(
        {(row["split"], row["section_text"]): row["drawn"] for row in sample}
    )
    assert all(
        abs(sample_counts[key] - count / 10) < 1 for key, count in input_counts.items()
    )
    for threshold in (0, 1 << 20):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        assert_same_rows(sample_rows(sections.repartition(5), "split", 10), sample)


def test_sample_lookup_table_contains_only_sampled_duplicates(spark, monkeypatch):
    df = spark.range(4000).select(lit("all").alias("group"), expr("id div 2 AS value"))
    lookup_sizes = []
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda table, _: not lookup_sizes.append(table.count())
    )
    assert sample_rows(df, "group", 10).count() == 400
    assert lookup_sizes == [400]


def test_sample_distinguishes_rows_by_null_position(spark):
    rows = [("all", None, "intro"), ("all", "intro", None)]
    dfs = (
        spark.createDataFrame(data, ["group", "a", "b"]) for data in (rows, rows[::-1])
    )
    forward_sample, reversed_sample = (
        sample_rows(df.coalesce(1), "group", 10).collect() for df in dfs
    )
    assert len(forward_sample) == 1 and forward_sample == reversed_sample


def test_duplicate_and_unique_rows_are_sampled_at_same_rate(spark):
    value = expr("IF(id < 20000, id, -(id div 4))")
    df = spark.range(40_000).select(lit("all").alias("group"), value.alias("value"))
    counts_df = sample_rows(df, "group", 10).groupBy(col("value") < 0).sum("drawn")
    assert dict(counts_df.collect()) == pytest.approx(
        {False: 2000, True: 2000}, rel=0.05
    )
