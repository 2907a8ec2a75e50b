"""Check profiles and reports against Python statistics, and estimates against exact values."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, coalesce, col, expr

from articlemill.operators.sketches import (
    estimate_distinct_ids,
    find_frequent_headings,
    estimate_length_quantiles,
)
from articlemill.plans import profiling
from tests.helpers import (
    assert_same_rows,
    select_columns,
    collect_rows,
    read_table_rows,
    write_tables,
)

STATISTICS = {
    "Avg": "mean",
    "Median": "median",
    "Standard deviation": "std",
    "Min": "min",
    "Max": "max",
}


def assert_profile(result, expected):
    assert_same_rows(result, select_columns(expected, *result.columns))


def expected_report(profile, split, with_sections):
    """Return the expected (label, value) pairs for one split's report, in order."""
    rows = {
        (row["tokenizer"], row["text_kind"]): row
        for row in profile
        if row["split"] == split
    }
    header_stats = rows["led", "text"]
    lines = [
        ("Total entries", header_stats["entries"]),
        ("Distinct article_ids", header_stats["distinct_ids"]),
    ]
    if with_sections:
        lines += [
            ("Avg number of sections per article", header_stats["mean_sections"]),
            (
                "Standard deviation of sections per article",
                header_stats["std_sections"],
            ),
            ("Min number of sections per article", header_stats["min_sections"]),
            ("Max number of sections per article", header_stats["max_sections"]),
        ]
    return lines + [
        (
            f"{model}: {label} {kind} Tokens",
            rows[tokenizer, kind.lower()][f"{statistic}_tokens"],
        )
        for model, tokenizer in (("LED", "led"), ("Pegasus-X", "px"), ("Pegasus", "p"))
        for kind in ("Summary", "Text")
        for label, statistic in STATISTICS.items()
    ]


def assert_report(path, expected):
    actual = [line.rpartition(":") for line in path.read_text().splitlines()]
    assert [label for label, _, _ in actual] == [label for label, _ in expected]
    for (_, _, text), (_, value) in zip(actual, expected):
        if isinstance(value, float):
            assert "." in text and float(text) == pytest.approx(value)
        else:
            assert text == ("nan" if value is None else str(value))


def test_overwrites_stale_report_for_empty_split(spark, tmp_path):
    (tmp_path / "analysis_test.txt").write_text("Total entries:99\n")
    root = write_tables(
        tmp_path, {"split_articles": [{"article_id": "a", "split": "train"}]}
    )
    profiling.profile_articles_job(spark, root, root)
    lines = (tmp_path / "analysis_test.txt").read_text().splitlines()
    assert [line.rpartition(":")[2] for line in lines] == ["0", "0"] + ["nan"] * 30


def test_estimates_distinct_ids_across_many_partitions(spark):
    df = spark.range(0, 600_000, numPartitions=300).selectExpr(
        "CAST(id % 200001 AS string) AS article_id",
        "IF(id < 100000, 'test', 'train') AS split",
    )
    estimates = {
        r["split"]: r.distinct_ids_estimate for r in estimate_distinct_ids(df).collect()
    }
    assert estimates == pytest.approx(
        {"test": 100_000, "train": 200_001, None: 200_001}, rel=0.03
    )


def test_quantiles_are_observed_counts_within_rank_tolerance(spark, data_root):
    articles = read_table_rows(data_root, "counted_articles")
    estimates = profiling.approx_token_quantiles(spark, data_root).collect()
    assert len({(row.tokenizer, row.pct) for row in estimates}) == (
        14 if articles else 0
    )
    for tokenizer, pct, estimate in estimates:
        counts = [row[f"{tokenizer}_text_tokens"] for row in articles]
        counts = sorted(count for count in counts if count is not None)
        ranks = [
            rank for rank, count in enumerate(counts, start=1) if count == estimate
        ]
        target_rank = len(counts) * pct / 100
        assert min(abs(rank - target_rank) for rank in ranks) <= 1 + len(counts) / 500


def test_estimates_quantiles_across_many_partitions(spark):
    counted_df = spark.range(0, 1_000_000, numPartitions=300).selectExpr(
        "CAST(id AS int) AS led_text_tokens", "CAST(NULL AS int) AS px_text_tokens"
    )
    estimates = estimate_length_quantiles(counted_df).collect()
    assert {row.tokenizer for row in estimates} == {"led"}
    assert all(abs(row.tokens_estimate - row.pct * 10_000) < 2000 for row in estimates)


def assert_frequent(estimated_counts, true_counts):
    total = true_counts.total()
    assert {name for name, count in true_counts.items() if count >= total / 100} <= set(
        estimated_counts
    )
    for heading, estimate in estimated_counts.items():
        assert true_counts[heading] >= total / 200
        assert abs(estimate - true_counts[heading]) <= total / 1000


@pytest.mark.parametrize("partitions", [6, 300])
def test_finds_frequent_headings_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    heading_sql = "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 66 = 1 THEN 'b' WHEN id % 300 = 2 THEN 'c' END"
    articles = spark.range(0, 300_000, numPartitions=partitions).select(
        array(coalesce(expr(heading_sql), col("id").cast("string"))).alias(
            "section_names"
        )
    )
    true_counts = Counter(row["section_names"][0] for row in collect_rows(articles))
    assert_frequent(dict(find_frequent_headings(articles).collect()), true_counts)
