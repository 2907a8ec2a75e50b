"""Reports for tuning the keyword list against the headings of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from articlemill.operators.headings import (
    count_keyword_hits,
    kind_coverage,
    top_unmatched_words,
)
from articlemill.operators.sketches import find_frequent_headings
from articlemill.sources.inputs import read_keywords
from articlemill.sources.tables import read_table


def keyword_hit_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the articles each keyword matches, and those affected by disabling or enabling it."""
    articles = read_table(spark, data_root, "articles")
    return count_keyword_hits(
        articles, read_table(spark, data_root, "section_keywords")
    )


def section_kind_coverage(spark: SparkSession, data_root: str) -> DataFrame:
    """Count articles by the section kinds their headings match, to assess completeness."""
    return kind_coverage(
        read_table(spark, data_root, "articles"), read_keywords(spark, data_root)
    )


def unmatched_heading_words(
    spark: SparkSession, data_root: str, *, limit: int = 100
) -> DataFrame:
    """Rank the heading words of rejected articles, as candidates for new keywords."""
    articles = read_table(spark, data_root, "articles")
    return top_unmatched_words(articles, read_keywords(spark, data_root), limit)


def approx_frequent_headings(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate which headings make up at least 1% of the total, without counting the long tail."""
    return find_frequent_headings(read_table(spark, data_root, "articles"))
