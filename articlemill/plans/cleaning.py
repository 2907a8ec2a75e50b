"""Table-level cleaning jobs for headings, abstracts and section texts."""

from pyspark.sql import DataFrame, SparkSession

from articlemill.operators.cleaning import (
    clean_abstracts,
    clean_abstracts_until_stable,
    clean_headings,
    normalise_texts,
)
from articlemill.sources.tables import read_table, read_table_as_stored


def clean_section_names(spark: SparkSession, data_root: str) -> DataFrame:
    """Replace punctuation in headings with spaces so that keywords match as whole words."""
    articles = read_table(spark, data_root, "articles")
    return clean_headings(articles.select("article_id", "section_names"))


def clean_abstract_markup(spark: SparkSession, data_root: str) -> DataFrame:
    """Remove sentence tags and citation and formula placeholders from every abstract."""
    articles = read_table(spark, data_root, "articles")
    return clean_abstracts(articles.select("article_id", "abstract_text"))


def clean_markup_until_stable(spark: SparkSession, data_root: str) -> DataFrame:
    """Clean every abstract until no markup remains, regardless of nesting depth."""
    articles = read_table(spark, data_root, "articles")
    return clean_abstracts_until_stable(articles.select("article_id", "abstract_text"))


def normalise_section_text(
    spark: SparkSession,
    data_root: str,
    *,
    text_column: str = "section_text",
    summary_column: str = "section_summary",
) -> DataFrame:
    """Normalise section texts and summaries to plain strings and drop their stale token counts."""
    sections = read_table_as_stored(spark, data_root, "article_sections")
    return normalise_texts(sections, text_column, summary_column)
