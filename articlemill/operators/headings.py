"""Reports on how well the keyword list covers the headings of raw articles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    row_number,
    size,
    sort_array,
)

from articlemill.functions.text import RAW_HEADING_TOKENIZER
from articlemill.operators.keywords import Keywords, load_keywords
from articlemill.schemas import KEYWORD


def _with_hits(articles: DataFrame, keywords: Keywords) -> DataFrame:
    return keywords.with_hits(
        articles.select("section_names"), RAW_HEADING_TOKENIZER, "hits"
    )


def _enabled_hits() -> Column:
    return F.filter("hits", lambda hit: hit["enabled"])


def count_keyword_hits(articles: DataFrame, keyword_table: DataFrame) -> DataFrame:
    """Count the rows that match each keyword and the rows whose selection depends on it alone.

    A row counts towards ``deciding_rows`` if it has no other enabled keyword: disabling the
    keyword would exclude the row, and enabling it would include the row.
    """
    hit = col("hit")
    hit_counts = (
        _with_hits(articles, load_keywords(keyword_table))
        .select("hits", size(_enabled_hits()).alias("enabled_hits"))
        .select("enabled_hits", explode_outer("hits").alias("hit"))
        .groupBy(hit["keyword"].alias("keyword"))
        .agg(
            count("*").alias("hit_rows"),
            count_if(col("enabled_hits") == hit["enabled"].cast("int")).alias(
                "deciding_rows"
            ),
        )
    )
    keyword_counts = keyword_table.select(KEYWORD.names).join(
        hit_counts, "keyword", "left"
    )
    return keyword_counts.fillna(0, ["hit_rows", "deciding_rows"])


def kind_coverage(articles: DataFrame, keywords: Keywords) -> DataFrame:
    """Count rows by the combination of section kinds their headings match, such as ``c,i,r``."""
    kinds = array_join(sort_array(array_distinct(_enabled_hits()["section_id"])), ",")
    counts = (
        _with_hits(articles, keywords)
        .groupBy(kinds.alias("kinds"))
        .agg(count("*").alias("row_count"))
    )
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("row_share", col("row_count") / total)


def top_unmatched_words(
    articles: DataFrame, keywords: Keywords, limit: int
) -> DataFrame:
    """Rank the top ``limit`` heading words by row count among rows with no enabled keyword."""
    distinct_words = array_distinct(RAW_HEADING_TOKENIZER.words("section_names"))
    frequency_order = [desc("row_count"), asc("word")]
    return (
        keywords.with_match(
            articles.select("section_names"), RAW_HEADING_TOKENIZER, "known"
        )
        .filter(~col("known"))
        .select(explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("row_count"))
        .orderBy(*frequency_order)
        .limit(limit)
        .withColumn("rank_no", row_number().over(Window.orderBy(*frequency_order)))
    )
