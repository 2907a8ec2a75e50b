"""Step 2: select articles. Contains the selection job, individual filters and funnel metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from articlemill.functions.vocabulary import BUDGET_VOCABULARIES, Vocabulary
from articlemill.operators import funnel
from articlemill.operators.cleaning import clean_headings
from articlemill.operators.counting import with_body_counts
from articlemill.operators.selection import (
    CORPUS_SIZE,
    FILE_COLUMN,
    RANKING_COLUMNS,
    TOKEN_BUDGET,
    curate,
    fits_budget,
    is_usable_section,
    select_longest,
    sort_selection,
    rank_selection,
    filter_by_section_keywords,
)
from articlemill.runtime.scratch import checkpoint, resolve_output_folder
from articlemill.runtime.storage import join
from articlemill.schemas import ARTICLE, SECTION
from articlemill.sources import layout
from articlemill.sources.inputs import read_counted, read_keywords
from articlemill.sources.json_lines import read_json_lines
from articlemill.sources.reports import write_funnel_log
from articlemill.sources.single_file import write_single_file
from articlemill.sources.tables import read_table, repartition_if_needed


def filter_articles_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    partitions: int | None = None,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
) -> DataFrame:
    """Select the longest counted articles that fit the token budget and match a section keyword.

    Overwrites ``selectedSamples.txt`` (sorted longest first, with cleaned abstracts) and the
    funnel log ``filterLog.txt``. Returns the selected articles.
    """
    root = resolve_output_folder(spark, output_root)
    counted_df = read_counted(spark, data_root)
    keywords = read_keywords(spark, data_root)
    path = join(root, layout.SELECTED_FILE)
    selection = funnel.select_articles(counted_df, keywords, budget, limit)
    write_single_file(
        sort_selection(selection.articles, partitions).select(ARTICLE.names), path
    )
    write_funnel_log(spark, selection.funnel, budget, root)
    return read_json_lines(spark, path, ARTICLE)


def curate_articles(
    spark: SparkSession,
    data_root: str,
    *,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Build the plain-text corpus from parsed articles: count tokens, select, clean and flatten."""
    source_df = read_table(spark, data_root, "articles")
    articles = repartition_if_needed(
        source_df.withColumn(FILE_COLUMN, col("_metadata.file_path"))
    )
    return curate(
        articles, read_keywords(spark, data_root), budget, limit, vocabularies
    )


def token_budget_filter(
    spark: SparkSession,
    data_root: str,
    *,
    budget: int = TOKEN_BUDGET,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Count body tokens and keep the articles that fit the budget under both vocabularies."""
    articles = repartition_if_needed(read_table(spark, data_root, "articles"))
    return with_body_counts(articles, vocabularies).filter(fits_budget(budget))


def keyword_section_filter(spark: SparkSession, data_root: str) -> DataFrame:
    """Clean section headings and keep the articles with a heading that matches a keyword."""
    articles = clean_headings(read_table(spark, data_root, "articles"))
    return filter_by_section_keywords(articles, read_keywords(spark, data_root))


def section_id_filter(spark: SparkSession, data_root: str) -> DataFrame:
    """Keep the section types allowed in each split; the test split excludes literature sections."""
    sections = read_table(spark, data_root, "article_sections")
    return sections.filter(is_usable_section()).select(SECTION.names)


def funnel_counts(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Count the input articles and those remaining after each filter, and write the funnel log."""
    counted_df = read_counted(spark, data_root)
    keywords = read_keywords(spark, data_root)
    stage_counts_df = checkpoint(funnel.stage_counts(counted_df, keywords, budget))
    counts_by_stage = {row.stage: row.row_count for row in stage_counts_df.collect()}
    write_funnel_log(
        spark, counts_by_stage, budget, resolve_output_folder(spark, output_root)
    )
    return stage_counts_df


def topk_longest(
    spark: SparkSession, data_root: str, *, budget: int = TOKEN_BUDGET, limit: int = 500
) -> DataFrame:
    """Rank the longest articles within the token budget, without filtering on headings."""
    within_budget_df = read_counted(spark, data_root).filter(fits_budget(budget))
    return rank_selection(
        select_longest(within_budget_df.select(*RANKING_COLUMNS), limit), limit
    )


def filter_verdicts(
    spark: SparkSession,
    data_root: str,
    *,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
) -> DataFrame:
    """Label each counted article as selected, or with the rule that rejected it."""
    counted_df = read_counted(spark, data_root)
    keywords = read_keywords(spark, data_root)
    return funnel.label_selection_outcomes(counted_df, keywords, budget, limit)


def budget_sweep(spark: SparkSession, data_root: str) -> DataFrame:
    """Count the articles that would pass the filters at each common input token limit."""
    return funnel.sweep_budgets(
        read_counted(spark, data_root), read_keywords(spark, data_root)
    )


def funnel_stage_profile(
    spark: SparkSession,
    data_root: str,
    *,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
) -> DataFrame:
    """Compute token statistics at each stage of the selection funnel."""
    counted_df = read_counted(spark, data_root)
    keywords = read_keywords(spark, data_root)
    return funnel.stage_profile(counted_df, keywords, budget, limit)
