"""Step 5: corpus profiling reports, plus additional length and section statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from articlemill.functions.hashing import DEFAULT_SEED
from articlemill.functions.vocabulary import REPORT_VOCABULARIES, Vocabulary
from articlemill.operators.cleaning import normalise_texts
from articlemill.operators.profiling import (
    entry_statistics,
    profile_corpus,
    profile_section_kinds,
    profile_texts,
    report_layout,
    report_lines,
)
from articlemill.operators.sampling import sampled_mean_tokens
from articlemill.operators.selection import TOKEN_BUDGET, is_usable_section
from articlemill.operators.sketches import (
    estimate_distinct_ids,
    estimate_length_quantiles,
)
from articlemill.operators.splitting import with_released_split_names
from articlemill.operators.statistics import compare_token_counts, length_histogram
from articlemill.runtime.scratch import checkpoint, resolve_output_folder
from articlemill.runtime.session import settings
from articlemill.sources import layout
from articlemill.sources.inputs import read_corpus_pieces, read_counted
from articlemill.sources.reports import write_profile_reports
from articlemill.sources.tables import (
    SMALL_TASKS_CONF,
    VARIED_TEXT_TASK_BYTES,
    read_table,
    repartition_if_needed,
)


def profile_articles_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    text_column: str = "article_text",
    summary_column: str = "abstract_text",
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
) -> DataFrame:
    """Profile a corpus of articles: entry counts and token statistics for bodies and abstracts.

    Reads a release folder or the ``split_articles`` table and overwrites ``analysis_<split>.txt``.
    Returns one row per split, tokenizer and text type.
    """
    texts = (text_column, summary_column)
    corpus = with_released_split_names(
        _read_corpus(spark, data_root, "split_articles", texts)
    )
    profile = profile_corpus(corpus, *texts, vocabularies)
    return _write_reports(profile, vocabularies, output_root, layout.REPORT_FILE)


def profile_sections_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    text_column: str = "section_text",
    summary_column: str = "section_summary",
    section_filter: bool = True,
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
) -> DataFrame:
    """Profile a corpus of sections: entries, sections per article and token statistics.

    With ``section_filter`` only the section kinds that each split may use count, and the reports
    are named ``analysis_filtered_<split>.txt``. Stored token counts are ignored.
    """
    texts = (text_column, summary_column)
    corpus = _read_corpus(spark, data_root, "article_sections", texts)
    if section_filter:
        corpus = corpus.filter(is_usable_section())
    name = layout.FILTERED_REPORT_FILE if section_filter else layout.REPORT_FILE
    return _write_reports(
        profile_corpus(corpus, *texts, vocabularies), vocabularies, output_root, name
    )


def profile_report_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    text_column: str = "section_text",
    summary_column: str = "section_summary",
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
) -> DataFrame:
    """Write the reports on all sections, unfiltered, and return their numbered lines."""
    profile = profile_sections_job(
        spark,
        data_root,
        output_root,
        text_column=text_column,
        summary_column=summary_column,
        section_filter=False,
        vocabularies=vocabularies,
    )
    return report_lines(profile, vocabularies)


def _read_corpus(
    spark: SparkSession, data_root: str, table: str, texts: Sequence[str]
) -> DataFrame:
    """Union the profiling columns of all inputs, normalising the ``texts`` columns to strings."""

    def prepare_input(df: DataFrame) -> DataFrame:
        columns = {"split", "article_id", "section_id", *texts}
        df = repartition_if_needed(
            df.select([name for name in df.columns if name in columns])
        )
        return normalise_texts(df, *(name for name in texts if name in df.columns))

    inputs = map(prepare_input, read_corpus_pieces(spark, data_root, table))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs)


def _write_reports(
    profile: DataFrame,
    vocabularies: Sequence[Vocabulary],
    output_root: str | None,
    name: str,
) -> DataFrame:
    with settings(profile.sparkSession, SMALL_TASKS_CONF):
        profile = checkpoint(profile)
    folder = resolve_output_folder(profile.sparkSession, output_root)
    write_profile_reports(profile, report_layout(profile, vocabularies), folder, name)
    return profile


def sections_per_article(spark: SparkSession, data_root: str) -> DataFrame:
    """Count entries, articles and sections per article in each split, without tokenizing."""
    return entry_statistics(read_table(spark, data_root, "article_sections"))


def section_kind_profile(spark: SparkSession, data_root: str) -> DataFrame:
    """Compare the usable section kinds by length and summary compression ratio."""
    sections = read_table(spark, data_root, "article_sections").filter(
        is_usable_section()
    )
    return profile_section_kinds(repartition_if_needed(sections))


def document_token_profile(
    spark: SparkSession,
    data_root: str,
    *,
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
) -> DataFrame:
    """Compare the vocabularies per language on a corpus of plain documents."""
    documents = repartition_if_needed(
        read_table(spark, data_root, "documents"), task_bytes=VARIED_TEXT_TASK_BYTES
    )
    return profile_texts(documents, "lang", "text", vocabularies)


def token_length_histogram(
    spark: SparkSession, data_root: str, *, bin_width: int = 1024
) -> DataFrame:
    """Return a histogram of article lengths, with the cumulative share at each bin."""
    return length_histogram(read_counted(spark, data_root), bin_width)


def tokenizer_agreement(
    spark: SparkSession, data_root: str, *, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Measure how much the two token counts differ, and how often only one exceeds ``budget``."""
    return compare_token_counts(read_counted(spark, data_root), budget)


def approx_entry_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate distinct article counts per split and overall, without shuffling the ids."""
    return estimate_distinct_ids(read_table(spark, data_root, "article_sections"))


def approx_token_quantiles(spark: SparkSession, data_root: str) -> DataFrame:
    """Estimate the median and tail percentiles of article length for each tokenizer."""
    return estimate_length_quantiles(read_counted(spark, data_root))


def sampled_token_means(
    spark: SparkSession, data_root: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each split's mean token count by tokenizing a 10% random sample of its rows."""
    sections = read_table(spark, data_root, "article_sections")
    texts = sections.select("split", "article_id", "section_id", "section_text")
    return sampled_mean_tokens(texts, "split", "section_text", seed=seed)
