"""Step 1: token counting, plus reports and estimates based on token counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from articlemill.functions.text import join_sentences, text_length
from articlemill.functions.tokens import special_token_count, unigram_counts
from articlemill.functions.vocabulary import (
    BUDGET_VOCABULARIES,
    LED,
    MODEL_VOCABULARIES,
    REPORT_VOCABULARIES,
    Vocabulary,
)
from articlemill.operators.audits import compare_stored_counts
from articlemill.operators.counting import (
    count_articles,
    count_column_name,
    markup_savings,
    with_body_counts,
    with_rule_counts,
    with_text_and_summary_counts,
    with_token_counts,
)
from articlemill.operators.estimator import fit_token_estimator
from articlemill.operators.parsing import parse_lines
from articlemill.operators.selection import TOKEN_BUDGET
from articlemill.runtime.scratch import resolve_output_folder
from articlemill.runtime.storage import join
from articlemill.schemas import TRAIN
from articlemill.sources import layout
from articlemill.sources.inputs import open_raw_lines
from articlemill.sources.outputs import read_accepted, write_with_quarantine
from articlemill.sources.single_file import maybe_write_single_file
from articlemill.sources.tables import read_table, repartition_if_needed


def count_tokens_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    partitions: int | None = None,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
    single_file: bool = False,
) -> DataFrame:
    """Validate the raw training file, clean its headings and count tokens in each article body.

    Overwrites the ``counted`` folder with the articles and quarantined lines as JSON Lines;
    ``single_file`` also writes ``countedTokens.txt``. Returns the articles with token counts.
    """
    root = resolve_output_folder(spark, output_root)
    folder = join(root, layout.COUNTED_FOLDER)
    with open_raw_lines(
        spark, data_root, layout.RAW_TRAINING_FILES, partitions
    ) as lines:
        counted = _count_lines(lines.drop("file_name"), folder, vocabularies)
    maybe_write_single_file(counted, join(root, layout.COUNTED_FILE), single_file)
    return counted


def count_heldout_tokens_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    partitions: int | None = None,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
    single_file: bool = False,
) -> DataFrame:
    """Count tokens in the raw validation and test files as one input, like ``count_tokens_job``.

    Overwrites the ``counted_heldout`` folder. Each article keeps its source file name.
    """
    root = resolve_output_folder(spark, output_root)
    folder = join(root, layout.HELDOUT_COUNTED_FOLDER)
    with open_raw_lines(
        spark, data_root, layout.RAW_HELDOUT_FILES, partitions
    ) as lines:
        counted = _count_lines(lines, folder, vocabularies)
    maybe_write_single_file(
        counted, join(root, layout.HELDOUT_COUNTED_FILE), single_file
    )
    return counted


def _count_lines(
    lines: DataFrame, folder: str, vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    counted = count_articles(parse_lines(lines), vocabularies)
    write_with_quarantine(counted, folder, "json")
    return read_accepted(
        lines.sparkSession, folder, counted.drop("status", "line").schema, "json"
    )


def section_token_counts(
    spark: SparkSession,
    data_root: str,
    *,
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
) -> DataFrame:
    """Recompute every section's text and summary token counts for each vocabulary."""
    sections = repartition_if_needed(read_table(spark, data_root, "article_sections"))
    text_columns = ("section_text", "section_summary")
    return with_text_and_summary_counts(sections, *text_columns, vocabularies).drop(
        *text_columns
    )


def pattern_token_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Count body tokens with three simple tokenization rules that need no vocabulary files."""
    articles = read_table(spark, data_root, "articles").select(
        "article_id", "article_text"
    )
    return with_rule_counts(
        repartition_if_needed(articles), join_sentences("article_text")
    ).drop("article_text")


def model_token_counts(
    spark: SparkSession,
    data_root: str,
    *,
    vocabularies: Sequence[Vocabulary] = MODEL_VOCABULARIES,
) -> DataFrame:
    """Count body tokens with each model's tokenizer, counting each special token as one."""
    articles = read_table(spark, data_root, "articles").select(
        "article_id", "article_text"
    )
    body = join_sentences("article_text")
    special_counts = {
        count_column_name(v, "special"): special_token_count(body, v)
        for v in vocabularies
    }
    counted = with_body_counts(repartition_if_needed(articles), vocabularies)
    return counted.withColumns(special_counts).drop("article_text")


def unigram_token_counts(
    spark: SparkSession, data_root: str, *, unigram_file: str | None = None
) -> DataFrame:
    """Count total and unknown tokens in each body using a normalising unigram tokenizer."""
    articles = read_table(spark, data_root, "articles").select(
        "article_id", "article_text"
    )
    counts = unigram_counts(join_sentences("article_text"), unigram_file)
    return repartition_if_needed(articles).select("article_id", inline(array(counts)))


def markup_token_savings(
    spark: SparkSession, data_root: str, *, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Report tokens saved by removing placeholders, and which bodies would then fit ``budget``."""
    return markup_savings(
        repartition_if_needed(read_table(spark, data_root, "articles")), budget
    )


def stale_count_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Recompute section token counts and report missing or incorrect stored counts."""
    return compare_stored_counts(
        repartition_if_needed(read_table(spark, data_root, "article_sections"))
    )


def learn_token_estimator(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Fit a model on the training sections to estimate token counts without tokenizing.

    Saves the model as ``token_estimator.json``, for ``TokenEstimator.load``. Returns the actual and
    estimated counts for every section in the other splits.
    """
    sections = repartition_if_needed(read_table(spark, data_root, "article_sections"))
    is_train = col("split") == TRAIN
    model = fit_token_estimator(sections.filter(is_train), "section_text", LED)
    model.save(
        spark, join(resolve_output_folder(spark, output_root), "token_estimator.json")
    )
    return with_token_counts(
        sections.filter(~is_train), {"text": "section_text"}, [LED]
    ).select(
        "article_id",
        "split",
        "section_id",
        text_length("section_text").alias("char_count"),
        col(count_column_name(LED)).alias("true_tokens"),
        model.estimate("section_text").alias("estimated_tokens"),
    )
