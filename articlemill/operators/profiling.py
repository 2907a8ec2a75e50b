"""Corpus statistics: entries, sections per article and token counts, for all splits at once."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from articlemill.functions.vocabulary import LED, REPORT_VOCABULARIES, Vocabulary
from articlemill.operators.counting import (
    count_column_name,
    with_text_and_summary_counts,
    with_token_counts,
)
from articlemill.operators.statistics import (
    describe,
    unpivot_token_counts,
    explode_records,
)
from articlemill.runtime.scratch import checkpoint

#: Report labels, keyed by profile column or text kind.
ENTRY_LABELS = {"entries": "Total entries", "distinct_ids": "Distinct article_ids"}
SECTION_LABELS = {
    "mean_sections": "Avg number of sections per article",
    "std_sections": "Standard deviation of sections per article",
    "min_sections": "Min number of sections per article",
    "max_sections": "Max number of sections per article",
}
TOKEN_LABELS = {
    "mean_tokens": "Avg",
    "median_tokens": "Median",
    "std_tokens": "Standard deviation",
    "min_tokens": "Min",
    "max_tokens": "Max",
}
TEXT_KINDS = {"summary": "Summary", "text": "Text"}


def entry_statistics(df: DataFrame) -> DataFrame:
    """Compute row, non-null id and distinct id counts, and rows-per-id statistics, per split."""
    id_counts = df.groupBy("split", "article_id").count()
    rows_per_id = when(col("article_id").isNotNull(), col("count"))
    return id_counts.groupBy("split").agg(
        F.sum("count").alias("row_count"),
        coalesce(F.sum(rows_per_id), lit(0)).alias("entries"),
        count(rows_per_id).alias("distinct_ids"),
        avg(rows_per_id).alias("mean_sections"),
        stddev_samp(rows_per_id).alias("std_sections"),
        F.min(rows_per_id).alias("min_sections"),
        F.max(rows_per_id).alias("max_sections"),
    )


def token_statistics(
    counts_df: DataFrame, by: Sequence[str], vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Run ``describe`` on the token counts per group, ``tokenizer`` and ``text_kind``."""
    count_records = (
        {
            "tokenizer": v.name,
            "text_kind": kind,
            "tokens": col(count_column_name(v, kind)),
        }
        for v in vocabularies
        for kind in TEXT_KINDS
    )
    unpivoted = counts_df.select(*by, explode_records(*count_records))
    return describe(unpivoted, [*by, "tokenizer", "text_kind"], "tokens")


def profile_corpus(
    df: DataFrame,
    text_column: str,
    summary_column: str,
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
) -> DataFrame:
    """Compute entry and token statistics, with one row per split, tokenizer and text kind.

    Either column may hold strings or arrays of sentences. Sections-per-article statistics are
    included only for a section-level corpus, identified by its ``section_id`` column.
    """
    section_columns = SECTION_LABELS if "section_id" in df.columns else ()
    counts_df = with_text_and_summary_counts(
        df, text_column, summary_column, vocabularies
    )
    if not all(file.endswith(".parquet") for file in df.inputFiles()):
        # Checkpoint to avoid reading the texts twice; only Parquet scans can be pruned to the ids.
        count_columns = (
            count_column_name(v, kind) for v in vocabularies for kind in TEXT_KINDS
        )
        df = counts_df = checkpoint(
            counts_df.select("split", "article_id", *count_columns)
        )
    token_stats = token_statistics(counts_df, ["split"], vocabularies)
    return token_stats.join(entry_statistics(df), "split").select(
        "split",
        "tokenizer",
        "text_kind",
        *ENTRY_LABELS,
        *section_columns,
        *TOKEN_LABELS,
    )


class ReportLine(NamedTuple):
    """A report line's label, and the profile row and column that hold its value."""

    label: str
    tokenizer: str
    text_kind: str
    column: str


def report_layout(
    profile: DataFrame, vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES
) -> list[ReportLine]:
    """Return the ordered report lines for one split of a profile."""
    entry_lines = [
        ReportLine(label, vocabularies[0].name, "text", column)
        for column, label in (ENTRY_LABELS | SECTION_LABELS).items()
        if column in profile.columns
    ]
    return entry_lines + [
        ReportLine(f"{v.label}: {statistic} {kind_label} Tokens", v.name, kind, column)
        for v in vocabularies
        for kind, kind_label in TEXT_KINDS.items()
        for column, statistic in TOKEN_LABELS.items()
    ]


def report_lines(
    profile: DataFrame, vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES
) -> DataFrame:
    """Unpivot a profile into numbered, labelled report lines per split."""
    lines = (
        {
            "line_no": line_no,
            "line_label": line.label,
            "stat_value": col(line.column).cast("double"),
            "source": f"{line.tokenizer}/{line.text_kind}",
        }
        for line_no, line in enumerate(report_layout(profile, vocabularies), start=1)
    )
    return (
        profile.select("split", "tokenizer", "text_kind", explode_records(*lines))
        .filter(col("source") == concat_ws("/", "tokenizer", "text_kind"))
        .select("split", "line_no", "line_label", "stat_value")
    )


def profile_section_kinds(
    sections: DataFrame, vocabulary: Vocabulary = LED
) -> DataFrame:
    """Compute text and summary lengths, and the ratio of their sums, per split and section kind."""
    group_columns = ["split", "section_id"]
    text_columns = "section_text", "section_summary"
    counts_df = with_text_and_summary_counts(sections, *text_columns, [vocabulary])
    token_stats = token_statistics(counts_df, group_columns, [vocabulary])

    def pivot_statistic(kind: str, statistic: str) -> Column:
        return F.max(when(col("text_kind") == kind, col(f"{statistic}_tokens")))

    length_stats = [
        pivot_statistic(kind, statistic).alias(f"{statistic}_{kind}_tokens")
        for kind in ("text", "summary")
        for statistic in ("mean", "median")
    ]
    return token_stats.groupBy(*group_columns).agg(
        pivot_statistic("text", "count").alias("row_count"),
        *length_stats,
        try_divide(
            pivot_statistic("text", "sum"), pivot_statistic("summary", "sum")
        ).alias("compression_ratio"),
    )


def profile_texts(
    df: DataFrame,
    by: str,
    text_column: str,
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
) -> DataFrame:
    """Compute token statistics for one string column per group and tokenizer."""
    counts_df = with_token_counts(df, {"text": text_column}, vocabularies)
    token_stats = describe(
        unpivot_token_counts(counts_df, [by], vocabularies), [by, "tokenizer"], "tokens"
    )
    return token_stats.withColumnRenamed("count_tokens", "row_count").drop("sum_tokens")
