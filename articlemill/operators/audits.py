"""Data quality checks for inputs and final splits. Each aggregates before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    greatest,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from articlemill.functions.text import text_length
from articlemill.functions.vocabulary import BUDGET_VOCABULARIES, Vocabulary
from articlemill.operators.counting import count_column_name, with_token_counts
from articlemill.operators.selection import is_usable_section
from articlemill.operators.statistics import explode_records
from articlemill.schemas import TRAIN


def _is_or_contains_null(array_column: str) -> Column:
    return coalesce(exists(array_column, lambda element: element.isNull()), lit(True))


def run_article_checks(articles: DataFrame) -> DataFrame:
    """Return one row per check with the number of failing articles, in a single scan."""
    has_body = exists("article_text", lambda sentence: sentence != "")
    row_checks = {
        "null_section_name": _is_or_contains_null("section_names"),
        "null_abstract_sentence": _is_or_contains_null("abstract_text"),
        "empty_body": ~has_body.eqNullSafe(True),
    }
    counts_by_id = articles.groupBy("article_id").agg(
        F.count("*").alias("rows"),
        *(count_if(condition).alias(name) for name, condition in row_checks.items()),
    )
    row_count = col("rows")
    is_null_id = col("article_id").isNull()
    failure_counts = {
        "null_id": when(is_null_id, row_count),
        "repeated_id": when(~is_null_id & (row_count > 1), row_count),
        **{name: col(name) for name in row_checks},
    }

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    records = (
        {
            "check_name": name,
            "failing_rows": sum_or_zero(count),
            "total_rows": sum_or_zero(row_count),
        }
        for name, count in failure_counts.items()
    )
    return counts_by_id.agg(explode_records(*records))


def compare_stored_counts(
    sections: DataFrame, vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES
) -> DataFrame:
    """Compare stored ``<name>_tokens`` with recomputed counts, per split and tokenizer."""

    def build_error_record(vocabulary: Vocabulary) -> dict:
        stored = col(f"{vocabulary.name}_tokens")
        recomputed = col(count_column_name(vocabulary))
        return {"tokenizer": vocabulary.name, "error": stored.cast("long") - recomputed}

    error = col("error")
    return (
        with_token_counts(sections, {"text": "section_text"}, vocabularies)
        .select("split", explode_records(*map(build_error_record, vocabularies)))
        .groupBy("split", "tokenizer")
        .agg(
            count_if(error.isNull()).alias("missing_rows"),
            count_if(error == 0).alias("equal_rows"),
            count_if(error != 0).alias("wrong_rows"),
            avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def find_leaked_ids(df: DataFrame) -> DataFrame:
    """Return IDs that appear in multiple splits, with their splits and held-out row counts."""
    return (
        df.filter(col("article_id").isNotNull())
        .groupBy("article_id")
        .agg(
            sort_array(collect_set("split")).alias("splits"),
            F.count("*").alias("row_count"),
            count_if(col("split") != TRAIN).alias("heldout_rows"),
        )
        .filter(size("splits") > 1)
    )


def find_articles_without_usable_sections(
    released_articles: DataFrame, sections: DataFrame
) -> DataFrame:
    """Return released articles that have no usable section row in the same split.

    Both tables are unioned and aggregated together, so IDs with very many rows do not cause skew.
    """
    group_keys = ["split", "article_id"]
    role = col("role")
    section_role = when(is_usable_section(), "usable").otherwise("unusable")
    return (
        released_articles.select(*group_keys, lit("released").alias("role"))
        .unionByName(sections.select(*group_keys, section_role.alias("role")))
        .filter(col("article_id").isNotNull())
        .groupBy(*group_keys)
        .agg(
            (bool_or(role == "released") & ~bool_or(role == "usable")).alias("lacking"),
            count_if(role == "unusable").alias("unusable_rows"),
        )
        .filter("lacking")
        .drop("lacking")
    )


def compare_length_distributions(df: DataFrame, text_column: str) -> DataFrame:
    """Return each split's size, mean text length and Kolmogorov-Smirnov distance to train lengths.

    The windows run over a histogram with one row per split and length. Between consecutive lengths
    of a split only the train CDF changes, so the maximum difference occurs at, or just before, one
    of the split's own lengths. This avoids a cross join of all splits and all lengths.
    """
    split = col("split")
    length = col("length")
    count = col("count")
    histogram = df.groupBy("split", text_length(text_column).alias("length")).count()
    split_window = Window.partitionBy(split)
    global_window = Window.partitionBy()
    train_rows = F.sum(when(split == TRAIN, count).otherwise(0))
    cumulative_counts = histogram.withColumns(
        {
            "all_rows": F.sum(count).over(global_window),
            "train_rows": train_rows.over(global_window),
            "train_up_to": train_rows.over(global_window.orderBy(length)),
            "train_at": train_rows.over(Window.partitionBy(length)),
            "own_rows": F.sum(count).over(split_window),
            "own_up_to": F.sum(count).over(split_window.orderBy(length)),
        }
    )

    def cdf_distance(split_cumulative: Column, train_cumulative: Column) -> Column:
        return F.abs(
            split_cumulative / col("own_rows")
            - try_divide(train_cumulative, "train_rows")
        )

    distance_at = cdf_distance(col("own_up_to"), col("train_up_to"))
    distance_before = cdf_distance(
        col("own_up_to") - count, col("train_up_to") - col("train_at")
    )
    return cumulative_counts.groupBy("split").agg(
        F.sum(count).alias("row_count"),
        (F.sum(count) / F.max("all_rows")).alias("row_share"),
        (F.sum(length * count) / F.sum(count)).alias("mean_length"),
        F.max(greatest(distance_at, distance_before)).alias("distance_to_train"),
    )
