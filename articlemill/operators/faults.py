"""Validate released articles against the selection, cleaning and splitting invariants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    col,
    count,
    count_if,
    exists,
    isnull,
    lit,
    nullif,
    when,
)

from articlemill.functions.markup import holds_markup
from articlemill.functions.text import RAW_HEADING_TOKENIZER
from articlemill.functions.vocabulary import Vocabulary
from articlemill.operators.counting import with_body_counts
from articlemill.operators.joins import skew_aware_left_join
from articlemill.operators.keywords import Keywords
from articlemill.operators.selection import fits_budget
from articlemill.runtime.scratch import checkpoint
from articlemill.schemas import BODY_COUNTS, WORKING_SPLITS

VIOLATION_TYPES = ("null_id", "leaked_id", "over_budget", "no_section", "markup")


def find_article_violations(
    articles: DataFrame,
    keywords: Keywords,
    budget: int,
    vocabularies: Sequence[Vocabulary],
) -> DataFrame:
    """Return each row's split, ID, recomputed token counts and applicable ``VIOLATION_TYPES``.

    An ID has leaked into a split if it also appears in an earlier one (train, val, test). Only IDs
    found in multiple splits are joined back, and only after the text columns are dropped.
    """
    split_rank = nullif(array_position(lit(list(WORKING_SPLITS)), col("split")), lit(0))
    ranks_by_id = articles.groupBy("article_id").agg(
        F.min(split_rank).alias("home"), F.max(split_rank).alias("last")
    )
    leaked_ids = checkpoint(ranks_by_id.filter(col("home") < col("last")).drop("last"))

    flagged_df = keywords.with_match(
        with_body_counts(articles, vocabularies), RAW_HEADING_TOKENIZER, "known"
    )
    has_markup = exists("abstract_text", holds_markup).alias("markup")
    projected_df = checkpoint(
        flagged_df.select(
            "split", "article_id", *BODY_COUNTS.names, "known", has_markup
        )
    )
    conditions = (
        isnull("article_id"),
        col("home") < split_rank,
        ~fits_budget(budget),
        ~col("known"),
        col("markup"),
    )
    violations = array_compact(array(*map(when, conditions, VIOLATION_TYPES))).alias(
        "faults"
    )
    joined_df = skew_aware_left_join(projected_df, leaked_ids, "article_id")
    return joined_df.select("split", "article_id", *BODY_COUNTS.names, violations)


def count_violations(audited_df: DataFrame) -> DataFrame:
    """Count the rows checked and the rows with each of the ``VIOLATION_TYPES``, per split."""
    counts = (
        count_if(array_contains("faults", violation)).alias(violation)
        for violation in VIOLATION_TYPES
    )
    return audited_df.groupBy("split").agg(count("*").alias("rows_checked"), *counts)
