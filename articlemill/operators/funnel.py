"""Article selection and funnel metrics showing how many articles each filter removes.

The metrics read only IDs, token counts and headings, never the text columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, least, lit, when

from articlemill.functions.text import CLEAN_HEADING_TOKENIZER
from articlemill.operators.cleaning import clean_abstracts
from articlemill.operators.cuts import flag_before_cutoff, find_top_k_cutoff
from articlemill.operators.keywords import DEFAULT_KEYWORDS, Keywords
from articlemill.operators.selection import (
    CORPUS_SIZE,
    RANKING_COLUMNS,
    TOKEN_BUDGET,
    eligible,
    fits_budget,
    length_order,
    select_longest,
)
from articlemill.operators.statistics import (
    describe,
    unpivot_token_counts,
    explode_records,
)
from articlemill.runtime.scratch import cached
from articlemill.schemas import BODY_COUNTS

#: The funnel stages, in order, and the label for rows in the final selection.
STAGES = ("total", "within_budget", "section_match")
SELECTED = "selected"

#: Input token limits of common models.
COMMON_BUDGETS = (1024, 2048, 4096, 8192, 16384, 32768)


class Selection(NamedTuple):
    """The selected articles and the row count for each of ``STAGES``."""

    articles: DataFrame
    funnel: dict[str, int]


def _with_stage_depth(
    counted_df: DataFrame, keywords: Keywords, budget: int
) -> DataFrame:
    """Return IDs and token counts with ``_depth``, the number of ``STAGES`` each row passes."""
    depth = when(fits_budget(budget), when(col("_known"), 3).otherwise(2)).otherwise(1)
    flagged_df = keywords.with_match(counted_df, CLEAN_HEADING_TOKENIZER, "_known")
    return flagged_df.select(*RANKING_COLUMNS, depth.alias("_depth"))


def _passed_all_stages() -> Column:
    return col("_depth") == len(STAGES)


def _stage_totals(depth_df: DataFrame) -> DataFrame:
    numbered_stages = enumerate(STAGES, start=1)
    return depth_df.agg(
        *(
            count_if(col("_depth") >= stage_no).alias(stage)
            for stage_no, stage in numbered_stages
        )
    )


def select_articles(
    counted_df: DataFrame,
    keywords: Keywords = DEFAULT_KEYWORDS,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    tie_break: str | None = None,
) -> Selection:
    """Select the longest eligible articles, clean their abstracts and rebalance the partitions.

    The input is scanned twice: once for the funnel counts and the cutoff, and once for the texts.
    """
    with cached(_with_stage_depth(counted_df, keywords, budget)) as depth_df:
        funnel = _stage_totals(depth_df).first().asDict()
        ranking_df = depth_df.filter(_passed_all_stages())
        selected_df = select_longest(
            eligible(counted_df, keywords, budget), limit, tie_break, ranking_df
        )
    return Selection(clean_abstracts(selected_df).hint("rebalance"), funnel)


def stage_counts(
    counted_df: DataFrame, keywords: Keywords, budget: int = TOKEN_BUDGET
) -> DataFrame:
    """Count the rows in each of ``STAGES`` in a single scan."""
    records = (
        {"stage_no": stage_no, "stage": stage, "row_count": col(stage)}
        for stage_no, stage in enumerate(STAGES, start=1)
    )
    return _stage_totals(_with_stage_depth(counted_df, keywords, budget)).select(
        explode_records(*records)
    )


def label_selection_outcomes(
    counted_df: DataFrame,
    keywords: Keywords,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
) -> DataFrame:
    """Return each row's ID and token counts with its first rejection reason, or ``selected``."""
    depth_df = _with_stage_depth(counted_df, keywords, budget)
    cutoff = find_top_k_cutoff(
        depth_df.filter(_passed_all_stages()), length_order(), limit
    ).among(_passed_all_stages())
    outcome = (
        when(
            col("led_text_tokens").isNull() | col("px_text_tokens").isNull(), "no_count"
        )
        .when(~fits_budget(budget), "over_budget")
        .when(~_passed_all_stages(), "no_section")
        .when(col("_first"), SELECTED)
        .otherwise("below_cut")
    )
    return flag_before_cutoff(depth_df, cutoff, "_first").select(
        *RANKING_COLUMNS, outcome.alias("verdict")
    )


def sweep_budgets(
    counted_df: DataFrame, keywords: Keywords, budgets: Sequence[int] = COMMON_BUDGETS
) -> DataFrame:
    """Count the within-budget and eligible rows for each token budget in a single scan."""
    led_tokens = col("led_text_tokens")
    px_tokens = col("px_text_tokens")
    max_tokens = when(led_tokens >= px_tokens, led_tokens).when(
        px_tokens > led_tokens, px_tokens
    )
    required_budgets = {
        "led_fits": led_tokens,
        "px_fits": px_tokens,
        "both_fit": max_tokens,
        "eligible": when(col("_known"), max_tokens),
    }
    requirements_df = keywords.with_match(
        counted_df, CLEAN_HEADING_TOKENIZER, "_known"
    ).withColumns(required_budgets)
    records = (
        {"budget": budget}
        | {name: count_if(col(name) <= budget) for name in required_budgets}
        for budget in budgets
    )
    return requirements_df.agg(explode_records(*records))


def stage_profile(
    counted_df: DataFrame,
    keywords: Keywords,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
) -> DataFrame:
    """Compute token statistics per tokenizer for each of ``STAGES`` and for the selected rows."""
    count_columns = BODY_COUNTS.names
    row_count = col("count")
    depth_df = _with_stage_depth(counted_df, keywords, budget)
    passed_stage = explode(F.slice(lit(list(STAGES)), 1, col("_depth")))
    exploded_df = depth_df.select(
        passed_stage.alias("stage"), *count_columns, lit(1).alias("count")
    )

    # Rows with equal token counts are interchangeable here, so select among distinct count pairs.
    sort_order = [desc(name) for name in count_columns]
    count_pairs = (
        depth_df.filter(_passed_all_stages())
        .groupBy(*count_columns)
        .count()
        .orderBy(*sort_order)
        .limit(limit)
    )
    remaining_limit = limit - (
        F.sum(row_count).over(Window.orderBy(*sort_order)) - row_count
    )
    selected_df = count_pairs.withColumns(
        {"stage": lit(SELECTED), "count": least(row_count, remaining_limit)}
    )

    # Add one placeholder row with null counts per stage so that empty stages appear in the report.
    placeholder_df = counted_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit([*STAGES, SELECTED])).alias("stage")
    )
    combined_df = exploded_df.unionByName(
        selected_df.filter(row_count > 0)
    ).unionByName(placeholder_df, True)
    token_counts = unpivot_token_counts(combined_df, ["stage", "count"])
    stats_df = describe(
        token_counts, ["stage", "tokenizer"], "tokens", weight=row_count
    )
    return stats_df.withColumnRenamed("count_tokens", "counted_rows").drop("sum_tokens")
