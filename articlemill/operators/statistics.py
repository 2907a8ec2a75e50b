"""Exact statistics for integer columns, computed from their histograms.

Lengths have low cardinality: billions of rows hold only thousands of distinct values.
Pre-aggregating by value distributes the work and keeps the final per-group aggregation small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    greatest,
    inline,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from articlemill.functions.vocabulary import BUDGET_VOCABULARIES, Vocabulary
from articlemill.operators.counting import count_column_name

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def explode_records(*records: Mapping[str, object]) -> Column:
    """Explode each input row into ``records``, whose values are columns or literals."""
    fields = (
        [lit(value).alias(name) for name, value in record.items()] for record in records
    )
    return inline(array(*map(struct, fields)))


def unpivot_token_counts(
    counted: DataFrame,
    id_columns: Sequence[str] = (),
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Return ``id_columns``, ``tokenizer`` and ``tokens`` for each input row and vocabulary."""
    records = [
        {"tokenizer": v.name, "tokens": col(count_column_name(v))} for v in vocabularies
    ]
    return counted.select(*id_columns, explode_records(*records))


def describe(
    df: DataFrame, group_by: Sequence[str], column: str, weight: Column | int = 1
) -> DataFrame:
    """Compute a column's count, sum, mean, median, std, min and max per group.

    Outputs are named ``<statistic>_<column>``, and each row counts ``weight`` times. Nulls are
    ignored, the median is interpolated, std is the sample standard deviation, and undefined
    statistics are null. All sums are exact, so the results do not depend on the partitioning.
    """
    value, frequency = col(column), col("_times")
    occurrences = F.sum(when(value.isNotNull(), weight).otherwise(0))
    histogram = df.groupBy(*group_by, column).agg(occurrences.alias("_times"))
    count = F.sum(frequency)
    total = F.sum(value.cast(_EXACT_DECIMAL_TYPE) * frequency)
    sum_of_squares = F.sum(value.cast(_EXACT_DECIMAL_TYPE) * value * frequency)
    variance_numerator = (count * sum_of_squares - total * total).cast("double")
    statistics = {
        "count": count,
        "sum": total.cast("long"),
        "mean": try_divide(total.cast("double"), count),
        "median": percentile(value, 0.5, frequency),
        "std": sqrt(try_divide(variance_numerator, count.cast("double") * (count - 1))),
        "min": F.min(value),
        "max": F.max(value),
    }
    aggs = (expr.alias(f"{name}_{column}") for name, expr in statistics.items())
    return histogram.groupBy(*group_by).agg(*aggs)


def length_histogram(counted: DataFrame, bin_width: int) -> DataFrame:
    """Return the article count and cumulative share per tokenizer and length bin."""
    bin_end = greatest(ceil(col("tokens") / bin_width), lit(1)) * bin_width
    bins = (
        unpivot_token_counts(counted)
        .filter(col("tokens").isNotNull())
        .groupBy("tokenizer", bin_end.alias("bin_end"))
        .agg(F.count("*").alias("row_count"))
    )
    window = Window.partitionBy("tokenizer")
    total_rows = F.sum("row_count")
    cumulative_share = total_rows.over(window.orderBy("bin_end")) / total_rows.over(
        window
    )
    return bins.withColumn("cumulative_share", cumulative_share)


def compare_token_counts(counted: DataFrame, budget: int) -> DataFrame:
    """Group articles by which token counts fit ``budget`` and summarise the count differences."""
    led = col("led_text_tokens")
    px = col("px_text_tokens")
    fit_category = (
        when((led <= budget) & (px <= budget), "both")
        .when(led <= budget, "led_only")
        .when(px <= budget, "px_only")
        .otherwise("neither")
    )
    differences = counted.filter(led.isNotNull() & px.isNotNull()).select(
        fit_category.alias("fits"), (px.cast("long") - led).alias("gap")
    )
    statistics = describe(differences, ["fits"], "gap")
    return statistics.withColumnRenamed("count_gap", "row_count").drop(
        "sum_gap", "std_gap"
    )
