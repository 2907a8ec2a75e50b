"""Approximate aggregations using mergeable sketches: one scan, and only sketches are shuffled.

A large scan has hundreds of thousands of tasks, so their sketches are merged in two stages: first
within buckets of partitions (the ``lane`` column), then across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from articlemill.functions.evaluation import evaluate_once
from articlemill.functions.text import normalise_heading
from articlemill.operators.statistics import unpivot_token_counts, explode_records

_SKETCH_BUCKETS = 256

#: 2**15 registers give a standard error of 0.6%.
_HLL_BITS = 15

#: Enough counters to keep each count's error within 0.03% of the total number of headings.
_TRACKED_HEADINGS = 10_000

#: Keeps a quantile's rank error within 0.05% of the number of values.
_KLL_SIZE = 8192

PERCENTILES = (5, 25, 50, 75, 90, 95, 99)


def _with_sketch_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _SKETCH_BUCKETS)


def estimate_distinct_ids(df: DataFrame) -> DataFrame:
    """Count entries and estimate distinct ids, per split and overall (null split)."""
    # The HLL sketch ignores empty strings, so hash the ids first.
    hashed_id = when(col("article_id").isNotNull(), xxhash64("article_id"))
    bucket_sketches = (
        _with_sketch_bucket(df)
        .groupBy("split", "lane")
        .agg(
            count("article_id").alias("entries"),
            hll_sketch_agg(hashed_id, _HLL_BITS).alias("ids"),
        )
    )
    merge_aggs = [
        coalesce(F.sum("entries"), lit(0)).alias("entries"),
        hll_sketch_estimate(hll_union_agg("ids", True)).alias("distinct_ids_estimate"),
    ]
    per_split = bucket_sketches.groupBy("split").agg(*merge_aggs)
    return per_split.unionByName(
        bucket_sketches.agg(*merge_aggs), allowMissingColumns=True
    )


def estimate_length_quantiles(
    counted: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate article length percentiles for each tokenizer with non-null counts."""

    def quantile(percentile: int) -> Column:
        return kll_sketch_get_quantile_bigint("lengths", lit(percentile / 100)).cast(
            "int"
        )

    estimates = ({"pct": pct, "tokens_estimate": quantile(pct)} for pct in percentiles)
    return (
        _with_sketch_bucket(
            unpivot_token_counts(counted).filter(col("tokens").isNotNull())
        )
        .groupBy("tokenizer", "lane")
        .agg(kll_sketch_agg_bigint("tokens", _KLL_SIZE).alias("lengths"))
        .groupBy("tokenizer")
        .agg(kll_merge_agg_bigint("lengths", _KLL_SIZE).alias("lengths"))
        .select("tokenizer", explode_records(*estimates))
    )


def find_frequent_headings(
    articles: DataFrame, min_fraction: float = 0.01
) -> DataFrame:
    """Return headings that make up at least ``min_fraction`` of the total, with estimated counts.

    The threshold is 75% of ``min_fraction``, so sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_fraction
    k = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_HEADINGS, 20 * k)
    headings = (
        articles.select(explode("section_names").alias("name"))
        .select(evaluate_once(normalise_heading("name")).alias("heading"))
        .filter(col("heading") != "")
    )
    accumulated = call_function(
        "approx_top_k_accumulate", col("heading"), lit(max_tracked)
    )
    combined = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return (
        _with_sketch_bucket(headings)
        .groupBy("lane")
        .agg(count("*").alias("total"), accumulated.alias("sketch"))
        .groupBy(lit("all"))
        .agg(F.sum("total").alias("total"), combined.alias("sketch"))
        .select("total", inline(top_k).alias("heading", "count_estimate"))
        .filter(col("count_estimate") >= threshold * col("total"))
        .drop("total")
    )
