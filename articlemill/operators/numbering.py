"""Assign consecutive row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
)

from articlemill.functions.hashing import KEY_BITS
from articlemill.runtime.session import get_shuffle_partitions

#: Random keys are numbered in equal-width buckets, with enough buckets to balance task load.
_BUCKETS_PER_TASK = 16

#: Lower and upper bounds on the chunk size used to generate copies of a row.
_MIN_RUN, _MAX_RUN = 1000, 1_000_000


def _running_window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_row_number(
    df: DataFrame, key_counts: DataFrame, output_column: str
) -> DataFrame:
    """Add a 1-based row number, ordered by the random ``_key``.

    ``key_counts`` holds the row ``count`` of each ``_key``. Bucket offsets are computed from it,
    so ``df`` is shuffled only once, by bucket.
    """
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    bucket = shiftright("_key", KEY_BITS - bucket_bits).alias("_bucket")
    size = col("size")
    offsets = (
        key_counts.groupBy(bucket)
        .agg(F.sum("count").alias("size"))
        .select(
            "_bucket",
            (F.sum(size).over(_running_window([], ["_bucket"])) - size).alias(
                "_offset"
            ),
        )
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("_bucket").orderBy("_key", *df.columns)
    )
    numbered = (
        df.select("*", bucket)
        .withColumn(output_column, bucket_row_number)
        .join(offsets, "_bucket")
    )
    return numbered.select(
        *df.columns, (col("_offset") + col(output_column)).alias(output_column)
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its value in ``count_column``, with a 1-based index in ``_copy``.

    Rows with very large counts are expanded in chunks across multiple tasks.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    count = col(count_column)
    start = col("_start")
    chunk_size = least(
        greatest(ceil(count / num_partitions), lit(_MIN_RUN)), lit(_MAX_RUN)
    )
    return (
        df.withColumn(
            "_start", explode(sequence(lit(1).cast("long"), count, chunk_size))
        )
        .repartition(num_partitions)
        .withColumn(
            "_copy", explode(sequence(start, least(start + chunk_size - 1, count)))
        )
        .drop(count_column, "_start")
    )


def number_duplicate_rows(
    df: DataFrame, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within groups of few distinct rows but any number of duplicates.

    Duplicates are counted map-side, each distinct row is assigned a range of numbers, and the
    duplicates are expanded again across many tasks. No task ever holds a whole group.
    """
    copy_count = col("_copies")
    offset = F.sum(copy_count).over(_running_window(by, df.columns)) - copy_count
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    expanded = repeat_rows(distinct_rows.withColumn("_before", offset), "_copies")
    return expanded.select(
        *df.columns, (col("_before") + col("_copy")).alias(output_column)
    )
