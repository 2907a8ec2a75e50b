"""Assign 1-based line numbers to text and JSON files, ordered by file name and position.

Each task numbers the rows of the blocks it reads, and a cumulative sum over one row per block
provides the offsets. This avoids shuffling the lines themselves.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, raise_error, when

from articlemill.operators.joins import broadcast_if_small
from articlemill.runtime.scratch import checkpoint
from articlemill.runtime.session import settings

_BLOCK_COLUMNS = ["_file", "_block"]
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

#: Broadcast threshold. Fits the offsets of over a million blocks, or more than 100 TB of input.
_BROADCAST_BYTES = 192 << 20


def with_line_numbers(scan: DataFrame, name: str) -> DataFrame:
    """Add line numbers to a narrow scan, reading the files once and checkpointing the rows."""
    return _assign_line_numbers(checkpoint(_with_file_positions(scan)), name)


@contextmanager
def numbered_lines(scan: DataFrame, name: str) -> Iterator[DataFrame]:
    """Add line numbers to a scan that is too large to checkpoint, reading the files twice instead.

    Both passes must use the same file splits, but Spark sizes splits by the number of executors.
    The context manager pins the splits, so the DataFrame must be consumed in the ``with`` block.
    """
    spark = scan.sparkSession
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    with settings(spark, {_MIN_PARTITIONS_KEY: str(min_partitions)}):
        yield _assign_line_numbers(_with_file_positions(scan), name)


def _with_file_positions(scan: DataFrame) -> DataFrame:
    return scan.select(
        *scan.columns,
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_serial"),
    )


def _assign_line_numbers(df: DataFrame, name: str) -> DataFrame:
    row_id = col("_serial")
    first_id = col("_first")
    last_id = col("_last")
    blocks_df = df.groupBy(_BLOCK_COLUMNS).agg(
        F.min(row_id).alias("_first"), F.max(row_id).alias("_last")
    )
    last_line = F.sum(last_id - first_id + 1).over(Window.orderBy(*_BLOCK_COLUMNS))
    offsets_df = checkpoint(blocks_df.withColumn("_last_line", last_line))
    line_number = when(
        row_id.between(first_id, last_id), col("_last_line") - (last_id - row_id)
    )
    checked_number = line_number.otherwise(
        raise_error("The files were read in other blocks than before.")
    )
    joined_df = df.join(
        broadcast_if_small(offsets_df, _BROADCAST_BYTES), _BLOCK_COLUMNS, "left"
    )
    return joined_df.select(
        checked_number.alias(name), *df.drop(*_BLOCK_COLUMNS, "_serial").columns
    )
