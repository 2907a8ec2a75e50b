"""Write multiple outputs of a step in a single pass over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from articlemill.functions.strict_json import UNLIMITED_JSON_OPTIONS
from articlemill.operators.parsing import is_valid_line
from articlemill.runtime.session import settings
from articlemill.runtime.storage import SUCCESS_MARKER_CONF, join
from articlemill.schemas import TEXT, build_schema
from articlemill.sources.json_lines import read_json_lines
from articlemill.sources.layout import ARTICLES_OUTPUT, OUTPUT_COLUMN, QUARANTINE_OUTPUT
from articlemill.sources.single_file import maybe_write_single_file

#: Concurrent writers keep one file open per output, so tasks skip the sort by partition column.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_LINE_COLUMNS = ("line_id", "file_name", "status", "line")


def write_partitioned(
    df: DataFrame, folder: str, column: str, file_format: str
) -> None:
    """Overwrite all of ``folder``, partitioned by ``column``, ignoring the session's overwrite mode."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_CONF
    )
    writer.partitionBy(column).save(folder, file_format)


def write_partitioned_unsorted(
    df: DataFrame, folder: str, column: str, file_format: str
) -> None:
    """Like ``write_partitioned``, but skip the sort. Intended for low-cardinality columns."""
    with settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
        write_partitioned(df, folder, column, file_format)


def with_output_route(parsed_df: DataFrame) -> DataFrame:
    """Add the column that routes each parsed line to the articles or quarantine output.

    Quarantined lines retain only their ``line_id``, file name, ``status`` and raw text.
    """
    is_valid = is_valid_line()
    content_columns = {
        name: when(is_valid, col(name))
        for name in parsed_df.drop(*_LINE_COLUMNS).columns
    }
    output = when(is_valid, ARTICLES_OUTPUT).otherwise(QUARANTINE_OUTPUT)
    status = when(~is_valid, col("status"))
    return parsed_df.withColumns(
        {**content_columns, "status": status, OUTPUT_COLUMN: output}
    )


def write_with_quarantine(parsed_df: DataFrame, folder: str, file_format: str) -> None:
    """Overwrite ``folder`` with the articles and quarantine outputs in a single commit."""
    write_partitioned_unsorted(
        with_output_route(parsed_df), folder, OUTPUT_COLUMN, file_format
    )


def read_routed(
    spark: SparkSession, folder: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read both outputs in ``folder`` using ``schema`` plus the output partition column."""
    routed_schema = build_schema(schema, **{OUTPUT_COLUMN: TEXT})
    return spark.read.load(
        folder, file_format, routed_schema, mode="FAILFAST", **UNLIMITED_JSON_OPTIONS
    )


def read_accepted(
    spark: SparkSession, folder: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read the articles in ``folder``, excluding quarantined rows."""
    routed_df = read_routed(spark, folder, schema, file_format)
    return routed_df.filter(col(OUTPUT_COLUMN) == ARTICLES_OUTPUT).drop(OUTPUT_COLUMN)


def write_splits(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with JSON Lines partitioned by ``split`` and read the result back."""
    write_partitioned_unsorted(df, folder, "split", "json")
    stored_df = read_json_lines(df.sparkSession, folder, df.schema)
    # Spark stores an empty split name as null.
    return stored_df.fillna("", "split").select(df.columns)


def maybe_write_split_files(
    df: DataFrame, folder: str, pattern: str, splits: Sequence[str], enabled: bool
) -> None:
    """Call ``maybe_write_single_file`` for each split. An empty split produces an empty file."""
    for split in splits:
        split_df = df.filter(col("split") == split).drop("split")
        maybe_write_single_file(
            split_df, join(folder, pattern.format(split=split)), enabled
        )
