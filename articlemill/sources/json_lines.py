"""Read and write JSON Lines, the interchange format between pipeline steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from articlemill.functions.strict_json import UNLIMITED_JSON_OPTIONS


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    """Read a JSON Lines file or folder, ignoring fields that are not in ``schema``.

    If ``schema`` is None, it is inferred in an extra pass and primitives are read as strings to
    preserve zeros in IDs. A malformed line fails the job instead of producing a row of nulls;
    use ``operators.parsing`` for raw input, where malformed lines are expected.
    """
    reader = spark.read.options(
        **UNLIMITED_JSON_OPTIONS, mode="FAILFAST", primitivesAsString="true"
    )
    return reader.json(path, schema)


def write_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as JSON Lines and read back the written rows."""
    df.write.mode("overwrite").json(folder)
    return read_json_lines(df.sparkSession, folder, df.schema)
