"""Read and write the Parquet tables under a data root."""

from pyspark.sql import DataFrame, SparkSession

from articlemill.runtime.storage import Storage, join
from articlemill.schemas import TABLES

#: The default minimum split size is 4 MB compressed, which is a lot of text for one task to parse.
#: Lowering it lets small inputs use all cores; large inputs are split as usual.
SMALL_TASKS_CONF = {"spark.sql.files.openCostInBytes": str(1 << 20)}

#: Each task holds a row group and a batch of decoded rows in memory. With a full article per row,
#: the default sizes need about 0.5 GB per task.
LARGE_ROWS_CONF = {
    "parquet.block.size": str(16 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}

#: Minimum bytes of text per task to justify a shuffle. Multilingual text has a lower threshold
#: because it has more distinct words and takes much longer to count.
TASK_BYTES = 16 << 20
VARIED_TEXT_TASK_BYTES = 2 << 20

#: Tables with more files than this are assumed to be well partitioned; their footers are not read.
_MAX_FOOTERS = 64


def table_path(data_root: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return join(data_root, f"{name}.parquet")


def read_table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """Read a table using its declared schema in ``schemas.TABLES``."""
    schema = TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_root, name))
        .select(schema.names)
    )


def read_table_as_stored(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """Read a table using its stored schema, for jobs with configurable column names."""
    return spark.read.parquet(table_path(data_root, name))


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` and read the result back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repartition_if_needed(
    scan: DataFrame, partitions: int | None = None, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Repartition a scan before expensive per-row work if it would otherwise leave cores idle.

    Each Parquet row group is read by one task, so a table with few row groups underuses the
    cluster. Larger tables are not shuffled unless ``partitions`` is set.
    """
    if partitions:
        return scan.repartition(partitions)
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    files = scan.inputFiles()
    is_parquet = all(file.endswith(".parquet") for file in files)
    if not is_parquet or len(files) > min(num_cores // 2, _MAX_FOOTERS):
        return scan
    storage = Storage(scan.sparkSession)
    row_group_sizes = [size for file in files for size in storage.row_group_sizes(file)]
    num_tasks = min(num_cores, sum(row_group_sizes) // task_bytes)
    return (
        scan.repartition(num_tasks)
        if row_group_sizes and num_tasks >= 2 * len(row_group_sizes)
        else scan
    )
