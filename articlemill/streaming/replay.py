"""Replay a stored table as a stream to backfill a streaming job."""

import math
import posixpath
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from articlemill.runtime.storage import Storage, join
from articlemill.sources.tables import read_table, table_path

DEFAULT_BATCHES = 3

#: Limits the files reprocessed after an interruption. Very large tables use more batches instead.
_MAX_FILES_PER_BATCH = 10_000

#: Small row groups in the replay copy let multiple tasks read a single-file batch in parallel.
_ROW_GROUP_BYTES = 1 << 20


def replay_table(
    spark: SparkSession,
    data_root: str,
    name: str,
    work_folder: str,
    num_batches: int = DEFAULT_BATCHES,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a table, without ``drop_columns``, as a file stream of about ``num_batches`` batches.

    A multi-file table is streamed in place. A file cannot be split across batches, so a table that
    has a single file on the first run is copied into ``work_folder`` as smaller files. In both
    cases, files added later are read in place. If the original of the copied file is replaced, new
    rows cannot be identified and a ``RuntimeError`` is raised.
    """
    storage = Storage(spark)
    table_df = read_table(spark, data_root, name).drop(*drop_columns)
    source_path = table_path(data_root, name)
    replay_path = join(work_folder, "replay")
    files = table_df.inputFiles()

    def read_stream(folder: str, file_count: int) -> DataFrame:
        files_per_batch = min(
            max(round(file_count / num_batches), 1), _MAX_FILES_PER_BATCH
        )
        reader = spark.readStream.schema(table_df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(folder)

    def get_file_signature(uri: str) -> str:
        return f"{posixpath.basename(uri)}\n{storage.fingerprint(unquote(uri))}"

    # A checkpoint is tied to its sources, so record whether the first run copied the table.
    marker_path = join(replay_path, "_COPIED")
    if not storage.exists(marker_path):
        should_split = len(files) == 1
        if should_split:
            writer = table_df.write.option(
                "maxRecordsPerFile", math.ceil(table_df.count() / num_batches)
            )
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                replay_path, "overwrite"
            )
        storage.write(marker_path, get_file_signature(files[0]) if should_split else "")
    signature = storage.read_text(marker_path)
    if not signature:
        return read_stream(source_path, len(files))
    copied_file = signature.splitlines()[0]
    if signature not in [
        get_file_signature(file)
        for file in files
        if posixpath.basename(file) == copied_file
    ]:
        raise RuntimeError(
            f"{source_path} was rewritten since the job began. Use a new output root."
        )
    replay_df = read_stream(replay_path, len(storage.entries(replay_path)))
    if not storage.is_folder(source_path):
        return replay_df
    appended_df = read_stream(source_path, len(files)).filter(
        col("_metadata.file_name") != copied_file
    )
    return replay_df.unionByName(appended_df)
