"""Write a DataFrame to a single JSON Lines file without coalescing to one partition.

Part files are written in parallel and then merged. File systems with native concatenation, such as
HDFS, merge the parts themselves. On a mounted file system, executors copy each part to its offset
in the target file. Small outputs and all other file systems use a sequential stream copy.
"""

import itertools
import logging
import posixpath
import re
import shutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from articlemill.runtime.storage import FileEntry, Storage, join

_log = logging.getLogger(__name__)

#: Up to this size, a sequential copy is faster than launching tasks.
STREAMED_BYTES = 64 << 20


def write_single_file(
    rows: DataFrame, path: str, max_streamed_bytes: int = STREAMED_BYTES
) -> None:
    """Write ``rows`` to a single file at ``path``, preserving row order.

    An existing file is replaced only once the new one is complete.
    """
    _write_and_merge_parts(rows, "json", path, max_streamed_bytes)


def write_text_file(lines: DataFrame, path: str) -> None:
    """Like ``write_single_file``, but for a single column of already serialized lines."""
    _write_and_merge_parts(lines, "text", path, STREAMED_BYTES)


def _write_and_merge_parts(
    rows: DataFrame, file_format: str, path: str, max_streamed_bytes: int
) -> None:
    storage = Storage(rows.sparkSession)
    with storage.staging_folder(posixpath.dirname(path)) as staging:
        rows.write.save(staging, file_format, compression="none")
        parts = sorted(
            (part for part in storage.entries(staging) if part.size), key=_part_sort_key
        )
        merged_path = join(staging, "whole")
        is_large = sum(part.size for part in parts) > max_streamed_bytes
        if is_large and storage.scheme(path) == "file":
            storage.copy_together([], merged_path)
            _copy_in_parallel(rows.sparkSession, parts, storage.mount_path(merged_path))
        elif is_large and storage.can_link(path):
            storage.link_together(parts, merged_path)
        else:
            if is_large:
                _log.warning(
                    "The store cannot join files, so %s is copied as one stream.", path
                )
            storage.copy_together(parts, merged_path)
        storage.publish(merged_path, path)


def maybe_write_single_file(rows: DataFrame, path: str, enabled: bool) -> None:
    """Write the single-file output if ``enabled``, or if a stale file exists at ``path``."""
    if enabled or Storage(rows.sparkSession).exists(path):
        write_single_file(rows, path)


def _part_sort_key(part: FileEntry) -> tuple[int, int]:
    partition_id, file_index = re.fullmatch(
        r"part-(\d+)-.*-c(\d+)\.(?:json|txt)", part.name
    ).groups()
    return int(partition_id), int(file_index)


def _copy_in_parallel(
    spark: SparkSession, parts: Sequence[FileEntry], whole: str
) -> None:
    """Copy each part to its offset in the target file ``whole``. Task retries are idempotent."""
    folder = posixpath.dirname(whole)

    def copy_part(part: Row) -> None:
        with open(posixpath.join(folder, part.name), "rb") as source, open(
            whole, "r+b"
        ) as target:
            target.seek(part.offset)
            shutil.copyfileobj(source, target, 1 << 20)

    offsets = itertools.accumulate((part.size for part in parts), initial=0)
    part_offsets = [(part.name, offset) for part, offset in zip(parts, offsets)]
    spark.createDataFrame(part_offsets, "name string, offset long").foreach(copy_part)
