"""A versioned Parquet table with crash-safe batch updates."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import StructType

from articlemill.runtime.storage import SUCCESS_MARKER_CONF, Storage


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str


class VersionedTable:
    """A merge-on-read table with one folder per batch, committed by Spark's success marker.

    Each folder holds a full snapshot (``whole``) or a delta (``changed``), so upsert cost scales
    with the batch size rather than the table size. Reads return the latest row per key. After
    ``max_changes`` deltas, the table is compacted into a new snapshot to keep reads cheap.

    Version numbers must increase. Writing a version the table has already reached is a no-op,
    which makes batch retries idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        max_changes: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._max_changes = max_changes
        self._storage = Storage(spark)

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none yet."""
        live_versions = self._live_versions()
        return live_versions[0].number if live_versions else None

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        latest = self.version()
        return 0 if latest is None else latest + 1

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        latest = self.version()
        return latest is not None and latest >= version

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        return self._merge([self._read(version) for version in self._live_versions()])

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        if not self.has_reached(version):
            self._write_whole(version, df)

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df`` by key. It must contain at most one row per key."""
        if self.has_reached(version):
            return
        live_versions = self._live_versions()
        if (
            sum(stored.kind == "changed" for stored in live_versions)
            < self._max_changes
        ):
            self._write(version, "changed", df)
        else:
            version_dfs = [
                df.select(self._schema.names),
                *map(self._read, live_versions),
            ]
            self._write_whole(version, self._merge(version_dfs))

    def _live_versions(self) -> list[_Version]:
        """Return the committed versions, newest first, down to and including the latest snapshot."""
        all_versions = []
        for entry in self._storage.entries(self._path):
            number, kind, _ = entry.name.rsplit("-", 2)
            all_versions.append(_Version(int(number), kind, entry.path))
        live_versions = []
        for version in sorted(all_versions, reverse=True):
            if self._storage.is_finished(version.folder):
                live_versions.append(version)
                if version.kind == "whole":
                    break
        return live_versions

    def _read(self, version: _Version) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(version.folder)

    def _merge(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        if not dfs_newest_first:
            return self._spark.createDataFrame([], self._schema).limit(0)
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        version_dfs = (
            df.withColumn("_age", lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        recency_rank = row_number().over(Window.partitionBy(*self._key).orderBy("_age"))
        ranked_df = reduce(DataFrame.unionByName, version_dfs).withColumn(
            "_recency", recency_rank
        )
        return ranked_df.filter(col("_recency") == 1).select(self._schema.names)

    def _write(self, version: int, kind: str, df: DataFrame) -> str:
        folder = self._storage.new_folder(self._path, f"{version}-{kind}")
        df.select(self._schema.names).write.options(**SUCCESS_MARKER_CONF).parquet(
            folder
        )
        return folder

    def _write_whole(self, version: int, df: DataFrame) -> None:
        """Write a full snapshot and delete obsolete versions created by this run.

        The previous table state is retained for in-flight readers. Folders from earlier runs are
        also retained; they are no longer read and are left to the owner's retention policy.
        """
        retained_folders = {stored.folder for stored in self._live_versions()}
        retained_folders.add(self._write(version, "whole", df))
        for entry in self._storage.entries(self._path):
            if entry.path not in retained_folders and self._storage.owns(entry.path):
                self._storage.discard(entry.path)
