"""SparkSession helpers. The caller is responsible for the session's lifecycle."""

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from articlemill.runtime.scratch import new_scratch_folder
from articlemill.runtime.storage import Storage, join

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}.zip"

_contexts_with_package = WeakSet()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests; ``spark-submit`` may set the master."""
    builder = SparkSession.builder.appName("articlemill").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(conf or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore it on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so UDFs created after this call can import it."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    loaded_from_archive = not _PACKAGE.is_dir()
    if not (
        loaded_from_archive or any(name.endswith(_ARCHIVE) for name in sc.listFiles)
    ):
        path = join(new_scratch_folder(spark), _ARCHIVE)
        Storage(spark).write(path, _build_package_zip())
        sc.addPyFile(path)
    _contexts_with_package.add(sc)


def _build_package_zip() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
