"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from articlemill.runtime.storage import join


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root. If unset, only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="articlemill-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return join(get_scratch_root(spark), f"articlemill-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output_root: str | None) -> str:
    """Return ``output_root`` if provided, otherwise a new scratch folder."""
    return str(output_root) if output_root else new_scratch_folder(spark)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage so the result survives executor loss."""
    spark = rows.sparkSession
    root = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a narrow DataFrame for repeated reads within a ``with`` block.

    Lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
