"""Spark helpers shared by the operators: row keys, computed columns and intermediate tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from articlemill.llm.parcels import Exchange
from articlemill.llm.texts import CHUNK_BYTES, chunk_slices
from articlemill.runtime.scratch import new_scratch_folder, get_scratch_root
from articlemill.runtime.session import settings, ship_package
from articlemill.runtime.storage import Storage

#: Sentinel for null ids, so that they sort last.
MAX_ID = (1 << 63) - 1

_ROW_BYTES = 64

#: Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

#: Maps a chunk of texts, and the matching rows of any other columns, to one struct per row.
ChunkFunction = Callable[..., pa.StructArray]


@dataclass(frozen=True)
class Corpus:
    """Documents with size and id uniqueness statistics from a single scan.

    Operators identify a row by the composite key (``id``, ``variant``). The variant is 0 if ids
    are unique. Otherwise it is a hash of the text, so that results are never joined to a different
    text with a duplicate or null id.
    """

    docs: DataFrame
    rows: int
    text_bytes: int
    has_unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus by computing statistics for ``docs``."""
        ship_package(docs.sparkSession)
        stats_by_id = docs.groupBy(coalesce_id("doc_id")).agg(
            count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
        )
        n_rows, max_rows_per_id, text_bytes = stats_by_id.agg(
            F.sum("rows"), F.max("rows"), F.sum("bytes")
        ).first()
        return cls(docs, n_rows or 0, text_bytes or 0, (max_rows_per_id or 0) <= 1)

    def key(self) -> list[Column]:
        """Return the document key columns ``id`` and ``variant``."""
        variant = (
            lit(0).cast("long") if self.has_unique_ids else xxhash64(text_column())
        )
        return [coalesce_id("doc_id").alias("id"), variant.alias("variant")]

    def texts(self) -> DataFrame:
        """Select each row's key and ``text``."""
        return self.docs.select(*self.key(), text_column().alias("text"))

    def ordered_texts(self) -> DataFrame:
        """Sort ``texts`` within partitions, so that a retried task produces the same chunks."""
        return self.texts().sortWithinPartitions("id", "variant")

    def shards(self, n_shards: int) -> DataFrame:
        """Deduplicate ``texts``, count occurrences in ``rows`` and assign a ``shard`` by hash."""
        texts = self.texts().withColumn("rows", lit(1).cast("long"))
        if not self.has_unique_ids:
            texts = texts.groupBy("id", "variant", "text").agg(count("*").alias("rows"))
        return texts.withColumn("shard", shard_id(n_shards))

    def beside(self, findings: DataFrame, drop_columns: list[str]) -> DataFrame:
        """Pack each document, without ``drop_columns``, into ``row`` and left join ``findings``."""
        keyed_docs = self.docs.drop(*drop_columns).select(
            *self.key(), struct("*").alias("row")
        )
        return join_findings(keyed_docs, findings, "left")

    def portions(self, partition_bytes: int) -> int:
        """Return the number of partitions needed at this size, including per-row overhead."""
        return 1 + (self.text_bytes + _ROW_BYTES * self.rows) // partition_bytes

    def exchange(self, partition_bytes: int = CHUNK_BYTES) -> Exchange:
        """Create an exchange with one bucket per ``partition_bytes``, or more to use all cores."""
        cores = self.docs.sparkSession.sparkContext.defaultParallelism
        min_buckets = min(2 * cores, self.portions(partition_bytes // 16))
        return Exchange.over(max(self.portions(partition_bytes), min_buckets))


def coalesce_id(name: str) -> Column:
    """Cast an id column to long, replacing nulls with ``MAX_ID``."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))


def shard_id(n_shards: int) -> Column:
    """Hash the document key to one of ``n_shards`` shards."""
    return pmod(xxhash64("id", "variant"), lit(n_shards)).cast("int")


def text_column() -> Column:
    """Return the ``text`` column as a string, even if it holds only untyped nulls."""
    return col("text").cast("string")


def join_findings(df: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on the document key, using a sort-merge join regardless of input size.

    Findings grow with the corpus, and their compressed size is a poor estimate of their in-memory
    size, so they are never broadcast.
    """
    return df.join(findings.hint("merge"), ["id", "variant"], how)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate ``df`` by ``key`` for a join whose other side may be skewed.

    Spark splits a skewed join across tasks only if both sides are shuffled for it. Grouping by the
    array-wrapped key prevents Spark from treating this side as already partitioned.
    """
    return (
        df.groupBy(array(key).alias(key)).agg(*aggregates).withColumn(key, col(key)[0])
    )


def field_names(schema: str) -> list[str]:
    """Return the field names in a DDL schema string."""
    return StructType.fromDDL(schema).names


def compute_columns(
    init_task: Callable[[], ChunkFunction],
    schema: str,
    *inputs: Column,
    max_bytes: int = CHUNK_BYTES
) -> Column:
    """Compute the columns of the DDL ``schema`` from ``inputs`` with a single Arrow UDF.

    Each task calls ``init_task`` once and applies the returned function to chunks of about
    ``max_bytes``, measured on the first input. Other columns stay in the JVM.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_task()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in chunk_slices(columns[0], max_bytes):
                yield process_chunk(*(column[row_slice] for column in columns))

    return inline(array(arrow_udf(compute, schema)(struct(*inputs))))


def add_columns(
    docs: DataFrame,
    init_task: Callable[[], ChunkFunction],
    schema: str,
    source: Column,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the output of ``compute_columns`` to ``docs``, replacing columns with the same names."""
    ship_package(docs.sparkSession)
    new_columns = compute_columns(init_task, schema, source, max_bytes=max_bytes)
    return docs.drop(*field_names(schema)).select("*", new_columns)


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    folder = folder or new_scratch_folder(spark)
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class Workspace:
    """Context manager for intermediate tables in shared storage, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._storage = Storage(spark)
        self._root = get_scratch_root(spark)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.drop(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in shared storage, so that it survives executor loss."""
        folder = self._storage.new_folder(self._root, "articlemill")
        table = store(df, folder)
        self._folders[table] = folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            self._storage.discard(self._folders.pop(table))
