"""Jobs that export datasets as a JSON Lines folder, a single sorted file, or shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64

from articlemill.operators.selection import RANKING_COLUMNS, sort_by_length
from articlemill.runtime.scratch import resolve_output_folder
from articlemill.runtime.session import settings
from articlemill.runtime.storage import join
from articlemill.sources import layout
from articlemill.sources.json_lines import read_json_lines, write_json_lines
from articlemill.sources.line_numbers import with_line_numbers
from articlemill.sources.outputs import write_partitioned
from articlemill.sources.single_file import write_single_file
from articlemill.sources.tables import read_table, table_path

#: Avoid coalescing small partitions: creating hundreds of files is slow even with few rows.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


def json_round_trip(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the articles to the ``articles`` folder as JSON Lines and read them back."""
    folder = join(resolve_output_folder(spark, output_root), "articles")
    return write_json_lines(read_table(spark, data_root, "articles"), folder)


def export_sorted_single_file(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Export all counted articles, longest first, to a single ``sorted_articles.json`` file.

    Returns an index of the file: each line number with its article id and token counts.
    """
    path = join(resolve_output_folder(spark, output_root), "sorted_articles.json")
    counted = read_table(spark, data_root, "counted_articles")
    write_single_file(sort_by_length(counted), path)
    exported = read_json_lines(spark, path, counted.select(*RANKING_COLUMNS).schema)
    return with_line_numbers(exported, "line_no")


def shard_by_article(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    shards: int = 500,
) -> DataFrame:
    """Shard the sections by article id so that each article's rows are co-located.

    Overwrites the sections table in the ``shards`` data root, partitioned by ``shard``. The shard
    is a hash of the id, so it is stable across runs. A shard skewed by a single id is written by
    several tasks as several files. Returns each id's shard and row count.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    shard = pmod(xxhash64("article_id"), lit(shards)).cast("int")
    sharded = read_table(spark, data_root, "article_sections").withColumn(
        "shard", shard
    )
    rebalanced = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "article_id"
    )
    shards_root = join(resolve_output_folder(spark, output_root), layout.SHARDS_ROOT)
    with settings(spark, _SMALL_PARTITIONS_CONF):
        write_partitioned(
            rebalanced, table_path(shards_root, "article_sections"), "shard", "parquet"
        )
    return sharded.groupBy("article_id", "shard").agg(count("*").alias("row_count"))
