"""Streaming queries over any source with the required columns.

Each query stores its checkpoint and result under ``folder`` and resumes after a restart without
losing or duplicating rows. If ``every`` is set to a trigger interval, such as ``"5 minutes"``, the
query keeps running; otherwise it processes the available data and stops.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, LongType

from articlemill.functions.text import RAW_HEADING_TOKENIZER, text_length
from articlemill.operators.cleaning import clean_abstracts, flatten_articles
from articlemill.operators.counting import count_articles
from articlemill.operators.keywords import DEFAULT_KEYWORDS, Keywords
from articlemill.operators.parsing import is_valid_line, parse_lines
from articlemill.operators.selection import (
    CORE_SECTION_KINDS,
    CORPUS_SIZE,
    LITERATURE_KIND,
    RANKING_COLUMNS,
    TOKEN_BUDGET,
    eligible,
    fits_budget,
    is_usable_section,
    select_longest,
)
from articlemill.runtime.scratch import cached
from articlemill.runtime.session import settings
from articlemill.runtime.storage import join
from articlemill.schemas import COUNTED_ARTICLE, PLAIN_ARTICLE, TEXT, build_schema
from articlemill.sources.layout import OUTPUT_COLUMN
from articlemill.sources.outputs import CONCURRENT_WRITERS_CONF, with_output_route
from articlemill.sources.tables import SMALL_TASKS_CONF
from articlemill.sources.versioned import VersionedTable

DAILY_INTAKE = build_schema(
    file_name=TEXT,
    export_day=DateType(),
    line_count=LongType(),
    good_lines=LongType(),
    matched_lines=LongType(),
)
SECTION_TOTALS = build_schema(
    split=TEXT,
    article_id=TEXT,
    section_count=LongType(),
    kinds=TEXT,
    char_count=LongType(),
)

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

#: Per-article state outgrows the heap, so use RocksDB and checkpoint changelogs, not full snapshots.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SECONDS_PER_DAY = 24 * 60 * 60


def result_path(folder: str) -> str:
    """Return the result path of the query whose working directory is ``folder``."""
    return join(folder, "result")


def daily_intake_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of ``start_daily_intake``."""
    return VersionedTable(spark, result_path(folder), DAILY_INTAKE)


def selection_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of ``start_selection``."""
    return VersionedTable(spark, result_path(folder), COUNTED_ARTICLE)


def section_totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of ``start_section_totals``."""
    return VersionedTable(
        spark, result_path(folder), SECTION_TOTALS, key=["split", "article_id"]
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    every: str | None,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", join(folder, "checkpoint")
    )
    with settings(spark, {**SMALL_TASKS_CONF, **(conf or {})}):
        return writer.start()


def start_filtering(
    counted_df: DataFrame,
    folder: str,
    *,
    keywords: Keywords = DEFAULT_KEYWORDS,
    budget: int = TOKEN_BUDGET,
    every: str | None = None,
) -> StreamingQuery:
    """Append eligible articles to JSON Lines as plain text with cleaned abstracts.

    Each micro-batch writes to its own ``batch=<number>`` folder, which is overwritten on retry.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        plain_df = flatten_articles(
            clean_abstracts(eligible(batch_df, keywords, budget))
        )
        path = join(result_path(folder), f"batch={batch_id}")
        plain_df.select(PLAIN_ARTICLE.names).write.json(path, "overwrite")

    within_budget_df = counted_df.filter(fits_budget(budget)).drop("sections")
    return _start_query(
        counted_df.sparkSession,
        within_budget_df.writeStream.foreachBatch(write_batch),
        folder,
        every,
    )


def start_daily_intake(
    lines_df: DataFrame,
    folder: str,
    *,
    keywords: Keywords = DEFAULT_KEYWORDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of total, valid and keyword-matching lines per file and UTC export date.

    No watermark is used, because late data must always count toward its export date. The stored
    counts are the only state, and each micro-batch adds to them.
    """
    spark = lines_df.sparkSession
    table = daily_intake_table(spark, folder)
    epoch_days = floor(unix_seconds("exported_at") / _SECONDS_PER_DAY).cast("int")
    group_columns = DAILY_INTAKE.names[:2]
    count_columns = DAILY_INTAKE.names[2:]

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_reached(batch_id):
            increments_df = keywords.with_match(
                parse_lines(batch_df), RAW_HEADING_TOKENIZER, "matched"
            ).select(
                "file_name",
                date_from_unix_date(epoch_days).alias("export_day"),
                lit(1).alias("line_count"),
                is_valid_line().cast("int").alias("good_lines"),
                col("matched").cast("int").alias("matched_lines"),
            )
            grouped = table.read().unionByName(increments_df).groupBy(group_columns)
            table.replace(
                batch_id,
                grouped.agg(*(F.sum(name).alias(name) for name in count_columns)),
            )

    return _start_query(
        spark, lines_df.writeStream.foreachBatch(update_counts), folder, every
    )


def start_selection(
    counted_df: DataFrame,
    folder: str,
    *,
    keywords: Keywords = DEFAULT_KEYWORDS,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``limit`` longest eligible articles, including their text.

    The stored selection is the only state. Each micro-batch is unioned with it, and the top-ranked
    articles overwrite it.
    """
    spark = counted_df.sparkSession
    table = selection_table(spark, folder)

    def update_selection(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_reached(batch_id):
            candidates_df = eligible(batch_df, keywords, budget).unionByName(
                table.read()
            )
            with cached(candidates_df.select(*RANKING_COLUMNS)) as index_df:
                table.replace(
                    batch_id,
                    select_longest(candidates_df, limit, index=index_df).hint(
                        "rebalance"
                    ),
                )

    within_budget_df = counted_df.filter(fits_budget(budget)).select(
        COUNTED_ARTICLE.names
    )
    return _start_query(
        spark,
        within_budget_df.writeStream.foreachBatch(update_selection),
        folder,
        every,
    )


def start_section_totals(
    sections_df: DataFrame,
    folder: str,
    *,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the count, kinds and total character length of each article's usable sections.

    Each micro-batch upserts only the articles it changed. ``state_partitions`` defaults to the
    number of cores and cannot be changed after the first run.
    """
    spark = sections_df.sparkSession
    kinds = sorted([*CORE_SECTION_KINDS, LITERATURE_KIND])
    kinds_seen = (when(bool_or(col("section_id") == kind), kind) for kind in kinds)
    totals_df = (
        sections_df.filter(col("article_id").isNotNull() & is_usable_section())
        .groupBy("split", "article_id")
        .agg(
            count("*").alias("section_count"),
            concat_ws(",", *kinds_seen).alias("kinds"),
            F.sum(text_length("section_text")).alias("char_count"),
        )
    )
    table = section_totals_table(spark, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            # A retried batch must still be evaluated so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_id, batch_df)

    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    conf = {**_ROCKSDB_STATE_CONF, _STATE_PARTITIONS_KEY: str(num_partitions)}
    return _start_query(spark, writer, folder, every, conf)
