"""Article ingestion: parse and validate raw lines and incrementally update token counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, TimestampType

from articlemill.functions.vocabulary import BUDGET_VOCABULARIES, Vocabulary
from articlemill.operators.audits import run_article_checks
from articlemill.operators.cleaning import clean_abstracts, clean_headings
from articlemill.operators.counting import count_articles
from articlemill.operators.history import SelectionHistory
from articlemill.operators.joins import broadcast_if_small, exclude_ids, union_sources
from articlemill.operators.parsing import (
    GOOD,
    profile_json_fields,
    is_valid_line,
    parse_lines,
)
from articlemill.operators.revisions import get_newer_records
from articlemill.operators.selection import CORPUS_SIZE, TOKEN_BUDGET
from articlemill.runtime.scratch import resolve_output_folder
from articlemill.runtime.session import settings
from articlemill.runtime.storage import join
from articlemill.schemas import (
    ARTICLE,
    BODY_COUNTS,
    COUNTED_ARTICLE,
    SENTENCES,
    TEXT,
    build_schema,
)
from articlemill.sources.deliveries import DeliveryLog
from articlemill.sources.inputs import read_keywords
from articlemill.sources.layout import RAW_TRAINING_FILES
from articlemill.sources.outputs import read_routed, write_with_quarantine
from articlemill.sources.tables import (
    SMALL_TASKS_CONF,
    read_table,
    repartition_if_needed,
    write_table,
)
from articlemill.sources.versioned import VersionedTable

ARTICLE_TABLES = ("articles", "counted_articles", "split_articles")

CURRENT_ARTICLE = build_schema(
    COUNTED_ARTICLE, line_id=LongType(), exported_at=TimestampType()
)
SELECTED_LINE = build_schema(ARTICLE, line_id=LongType())

_COUNTED_LINE = build_schema(
    BODY_COUNTS,
    line_id=LongType(),
    delivered_at=TimestampType(),
    exported_at=TimestampType(),
    article_id=TEXT,
    section_names=SENTENCES,
)


def read_article_lines(
    spark: SparkSession, data_root: str, output_root: str | None = None
) -> DataFrame:
    """Load raw lines into a typed table and quarantine invalid lines with a rejection reason.

    Writes Parquet to ``parsed/output=articles`` and ``parsed/output=quarantine``. Returns every
    line's id, file name, status and five article fields.
    """
    folder = join(resolve_output_folder(spark, output_root), "parsed")
    lines = read_table(spark, data_root, "article_lines").select(
        "line_id", "file_name", "line"
    )
    parsed = parse_lines(repartition_if_needed(lines))
    with settings(spark, SMALL_TASKS_CONF):
        write_with_quarantine(parsed, folder, "parquet")
    stored = read_routed(spark, folder, parsed.schema, "parquet").fillna(GOOD, "status")
    return stored.select("line_id", "file_name", "status", *ARTICLE.names)


def infer_line_schema(spark: SparkSession, data_root: str) -> DataFrame:
    """Report the fields and JSON types in the raw files, to detect schema drift early."""
    lines = read_table(spark, data_root, "article_lines").select(
        "line_id", "file_name", "line"
    )
    return profile_json_fields(repartition_if_needed(lines))


def validate_articles(spark: SparkSession, data_root: str) -> DataFrame:
    """Count articles that fail data quality checks on ids, headings, abstracts or bodies."""
    return run_article_checks(read_table(spark, data_root, "articles"))


def union_article_sources(
    spark: SparkSession, data_root: str, *, tables: Sequence[str] = ARTICLE_TABLES
) -> DataFrame:
    """Union article tables by column name, recording each row's origin in ``source_table``."""
    return union_sources(
        {name: read_table(spark, data_root, name) for name in tables}, "source_table"
    )


def upsert_counted_articles(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    batches: int = 2,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Upsert new deliveries into ``current_articles``, which holds each id's latest version.

    Reads only deliveries with unprocessed lines, including late arrivals. They are applied in
    order, in ``batches`` equal time intervals, and only the upserted versions are tokenized.
    Returns each article id with its line id, export time and token counts.
    """
    root = resolve_output_folder(spark, output_root)
    table = VersionedTable(
        spark, join(root, "current_articles"), CURRENT_ARTICLE, ["article_id"]
    )
    log = DeliveryLog(spark, join(root, "merged_deliveries"))
    all_lines = repartition_if_needed(read_table(spark, data_root, "article_lines"))
    with settings(spark, SMALL_TASKS_CONF):
        for lines, log_entries in log.pending(all_lines, batches):
            updates = get_newer_records(
                parse_lines(lines).filter(is_valid_line()), table.read()
            )
            table.upsert(table.next_version(), count_articles(updates, vocabularies))
            log.record(log_entries)
    return table.read().select(
        "article_id", "line_id", "exported_at", "led_text_tokens", "px_text_tokens"
    )


def refresh_selection_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Report the articles that each delivery adds to, updates in or removes from the selection.

    State is kept in the ``refresh`` folder. Each training line is tokenized once, by the first run
    that reads it. The history is then rebuilt from the stored counts, so late-arriving deliveries
    are ordered correctly. Writes the latest ``selection``, and writes and returns the ``changes``.
    """
    folder = join(resolve_output_folder(spark, output_root), "refresh")
    all_lines = read_table(spark, data_root, "article_lines")
    lines = all_lines.filter(col("file_name").isin(*RAW_TRAINING_FILES))
    counts = VersionedTable(spark, join(folder, "counts"), _COUNTED_LINE, ["line_id"])
    log = DeliveryLog(spark, join(folder, "counted_deliveries"))
    with settings(spark, SMALL_TASKS_CONF):
        for pending, log_entries in log.pending(repartition_if_needed(lines)):
            already_counted = counts.read().join(
                log_entries, "delivered_at", "left_semi"
            )
            parsed = parse_lines(exclude_ids(pending, already_counted, "line_id"))
            articles = parsed.filter(is_valid_line() & col("article_id").isNotNull())
            counts.upsert(counts.next_version(), count_articles(articles, vocabularies))
            log.record(log_entries)

    history = SelectionHistory(
        counts.read(), read_keywords(spark, data_root), budget, limit
    )
    selected_lines = lines.join(
        broadcast_if_small(history.latest_lines()), "line_id", "left_semi"
    )
    cleaned = clean_abstracts(clean_headings(parse_lines(selected_lines)))
    selection = VersionedTable(spark, join(folder, "selection"), SELECTED_LINE)
    selection.replace(selection.next_version(), cleaned.hint("rebalance"))
    return write_table(history.changes(), join(folder, "changes"))
