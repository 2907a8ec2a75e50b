"""Step 4: publish the plain-text corpus. Also contains the end-to-end pipeline jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructType

from articlemill.functions.hashing import DEFAULT_SEED
from articlemill.functions.vocabulary import (
    BUDGET_VOCABULARIES,
    REPORT_VOCABULARIES,
    Vocabulary,
)
from articlemill.operators.cleaning import flatten_articles
from articlemill.operators.counting import count_articles, count_column_name
from articlemill.operators.faults import find_article_violations, count_violations
from articlemill.operators.funnel import select_articles
from articlemill.operators.parsing import parse_lines
from articlemill.operators.profiling import profile_corpus, report_layout
from articlemill.operators.sections import label_sections
from articlemill.operators.selection import CORPUS_SIZE, TOKEN_BUDGET
from articlemill.operators.splitting import (
    DROPPED,
    split_articles,
    with_released_split_names,
)
from articlemill.runtime.scratch import resolve_output_folder
from articlemill.runtime.session import settings
from articlemill.runtime.storage import Storage, join
from articlemill.schemas import (
    ARTICLE,
    BODY_COUNTS,
    COUNTED_ARTICLE,
    PLAIN_ARTICLE,
    RELEASED_ARTICLE,
    RELEASED_SPLITS,
    SPLIT_ARTICLE,
    build_schema,
)
from articlemill.sources import layout
from articlemill.sources.inputs import (
    open_raw_lines,
    raw_input_paths,
    read_keywords,
    read_splits,
)
from articlemill.sources.json_lines import read_json_lines
from articlemill.sources.outputs import (
    maybe_write_split_files,
    read_accepted,
    write_splits,
    write_with_quarantine,
)
from articlemill.sources.reports import write_funnel_log, write_profile_reports
from articlemill.sources.single_file import write_single_file
from articlemill.sources.stages import StageRunner
from articlemill.sources.tables import (
    LARGE_ROWS_CONF,
    repartition_if_needed,
    write_table,
)


def basic_corpus_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Flatten the three splits into a plain-text corpus of ID, body and abstract.

    Overwrites ``processed/basic/parts/split=<name>``; ``single_file`` also writes ``train.json``,
    ``validation.json`` and ``test.json`` to ``processed/basic``. Returns the written rows.
    """
    return _write_release(
        read_splits(spark, data_root),
        resolve_output_folder(spark, output_root),
        single_file,
    )


def _write_release(articles: DataFrame, root: str, single_file: bool) -> DataFrame:
    flattened_df = flatten_articles(with_released_split_names(articles))
    folder = join(root, layout.RELEASE_FOLDER)
    return _publish_splits(
        flattened_df.select("split", *PLAIN_ARTICLE.names), folder, single_file
    )


def _publish_splits(rows: DataFrame, folder: str, single_file: bool) -> DataFrame:
    written_df = write_splits(rows, join(folder, layout.RELEASE_PARTS))
    maybe_write_split_files(
        written_df, folder, layout.RELEASE_FILE, RELEASED_SPLITS, single_file
    )
    return written_df


def label_sections_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Explode the three splits into one row per section, with a type derived from its heading.

    Overwrites ``processed/sections``, which has the same layout as the plain-text corpus and is the
    input to ``profile_sections_job``. Returns the written rows.
    """
    articles = with_released_split_names(read_splits(spark, data_root))
    sections = label_sections(articles, read_keywords(spark, data_root))
    folder = join(resolve_output_folder(spark, output_root), layout.SECTIONS_FOLDER)
    return _publish_splits(sections, folder, single_file)


def audit_release_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    budget: int = TOKEN_BUDGET,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Recompute token counts for the three splits and list each article's data quality violations.

    Overwrites the ``audit`` table and ``auditReport.txt``, which has violation counts per split.
    The splits are not modified. Returns the audit table.
    """
    root = resolve_output_folder(spark, output_root)
    articles = repartition_if_needed(read_splits(spark, data_root))
    keywords = read_keywords(spark, data_root)
    audit_df = find_article_violations(articles, keywords, budget, vocabularies)
    audit_df = write_table(audit_df, join(root, layout.AUDIT_FOLDER))
    write_single_file(
        count_violations(audit_df).orderBy("split"), join(root, layout.AUDIT_REPORT)
    )
    return audit_df


def build_corpus_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
    single_file: bool = False,
) -> DataFrame:
    """Build a release from the raw training file: validate, count tokens, select, split, flatten.

    Writes intermediate Parquet output to ``stages`` and the release to ``processed/basic``. A rerun
    with the same ``output_root`` skips completed stages whose input and settings are unchanged.
    Returns the line ID, article ID and split of each selected line.
    """
    root = resolve_output_folder(spark, output_root)
    counted_path, selected_path, split_path = (
        _stage_path(root, name) for name in ("counted", "selected", "split")
    )
    keywords = read_keywords(spark, data_root)

    def read_stage(folder: str, schema: StructType) -> DataFrame:
        return spark.read.schema(_with_line_id(schema)).parquet(folder)

    def run_count_stage() -> None:
        with open_raw_lines(spark, data_root, layout.RAW_TRAINING_FILES) as lines:
            articles = count_articles(parse_lines(lines), vocabularies)
            write_with_quarantine(articles, counted_path, "parquet")

    def run_select_stage() -> None:
        articles = read_accepted(
            spark, counted_path, _with_line_id(COUNTED_ARTICLE), "parquet"
        )
        selection = select_articles(
            articles, keywords, budget, limit, tie_break="line_id"
        )
        write_table(selection.articles, selected_path)
        write_funnel_log(spark, selection.funnel, budget, root)

    def run_split_stage() -> None:
        assigned_df = split_articles(read_stage(selected_path, ARTICLE), seed)
        write_table(with_released_split_names(assigned_df), split_path)

    def run_release_stage() -> None:
        retained_df = read_stage(split_path, SPLIT_ARTICLE).filter(
            col("split") != DROPPED
        )
        _write_release(retained_df, root, single_file)

    raw_paths = raw_input_paths(spark, data_root, layout.RAW_TRAINING_FILES)
    runner = StageRunner(
        spark, source=" ".join(map(Storage(spark).fingerprint, raw_paths))
    )
    with settings(spark, LARGE_ROWS_CONF):
        runner.run(counted_path, run_count_stage, vocabularies=tuple(vocabularies))
        runner.run(
            selected_path,
            run_select_stage,
            keywords=keywords.signature(),
            budget=budget,
            limit=limit,
        )
        runner.run(split_path, run_split_stage, seed=seed)
        runner.run(
            _release_parts_path(root), run_release_stage, single_file=single_file
        )
    return read_stage(split_path, SPLIT_ARTICLE).select(
        "line_id", "article_id", "split"
    )


def build_and_profile_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    vocabularies: Sequence[Vocabulary] = REPORT_VOCABULARIES,
    single_file: bool = False,
) -> DataFrame:
    """Run all five steps: build the release with ``build_corpus_job``, then profile it.

    Writes the reports alongside the release. Returns the profile, with one row per split, tokenizer
    and text type.
    """
    root = resolve_output_folder(spark, output_root)
    build_corpus_job(
        spark,
        data_root,
        root,
        seed=seed,
        budget=budget,
        limit=limit,
        vocabularies=[
            v for v in vocabularies if count_column_name(v) in BODY_COUNTS.names
        ],
        single_file=single_file,
    )
    release_df = read_json_lines(spark, _release_parts_path(root), RELEASED_ARTICLE)
    profile_df = profile_corpus(
        release_df, "article_text", "abstract_text", vocabularies
    )
    profile_df = write_table(profile_df, _stage_path(root, "profile"))
    report_lines = report_layout(profile_df, vocabularies)
    write_profile_reports(
        profile_df, report_lines, join(root, layout.RELEASE_FOLDER), layout.REPORT_FILE
    )
    return profile_df


def _with_line_id(schema: StructType) -> StructType:
    return build_schema(schema, line_id=LongType())


def _stage_path(root: str, name: str) -> str:
    return join(root, layout.STAGES_FOLDER, name)


def _release_parts_path(root: str) -> str:
    return join(root, layout.RELEASE_FOLDER, layout.RELEASE_PARTS)
