"""Resolve and read each step's input under a data root.

Inputs are tried in order: the previous step's single-file output, its folder of part files, then
the equivalent Parquet table.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract
from pyspark.sql.types import IntegerType, StructType

from articlemill.operators.keywords import DEFAULT_KEYWORDS, Keywords, load_keywords
from articlemill.runtime.session import settings
from articlemill.runtime.storage import Storage, join
from articlemill.schemas import (
    ARTICLE,
    COUNTED_ARTICLE,
    RELEASED_ARTICLE,
    RELEASED_SPLITS,
    SPLIT_ARTICLE,
    TRAIN,
    WORKING_SPLITS,
    build_schema,
)
from articlemill.sources import layout
from articlemill.sources.json_lines import read_json_lines
from articlemill.sources.line_numbers import numbered_lines
from articlemill.sources.outputs import read_accepted
from articlemill.sources.tables import (
    SMALL_TASKS_CONF,
    read_table,
    read_table_as_stored,
    repartition_if_needed,
    table_path,
)

#: Alternative names accepted for the two token count columns in input files.
COUNT_ALIASES = {"led_text_tokens": "LEDtextT", "px_text_tokens": "PXtextT"}


def read_keywords(spark: SparkSession, data_root: str) -> Keywords:
    """Load the ``section_keywords`` table, falling back to the defaults if it does not exist."""
    if not Storage(spark).exists(table_path(data_root, "section_keywords")):
        return DEFAULT_KEYWORDS
    return load_keywords(read_table(spark, data_root, "section_keywords"))


def raw_input_paths(
    spark: SparkSession, data_root: str, file_names: Sequence[str]
) -> list[str]:
    """Return the raw text file paths, or the ``article_lines`` table path if none of them exist."""
    paths = [join(data_root, layout.RAW_FILE.format(name=name)) for name in file_names]
    if any(map(Storage(spark).exists, paths)):
        return paths
    return [table_path(data_root, "article_lines")]


@contextmanager
def open_raw_lines(
    spark: SparkSession,
    data_root: str,
    file_names: Sequence[str],
    partitions: int | None = None,
) -> Iterator[DataFrame]:
    """Yield ``line_id``, ``file_name`` and ``line`` for the given raw files.

    Use the DataFrame only inside the ``with`` block. For text files, the ID is the line number.
    """
    paths = raw_input_paths(spark, data_root, file_names)
    if paths == [table_path(data_root, "article_lines")]:
        lines = read_table(spark, data_root, "article_lines").select(
            "line_id", "file_name", "line"
        )
        with settings(spark, SMALL_TASKS_CONF):
            yield repartition_if_needed(
                lines.filter(col("file_name").isin(*file_names)), partitions
            )
        return
    name_pattern = "|".join(map(re.escape, file_names))
    file_name_col = regexp_extract("_metadata.file_path", rf".*/({name_pattern})\.", 1)
    text_df = spark.read.text(paths, lineSep="\n")
    raw_lines = text_df.select(
        file_name_col.alias("file_name"), col("value").alias("line")
    )
    with numbered_lines(raw_lines, "line_id") as lines:
        yield lines.repartition(partitions) if partitions else lines


def read_counted(spark: SparkSession, data_root: str) -> DataFrame:
    """Read articles with token counts for the selection step."""
    storage = Storage(spark)
    file_path = join(data_root, layout.COUNTED_FILE)
    folder = join(data_root, layout.COUNTED_FOLDER)
    if storage.exists(file_path):
        schema = build_schema(
            COUNTED_ARTICLE, **dict.fromkeys(COUNT_ALIASES.values(), IntegerType())
        )
        count_cols = {
            name: coalesce(name, alias) for name, alias in COUNT_ALIASES.items()
        }
        counted_df = read_json_lines(spark, file_path, schema).withColumns(count_cols)
        return counted_df.select(COUNTED_ARTICLE.names)
    if _has_committed_output(storage, folder):
        return read_accepted(spark, folder, COUNTED_ARTICLE, "json")
    return read_table(spark, data_root, "counted_articles")


def read_selected(spark: SparkSession, data_root: str) -> DataFrame:
    """Read the selected articles for the split step, falling back to the ``articles`` table."""
    file_path = join(data_root, layout.SELECTED_FILE)
    if Storage(spark).exists(file_path):
        return read_json_lines(spark, file_path, ARTICLE)
    return read_table(spark, data_root, "articles")


def read_splits(spark: SparkSession, data_root: str) -> DataFrame:
    """Read the articles of all three splits, with a ``split`` column, for the release step."""
    storage = Storage(spark)
    files = _split_files(data_root, layout.SPLIT_FILE, WORKING_SPLITS)
    if storage.exists(files[TRAIN]):
        return reduce(DataFrame.unionByName, _read_split_files(spark, files, ARTICLE))
    folder = join(data_root, layout.SPLITS_FOLDER)
    if _has_committed_output(storage, folder):
        return read_json_lines(spark, folder, SPLIT_ARTICLE)
    return read_table(spark, data_root, "split_articles")


def read_corpus_pieces(
    spark: SparkSession, data_root: str, table: str
) -> list[DataFrame]:
    """Read a corpus of unknown schema for profiling, as DataFrames with a ``split`` column.

    Each split's file or folder is read separately, because a column may contain arrays in one
    split and strings in another.
    """
    storage = Storage(spark)
    files = _split_files(data_root, layout.RELEASE_FILE, RELEASED_SPLITS)
    if storage.exists(files[TRAIN]):
        return _read_split_files(spark, files, None)
    folder = join(data_root, layout.RELEASE_PARTS)
    if _has_committed_output(storage, folder):
        partitions = (
            entry
            for entry in storage.entries(folder)
            if entry.name.startswith("split=")
        )
        paths_by_split = {
            unquote(entry.name.removeprefix("split=")): entry.path
            for entry in partitions
        }
        split_dfs = _read_split_files(spark, paths_by_split, None)
        return split_dfs or [read_json_lines(spark, folder, RELEASED_ARTICLE)]
    return [read_table_as_stored(spark, data_root, table)]


def _has_committed_output(storage: Storage, folder: str) -> bool:
    """Return whether ``folder`` has committed output. Raise if an upstream write is incomplete."""
    if not storage.exists(folder):
        return False
    if not storage.is_finished(folder):
        raise RuntimeError(
            f"{folder} is unfinished. Run the step that writes it again."
        )
    return True


def _read_split_files(
    spark: SparkSession, paths_by_split: Mapping[str, str], schema: StructType | None
) -> list[DataFrame]:
    return [
        read_json_lines(spark, path, schema).withColumn("split", lit(split))
        for split, path in paths_by_split.items()
    ]


def _split_files(data_root: str, pattern: str, splits: Sequence[str]) -> dict[str, str]:
    return {split: join(data_root, pattern.format(split=split)) for split in splits}
