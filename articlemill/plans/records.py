"""Run steps 1 to 3 on full records, for consumers that need all fields and the token count aliases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    struct,
    substring,
    to_json,
)

from articlemill.functions.hashing import DEFAULT_SEED
from articlemill.functions.vocabulary import BUDGET_VOCABULARIES, Vocabulary
from articlemill.operators.counting import count_articles
from articlemill.operators.funnel import select_articles
from articlemill.operators.parsing import EXTRA_FIELDS, parse_lines, with_extra_fields
from articlemill.operators.selection import CORPUS_SIZE, TOKEN_BUDGET, sort_selection
from articlemill.operators.splitting import split_articles, with_released_split_names
from articlemill.runtime.scratch import resolve_output_folder
from articlemill.runtime.session import settings
from articlemill.runtime.storage import join
from articlemill.schemas import ARTICLE, BODY_COUNTS, WORKING_SPLITS
from articlemill.sources import layout
from articlemill.sources.inputs import COUNT_ALIASES, open_raw_lines, read_keywords
from articlemill.sources.outputs import read_accepted, write_with_quarantine
from articlemill.sources.reports import write_funnel_log
from articlemill.sources.single_file import write_text_file
from articlemill.sources.tables import LARGE_ROWS_CONF, write_table

_TABLES = ("counted", "selected", "split")


def carry_fields_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Run token counting, selection and splitting on the raw training file, keeping extra fields.

    Overwrites ``countedTokens.txt`` (with token counts named ``LEDtextT`` and ``PXtextT``),
    ``selectedSamples.txt``, the three split files and the funnel log. Fields outside the article
    schema, such as labels, pass through as raw JSON. The intermediate tables and quarantine
    output are stored under ``records``. Returns the IDs, split, token counts and extra fields
    of each selected record.
    """
    output_dir = resolve_output_folder(spark, output_root)
    table_paths = {
        name: join(output_dir, layout.RECORDS_FOLDER, name) for name in _TABLES
    }
    with settings(spark, LARGE_ROWS_CONF):
        with open_raw_lines(spark, data_root, layout.RAW_TRAINING_FILES) as lines_df:
            parsed_df = parse_lines(with_extra_fields(lines_df.drop("file_name")))
            counted_df = count_articles(parsed_df, vocabularies)
            write_with_quarantine(counted_df, table_paths["counted"], "parquet")
        schema = counted_df.drop("status", "line").schema
        counted_df = read_accepted(spark, table_paths["counted"], schema, "parquet")
        renamed_df = counted_df.withColumnsRenamed(COUNT_ALIASES)
        _write_records(
            renamed_df, join(output_dir, layout.COUNTED_FILE), *COUNT_ALIASES.values()
        )

        keywords = read_keywords(spark, data_root)
        selection = select_articles(
            counted_df, keywords, budget, limit, tie_break="line_id"
        )
        selected_df = write_table(selection.articles, table_paths["selected"])
        _write_records(
            sort_selection(selected_df), join(output_dir, layout.SELECTED_FILE)
        )
        write_funnel_log(spark, selection.funnel, budget, output_dir)

        splits_df = write_table(split_articles(selected_df, seed), table_paths["split"])
        for split in WORKING_SPLITS:
            subset_df = splits_df.filter(col("split") == split)
            _write_records(
                subset_df, join(output_dir, layout.SPLIT_FILE.format(split=split))
            )
    columns = "line_id", "article_id", "split", *BODY_COUNTS.names, *EXTRA_FIELDS.names
    return with_released_split_names(splits_df).select(*columns)


def _write_records(rows: DataFrame, path: str, *appended_columns: str) -> None:
    """Write each row as one JSON object, merging the article fields with ``extra_json``.

    ``appended_columns`` are written last so they override extra fields of the same name on read.
    """
    article_json, appended_json = (
        to_json(struct(*names)) for names in (ARTICLE.names, appended_columns)
    )
    json_objects = article_json, col("extra_json"), appended_json
    members = (
        nullif(substring(text, 2, length(text) - 2), lit("")) for text in json_objects
    )
    write_text_file(
        rows.select(concat(lit("{"), concat_ws(",", *members), lit("}"))), path
    )
