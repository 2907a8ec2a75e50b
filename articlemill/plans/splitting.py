"""Step 3: split the corpus. Contains the split job, its components and variants, and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from articlemill.functions.hashing import DEFAULT_SEED
from articlemill.operators.audits import (
    find_leaked_ids,
    find_articles_without_usable_sections,
    compare_length_distributions,
)
from articlemill.operators.joins import exclude_ids
from articlemill.operators.profiling import entry_statistics
from articlemill.operators.sampling import mark_fraction, shuffle
from articlemill.operators.splitting import (
    DROPPED,
    SplitRatios,
    exact_id_split,
    assign_new_ids,
    split_articles,
    split_articles_by_row,
    stable_id_split,
    with_released_split_names,
)
from articlemill.runtime.scratch import checkpoint, resolve_output_folder
from articlemill.runtime.storage import join
from articlemill.schemas import TEXT, TRAIN, WORKING_SPLITS, build_schema
from articlemill.sources import layout
from articlemill.sources.inputs import read_selected
from articlemill.sources.outputs import (
    maybe_write_split_files,
    write_partitioned_unsorted,
    write_splits,
)
from articlemill.sources.tables import read_table, table_path
from articlemill.sources.versioned import VersionedTable

ASSIGNMENT = build_schema(article_id=TEXT, old_split=TEXT, split=TEXT)


def split_articles_job(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    shares: SplitRatios = SplitRatios(),
    by_row: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Randomly split articles into train, val and test (80/10/10 by default) with disjoint IDs.

    Overwrites ``splits/split=<name>``; ``single_file`` also writes ``train.txt``, ``val.txt`` and
    ``test.txt``. With ``by_row``, rows that share an ID are assigned independently. Returns every
    input row with its split, which is ``dropped`` for rows that are not written.
    """
    root = resolve_output_folder(spark, output_root)
    split_fn = split_articles_by_row if by_row else split_articles
    assigned_df = split_fn(read_selected(spark, data_root), seed, shares)
    retained_df = assigned_df.filter(col("split") != DROPPED)
    written_df = write_splits(retained_df, join(root, layout.SPLITS_FOLDER))
    maybe_write_split_files(
        written_df, root, layout.SPLIT_FILE, WORKING_SPLITS, single_file
    )
    return assigned_df


def split_rows_independently(
    spark: SparkSession, data_root: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split articles 80/10/10 by row, dropping rows whose ID appears in an earlier split."""
    return split_articles_by_row(read_selected(spark, data_root), seed)


def split_counts(
    spark: SparkSession, data_root: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Preview ``split_articles_job``: count rows and distinct IDs per split, including dropped."""
    assigned_df = split_articles(
        read_selected(spark, data_root).select("article_id"), seed
    )
    return entry_statistics(assigned_df).select("split", "row_count", "distinct_ids")


def seeded_shuffle(
    spark: SparkSession, data_root: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the section rows in a random order that is deterministic for a given seed."""
    sections = read_table(spark, data_root, "article_sections").drop(
        "led_tokens", "px_tokens"
    )
    return shuffle(sections, seed)


def fraction_take(
    spark: SparkSession,
    data_root: str,
    *,
    fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag an exact-size random sample of the articles as ``taken``."""
    return mark_fraction(read_table(spark, data_root, "articles"), fraction, seed)


def exclude_train_ids(spark: SparkSession, data_root: str) -> DataFrame:
    """Exclude articles whose ID is in a released train split, to prevent evaluation leakage."""
    release_df = read_table(spark, data_root, "split_articles")
    train_df = release_df.filter(col("split") == TRAIN)
    return exclude_ids(read_table(spark, data_root, "articles"), train_df)


def split_sections_by_article(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Re-split the sections 80/10/10, grouped by article, keeping every row with a non-null ID.

    Overwrites the sections table under the ``section_splits`` data root, partitioned by ``split``.
    Returns each ID with its new split and row count.
    """
    sections = read_table(spark, data_root, "article_sections").dropna(
        subset="article_id"
    )
    id_counts = checkpoint(
        sections.groupBy("article_id").agg(count("*").alias("row_count"))
    )
    split_col = exact_id_split(id_counts, seed)
    reassigned_df = with_released_split_names(sections.withColumn("split", split_col))
    new_root = join(
        resolve_output_folder(spark, output_root), layout.SECTION_SPLITS_ROOT
    )
    write_partitioned_unsorted(
        reassigned_df, table_path(new_root, "article_sections"), "split", "parquet"
    )
    assignments = id_counts.select(
        "article_id", split_col.alias("new_split"), "row_count"
    )
    return with_released_split_names(assignments, "new_split")


def extend_splits(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign new articles to a release's splits 80/10/10, preserving existing assignments.

    Inserts the new IDs into the ``assignments`` table and returns that table.
    """
    path = join(resolve_output_folder(spark, output_root), "assignments")
    table = VersionedTable(spark, path, ASSIGNMENT, key=["article_id"])
    articles = read_table(spark, data_root, "articles")
    release_df = read_table(spark, data_root, "split_articles")
    new_assignments = assign_new_ids(articles, release_df, table.read(), seed)
    if not new_assignments.isEmpty():
        table.upsert((table.version() or 0) + 1, new_assignments)
    return table.read()


def approx_split(
    spark: SparkSession, data_root: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split roughly 80/10/10 by ID alone, so assignments stay stable as the corpus grows."""
    articles = read_table(spark, data_root, "articles").filter(
        col("article_id").isNotNull()
    )
    return articles.withColumn("split", stable_id_split(seed))


def split_overlap_audit(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the article IDs that appear in more than one split of the sections table."""
    return find_leaked_ids(read_table(spark, data_root, "article_sections"))


def split_balance(spark: SparkSession, data_root: str) -> DataFrame:
    """Report each split's size and compare its section length distribution with the train split."""
    return compare_length_distributions(
        read_table(spark, data_root, "article_sections"), "section_text"
    )


def articles_without_sections(spark: SparkSession, data_root: str) -> DataFrame:
    """Return the released articles that have no usable section in the same split."""
    release_df = with_released_split_names(
        read_table(spark, data_root, "split_articles")
    )
    return find_articles_without_usable_sections(
        release_df, read_table(spark, data_root, "article_sections")
    )
