"""Select the articles and sections to include in a corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from articlemill.functions.text import (
    CLEAN_HEADING_TOKENIZER,
    RAW_HEADING_TOKENIZER,
    HeadingTokenizer,
    join_sentences,
)
from articlemill.functions.vocabulary import BUDGET_VOCABULARIES, Vocabulary
from articlemill.operators.cleaning import clean_abstracts, flatten_articles
from articlemill.operators.counting import with_body_counts
from articlemill.operators.cuts import SortKey, flag_before_cutoff, find_top_k_cutoff
from articlemill.operators.joins import broadcast_if_small
from articlemill.operators.keywords import DEFAULT_KEYWORDS, Keywords
from articlemill.runtime.scratch import checkpoint
from articlemill.schemas import BODY_COUNTS, PLAIN_ARTICLE, TEST

#: The input token limit of the long-document models, and the target corpus size.
TOKEN_BUDGET = 16384
CORPUS_SIZE = 5000

#: The section kinds used in every split, and the kind that is excluded from the test split.
CORE_SECTION_KINDS = ("i", "m", "r", "c")
LITERATURE_KIND = "l"

#: The columns that identify an article in a ranking.
RANKING_COLUMNS = ("article_id", *BODY_COUNTS.names)

#: The optional column that holds a row's source file.
FILE_COLUMN = "_file"


def fits_budget(budget: int = TOKEN_BUDGET) -> Column:
    """Check that both body token counts are within the budget. Null counts never pass."""
    return (col("led_text_tokens") <= budget) & (col("px_text_tokens") <= budget)


def is_usable_section() -> Column:
    """Check that a row's ``section_id`` is allowed in its ``split``."""
    kind = col("section_id")
    return kind.isin(*CORE_SECTION_KINDS) | (
        (kind == LITERATURE_KIND) & (col("split") != TEST)
    )


def filter_by_section_keywords(
    articles: DataFrame,
    keywords: Keywords = DEFAULT_KEYWORDS,
    tokenizer: HeadingTokenizer = CLEAN_HEADING_TOKENIZER,
) -> DataFrame:
    """Return the articles whose tokenized headings contain an enabled keyword."""
    return (
        keywords.with_match(articles, tokenizer, "_known")
        .filter("_known")
        .drop("_known")
    )


def eligible(
    counted: DataFrame,
    keywords: Keywords = DEFAULT_KEYWORDS,
    budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Return the articles that fit the token budget and have an enabled keyword in a heading."""
    return filter_by_section_keywords(counted.filter(fits_budget(budget)), keywords)


def length_order() -> list[SortKey]:
    """Return the ranking sort keys: each token count descending, then id ascending."""
    count_keys = [SortKey(col(name), descending=True) for name in BODY_COUNTS.names]
    return [*count_keys, SortKey(col("article_id"))]


def _content_hash(df: DataFrame) -> Column:
    return xxhash64(*df.columns)


def _sort_columns() -> list[Column]:
    return [key.order() for key in length_order()]


def select_longest(
    counted: DataFrame,
    limit: int = CORPUS_SIZE,
    tiebreak_column: str | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the ``limit`` longest articles, unordered and without shuffling them.

    The cutoff needs only ids and counts; ``index`` can supply these ``RANKING_COLUMNS`` for the
    same rows from a cheaper source. Ties on id and length are broken by ``tiebreak_column``, or by
    a content hash if none is given, so the selection is deterministic.
    """
    cutoff = find_top_k_cutoff(
        counted if index is None else index, length_order(), limit
    )
    if cutoff.surplus:
        tiebreak_key = SortKey(
            col(tiebreak_column) if tiebreak_column else _content_hash(counted)
        )
        cutoff = cutoff.narrowed(
            find_top_k_cutoff(
                counted.filter(cutoff.tied), [tiebreak_key], cutoff.tied_taken
            )
        )
    return flag_before_cutoff(counted, cutoff, "_first").filter("_first").drop("_first")


def sort_selection(
    selection: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Sort the output of ``select_longest`` deterministically, longest first."""
    sort_columns = [*_sort_columns(), _content_hash(selection)]
    if num_partitions:
        return selection.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    return selection.orderBy(*sort_columns)


def rank_selection(selection: DataFrame, limit: int) -> DataFrame:
    """Return the 1-based rank, id and counts of the ``limit`` rows from ``select_longest``."""
    top_rows = selection.select(*RANKING_COLUMNS).orderBy(*_sort_columns()).limit(limit)
    rank = row_number().over(Window.orderBy(*_sort_columns()))
    return top_rows.select(rank.alias("rank_no"), *RANKING_COLUMNS)


def sort_by_length(counted: DataFrame) -> DataFrame:
    """Sort all rows by descending length into range partitions.

    Ties are broken by scan position, so a partition boundary can fall even between duplicates.
    """
    indexed = counted.withColumn("_place", monotonically_increasing_id())
    return indexed.orderBy(*_sort_columns(), "_place").drop("_place")


def curate(
    articles: DataFrame,
    keywords: Keywords = DEFAULT_KEYWORDS,
    budget: int = TOKEN_BUDGET,
    limit: int = CORPUS_SIZE,
    vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES,
) -> DataFrame:
    """Select the longest eligible raw articles and return them as plain text with token counts.

    Only articles with a matching heading are tokenized, and only once. Selection uses just their
    ids, fingerprints and counts; a second scan fetches the selected texts. If ``articles`` has the
    column ``FILE_COLUMN``, that scan is pruned to the files containing selected articles.
    """

    def with_identity_key(df: DataFrame) -> DataFrame:
        content_hash = xxhash64(join_sentences("article_text"), "abstract_text").alias(
            "content"
        )
        return df.withColumn("_identity", struct("article_id", content_hash))

    if FILE_COLUMN not in articles.columns:
        articles = articles.withColumn(FILE_COLUMN, lit(""))
    matched = with_identity_key(
        filter_by_section_keywords(articles, keywords, RAW_HEADING_TOKENIZER)
    )
    counts_df = with_body_counts(matched, vocabularies).filter(fits_budget(budget))
    counts_df = checkpoint(counts_df.select("_identity", FILE_COLUMN, *RANKING_COLUMNS))
    grouped = select_longest(counts_df, limit, "_identity.content").groupBy(
        "_identity", *BODY_COUNTS.names
    )
    selected_keys = checkpoint(
        grouped.agg(count("*").alias("count"), F.min(FILE_COLUMN).alias("file"))
    )

    files = selected_keys.agg(collect_set("file")).first()[0]
    candidates = articles.filter(col(FILE_COLUMN).isin(files)).select(
        PLAIN_ARTICLE.names
    )
    lookup_df = broadcast_if_small(selected_keys)
    same_id = col("article_id").eqNullSafe(col("_identity.article_id"))
    texts = with_identity_key(candidates.join(lookup_df, same_id, "left_semi")).join(
        lookup_df, "_identity"
    )
    flattened = flatten_articles(clean_abstracts(texts.dropDuplicates(["_identity"])))
    expanded = flattened.withColumn("_copy", explode(sequence(lit(1), "count")))
    return expanded.select(*PLAIN_ARTICLE.names, *BODY_COUNTS.names)
