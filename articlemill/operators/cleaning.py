"""Row-level cleaning and flattening. All transformations are shuffle-free and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, coalesce, col, lit, transform
from pyspark.sql.types import ArrayType

from articlemill.functions.markup import (
    clean_sentences,
    remove_nested_markup,
    strip_sentence_tags,
)
from articlemill.functions.text import replace_punctuation_with_spaces, join_sentences

#: Token count columns in legacy corpora that no longer match the text.
STALE_COUNT_COLUMNS = ("led_tokens", "px_tokens", "LEDtokens", "PXtokens")

#: Columns dropped from a plain-text corpus.
STRUCTURE_COLUMNS = ("labels", "section_names", "sections")


def clean_headings(articles: DataFrame) -> DataFrame:
    """Replace punctuation in ``section_names`` with spaces so keywords match as whole words."""
    return articles.withColumn(
        "section_names", replace_punctuation_with_spaces("section_names")
    )


def clean_abstracts(articles: DataFrame) -> DataFrame:
    """Remove sentence tags and placeholders from each sentence of ``abstract_text``."""
    return articles.withColumn("abstract_text", clean_sentences("abstract_text"))


def clean_abstracts_until_stable(articles: DataFrame) -> DataFrame:
    """Clean abstracts repeatedly until no markup remains.

    Adds a ``rounds`` column with the maximum number of times any sentence in the row changed.
    """
    results = col("abstract_text")
    cleaned_df = articles.withColumn(
        "abstract_text", transform(results, remove_nested_markup)
    )
    max_rounds = coalesce(array_max(results["repeats"]), lit(0))
    return cleaned_df.withColumns(
        {"abstract_text": results["text"], "rounds": max_rounds}
    )


def flatten_articles(articles: DataFrame) -> DataFrame:
    """Flatten the body and the abstract to plain strings and drop the section structure."""
    texts = {name: join_sentences(name) for name in ("article_text", "abstract_text")}
    return articles.drop(*STRUCTURE_COLUMNS).withColumns(texts)


def normalise_texts(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given columns to plain strings and drop any stale token count columns.

    Sentence arrays are concatenated and stripped of sentence tags. Strings are left unchanged.
    """

    def as_string(name: str) -> Column:
        if isinstance(df.schema[name].dataType, ArrayType):
            return strip_sentence_tags(join_sentences(name))
        return col(name)

    return df.drop(*STALE_COUNT_COLUMNS).withColumns(
        {name: as_string(name) for name in columns}
    )
