"""Explode articles into one row per section."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, posexplode

from articlemill.functions.text import RAW_HEADING_TOKENIZER, join_sentences
from articlemill.operators.keywords import DEFAULT_KEYWORDS, Keywords

#: The default kind for a section whose heading has no enabled keyword.
OTHER_KIND = "o"


def label_sections(
    articles: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Zip each article's headings and sections into labelled rows, padding the shorter array.

    A section's kind is that of the last enabled keyword in its heading. A missing heading is null
    and a missing section is an empty string.
    """
    arrays = (
        coalesce(name, array()).alias(name) for name in ("section_names", "sections")
    )
    exploded = articles.select("split", "article_id", posexplode(arrays_zip(*arrays)))
    sections = exploded.select(
        "split",
        "article_id",
        (col("pos") + 1).alias("section_no"),
        col("col.section_names").alias("heading"),
        join_sentences("col.sections").alias("section_text"),
    )
    labelled = keywords.with_kind(sections, RAW_HEADING_TOKENIZER).fillna(
        OTHER_KIND, "section_id"
    )
    return labelled.select(*sections.columns[:-1], "section_id", "section_text")
