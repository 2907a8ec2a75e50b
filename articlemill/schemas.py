"""Schema definitions and split names.

Explicit schemas avoid an inference pass over the input, keep numeric-looking IDs as strings and
preserve the types of all-null columns.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
SENTENCES = ArrayType(TEXT)

#: Values of the ``split`` column. Intermediate files use ``val``; releases use ``validation``.
TRAIN = "train"
VAL = "val"
VALIDATION = "validation"
TEST = "test"
WORKING_SPLITS = (TRAIN, VAL, TEST)
RELEASED_SPLITS = (TRAIN, VALIDATION, TEST)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    fields = [field for base in bases for field in base.fields]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


ARTICLE = build_schema(
    article_id=TEXT,
    article_text=SENTENCES,
    abstract_text=SENTENCES,
    section_names=SENTENCES,
    sections=ArrayType(SENTENCES),
)
BODY_COUNTS = build_schema(led_text_tokens=IntegerType(), px_text_tokens=IntegerType())
COUNTED_ARTICLE = build_schema(ARTICLE, BODY_COUNTS)
SPLIT_ARTICLE = build_schema(ARTICLE, split=TEXT)
PLAIN_ARTICLE = build_schema(article_id=TEXT, article_text=TEXT, abstract_text=TEXT)
RELEASED_ARTICLE = build_schema(PLAIN_ARTICLE, split=TEXT)

RAW_LINE = build_schema(
    line_id=LongType(),
    file_name=TEXT,
    delivered_at=TimestampType(),
    exported_at=TimestampType(),
    line=TEXT,
)
SECTION = build_schema(
    article_id=TEXT,
    split=TEXT,
    section_id=TEXT,
    section_text=TEXT,
    section_summary=SENTENCES,
)
STORED_SECTION_COUNTS = build_schema(led_tokens=IntegerType(), px_tokens=IntegerType())
KEYWORD = build_schema(keyword=TEXT, section_id=TEXT, enabled=BooleanType())

#: Schemas of the Parquet tables a data root may contain, each stored as ``<name>.parquet``.
TABLES = {
    "article_lines": RAW_LINE,
    "articles": ARTICLE,
    "counted_articles": COUNTED_ARTICLE,
    "split_articles": SPLIT_ARTICLE,
    "article_sections": build_schema(SECTION, STORED_SECTION_COUNTS),
    "section_keywords": KEYWORD,
    "documents": build_schema(text=TEXT, lang=TEXT),
}
