"""Define the keywords that identify section kinds and match them against article headings."""

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import MapType, StringType

from articlemill.functions.text import HeadingTokenizer
from articlemill.operators.joins import skew_aware_left_join
from articlemill.runtime.scratch import checkpoint
from articlemill.schemas import KEYWORD

#: The default heading words by section kind: introduction, methods, results and conclusion.
SECTION_WORDS = {
    "i": "introduction case purpose objective objectives aim summary background background/aims",
    "m": "methods method techniques methodology",
    "r": "results result experiment experiments experimental",
    "c": "discussion conclusion conclusions concluding",
}

#: Keywords for literature and limitations sections. They match but do not make an article eligible.
DISABLED_SECTION_WORDS = {
    "l": "findings literature studies related",
    "d": "limitations",
}

#: A keyword table up to this size is inlined in the query plan; a larger one is joined.
MAX_LISTED_KEYWORDS = 1000


class Keyword(NamedTuple):
    """A lower-case word, the section kind it identifies, and whether the selection uses it."""

    keyword: str
    section_id: str
    enabled: bool = True


class KeywordList:
    """A small in-memory keyword list, matched using column expressions."""

    def __init__(self, keywords: Iterable[Keyword]):
        self.keywords = sorted(Keyword(*keyword) for keyword in keywords)
        self._enabled = [entry.keyword for entry in self.keywords if entry.enabled]

    def with_match(
        self, articles: DataFrame, tokenizer: HeadingTokenizer, output_column: str
    ) -> DataFrame:
        """Add a boolean column indicating whether ``section_names`` contains an enabled keyword."""
        return articles.withColumn(
            output_column, tokenizer.has_any("section_names", self._enabled)
        )

    def with_hits(
        self, articles: DataFrame, tokenizer: HeadingTokenizer, output_column: str
    ) -> DataFrame:
        """Add an array of the keyword records matched in ``section_names``, enabled or not."""
        records = {entry.keyword: entry._asdict() for entry in self.keywords}
        record_map = from_json(lit(json.dumps(records)), MapType(StringType(), KEYWORD))
        matched_words = tokenizer.find("section_names", records)
        return articles.withColumn(
            output_column, transform(matched_words, lambda word: record_map[word])
        )

    def with_kind(self, sections: DataFrame, tokenizer: HeadingTokenizer) -> DataFrame:
        """Add the ``section_id`` of the last enabled keyword in ``heading``, or null."""
        kinds = {entry.keyword: entry.section_id for entry in self.keywords}
        kind_map = from_json(
            lit(json.dumps(kinds)), MapType(StringType(), StringType())
        )
        return sections.withColumn(
            "section_id", kind_map[tokenizer.last("heading", self._enabled)]
        )

    def signature(self) -> str:
        """Return a fingerprint that changes when the enabled keywords change."""
        return " ".join(self._enabled)


class KeywordTable:
    """A DataFrame-backed keyword set of any size, with the same methods as ``KeywordList``.

    Matching uses a join, so streaming jobs apply it per micro-batch.
    """

    def __init__(self, table: DataFrame):
        self._table = table

    def with_match(
        self, articles: DataFrame, tokenizer: HeadingTokenizer, output_column: str
    ) -> DataFrame:
        any_enabled = array_contains(col(output_column)["enabled"], True)
        return self.with_hits(articles, tokenizer, output_column).withColumn(
            output_column, any_enabled
        )

    def with_hits(
        self, articles: DataFrame, tokenizer: HeadingTokenizer, output_column: str
    ) -> DataFrame:
        words = sort_array(array_distinct(tokenizer.words("section_names")))
        keyed = articles.withColumn("_words", words)
        hits = (
            keyed.select("_words")
            .distinct()
            .withColumn("keyword", explode("_words"))
            .join(self._table, "keyword")
            .groupBy("_words")
            .agg(collect_list(struct(*KEYWORD.names)).alias(output_column))
        )
        joined = skew_aware_left_join(keyed, checkpoint(hits), "_words")
        return joined.select(
            *articles.columns, coalesce(output_column, array()).alias(output_column)
        )

    def with_kind(self, sections: DataFrame, tokenizer: HeadingTokenizer) -> DataFrame:
        words = posexplode(tokenizer.words("heading")).alias("place", "keyword")
        kinds = (
            sections.select("heading")
            .distinct()
            .select("heading", words)
            .join(self._table.filter("enabled"), "keyword")
            .groupBy("heading")
            .agg(max_by("section_id", "place").alias("section_id"))
        )
        joined = skew_aware_left_join(sections, checkpoint(kinds), "heading")
        return joined.select(*sections.columns, "section_id")

    def signature(self) -> str:
        enabled = self._table.filter("enabled")
        return str(enabled.agg(count("*"), bit_xor(xxhash64("keyword"))).first()[:])


Keywords = KeywordList | KeywordTable

DEFAULT_KEYWORDS = KeywordList(
    Keyword(word, kind, enabled)
    for kinds, enabled in ((SECTION_WORDS, True), (DISABLED_SECTION_WORDS, False))
    for kind, words in kinds.items()
    for word in words.split()
)


def load_keywords(table: DataFrame, max_listed: int = MAX_LISTED_KEYWORDS) -> Keywords:
    """Load keywords from a table with columns ``keyword`` (unique), ``section_id``, ``enabled``."""
    table = table.select(KEYWORD.names)
    head = table.take(max_listed + 1)
    return KeywordList(head) if len(head) <= max_listed else KeywordTable(table)
