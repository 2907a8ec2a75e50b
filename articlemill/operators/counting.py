"""Add token count columns. Texts are counted in full within their partition, without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from articlemill.functions.evaluation import evaluate_once
from articlemill.functions.markup import clean_sentences
from articlemill.functions.text import join_sentences
from articlemill.functions.tokens import (
    TOKEN_RULES,
    TokenRule,
    rule_token_counts,
    vocabulary_token_counts,
)
from articlemill.functions.vocabulary import BUDGET_VOCABULARIES, LED, Vocabulary
from articlemill.operators.cleaning import clean_headings, normalise_texts


def count_column_name(vocabulary: Vocabulary, kind: str = "text") -> str:
    """Return the token count column name for a vocabulary and kind of text."""
    return f"{vocabulary.name}_{kind}_tokens"


def with_token_counts(
    df: DataFrame, texts: Mapping[str, Column | str], vocabularies: Sequence[Vocabulary]
) -> DataFrame:
    """Add ``<vocabulary>_<kind>_tokens`` for each vocabulary and each kind of text in ``texts``."""
    counts = (
        vocabulary_token_counts(texts[kind], vocabularies).alias(kind) for kind in texts
    )
    columns = {
        count_column_name(v, kind): f"{kind}.{v.name}"
        for v in vocabularies
        for kind in texts
    }
    return _with_struct_fields(df, struct(*counts), columns)


def _with_struct_fields(
    df: DataFrame, counts: Column, fields: Mapping[str, str]
) -> DataFrame:
    """Evaluate a struct of Python UDF counts once and add its fields as columns."""
    columns = {name: col(f"_counts.{field}") for name, field in fields.items()}
    return (
        df.withColumn("_counts", evaluate_once(counts))
        .withColumns(columns)
        .drop("_counts")
    )


def with_body_counts(
    articles: DataFrame, vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES
) -> DataFrame:
    """Add token counts for the concatenated ``article_text``, including markup."""
    return with_token_counts(
        articles, {"text": join_sentences("article_text")}, vocabularies
    )


def count_articles(
    articles: DataFrame, vocabularies: Sequence[Vocabulary] = BUDGET_VOCABULARIES
) -> DataFrame:
    """Prepare articles for selection by cleaning headings and adding body token counts."""
    return with_body_counts(clean_headings(articles), vocabularies)


def with_text_and_summary_counts(
    df: DataFrame,
    text_column: str,
    summary_column: str,
    vocabularies: Sequence[Vocabulary],
) -> DataFrame:
    """Normalise the text and summary columns and add token counts for both."""
    texts = {"text": text_column, "summary": summary_column}
    return with_token_counts(normalise_texts(df, *texts.values()), texts, vocabularies)


def with_rule_counts(
    df: DataFrame, text: Column | str, rules: Mapping[str, TokenRule] = TOKEN_RULES
) -> DataFrame:
    """Add ``<rule>_tokens`` for each named rule. No vocabulary is required."""
    columns = {f"{rule}_tokens": rule for rule in rules}
    return _with_struct_fields(df, rule_token_counts(text, rules), columns)


def markup_savings(
    articles: DataFrame, budget: int, vocabulary: Vocabulary = LED
) -> DataFrame:
    """Count body tokens with and without markup, flagging rows that cleaning brings within budget."""
    bodies = {
        "raw": join_sentences("article_text"),
        "clean": join_sentences(clean_sentences("article_text")),
    }
    raw_tokens, clean_tokens = (
        col(count_column_name(vocabulary, kind)) for kind in bodies
    )
    return with_token_counts(articles, bodies, [vocabulary]).select(
        "article_id",
        raw_tokens.alias("raw_tokens"),
        clean_tokens.alias("clean_tokens"),
        ((raw_tokens > budget) & (clean_tokens <= budget)).alias("newly_fits"),
    )
