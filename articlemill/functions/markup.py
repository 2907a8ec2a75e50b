"""Remove sentence tags and placeholders for citations and formulas."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    lit,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from articlemill.functions.text import count_occurrences

#: A Unicode decimal digit. The Kawi, Tangsa and Nag Mundari digits are newer than Java 17.
_DIGIT = r"[\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}]"

#: Patterns removed from a sentence, in order: markup with its adjacent space, then bare markup.
#: The passes cannot be merged into one pattern, because a removal can create a later match.
MARKUP_PATTERNS = (
    "<S> ",
    " </S>",
    " @xcite",
    f" @xmath{_DIGIT}+",
    "<S>",
    "</S>",
    "@xcite",
    f"@xmath{_DIGIT}+",
)

_ANY_MARKUP = f"</?S>|@xcite|@xmath{_DIGIT}"


def strip_sentence_tags(text: Column | str) -> Column:
    """Remove ``<S>`` and ``</S>`` in one pass, preserving spaces and placeholders.

    Closing tags are first normalised to ``<S>``, so a literal replace avoids a slower regex.
    """
    return replace(replace(text, lit("</S>"), lit("<S>")), lit("<S>"))


def _remove_literal(text: Column, markup: str) -> Column:
    if _DIGIT in markup:
        return regexp_replace(text, markup, "")
    return replace(text, lit(markup))


def _may_contain_markup(text: Column) -> Column:
    """Cheap pre-check that lets most body sentences skip all eight removal passes."""
    return text.contains("S>") | text.contains("@x")


def holds_markup(text: Column) -> Column:
    """Return whether the text contains a tag or a placeholder."""
    return _may_contain_markup(text) & text.rlike(_ANY_MARKUP)


def remove_markup(sentence: Column) -> Column:
    """Remove markup from a sentence with one pass for each of ``MARKUP_PATTERNS``."""
    cleaned = reduce(_remove_literal, MARKUP_PATTERNS, sentence)
    return when(_may_contain_markup(sentence), cleaned).otherwise(sentence)


def clean_sentences(sentences: Column | str) -> Column:
    """Apply ``remove_markup`` to each array element, preserving size, order and nulls."""
    return transform(sentences, remove_markup)


def remove_nested_markup(sentence: Column) -> Column:
    """Apply ``remove_markup`` until the text stops changing; return ``struct(text, repeats)``.

    Each iteration that changes the sentence removes a ``<`` or an ``@``, so the count of these
    characters bounds the loop and any nesting depth is handled in one scan. Once the sentence is
    clean, the remaining iterations short-circuit.
    """

    def make_state(text: Column, repeats: Column, done: bool) -> Column:
        return struct(
            text.alias("text"), repeats.alias("repeats"), lit(done).alias("done")
        )

    def update_state(acc: Column, _: Column) -> Column:
        cleaned = make_state(remove_markup(acc.text), acc.repeats + 1, False)
        return (
            when(acc.done, acc)
            .when(holds_markup(acc.text), cleaned)
            .otherwise(make_state(acc.text, acc.repeats, True))
        )

    iterations = array_repeat(
        lit(0), count_occurrences(sentence, "<") + count_occurrences(sentence, "@")
    )
    initial_state = make_state(sentence, lit(0), False)
    return aggregate(
        iterations, initial_state, update_state, lambda acc: acc.dropFields("done")
    )
