"""Join sentences and tokenize section headings."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    translate,
    try_element_at,
)

#: Punctuation that blocks heading keyword matches. Slashes, hyphens and apostrophes stay in words.
HEADING_PUNCTUATION = '.,;:!?*&()[]{}|"'

#: Unicode whitespace and the four information separators, for use inside a regex character class.
_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"

_NO_MATCH = "(?!)"


def join_sentences(sentences: Column | str) -> Column:
    """Join an array with single spaces, skipping nulls. A null array yields an empty string."""
    return concat_ws(" ", sentences)


def text_length(text: Column | str) -> Column:
    """Return the text length in code points, or 0 for null."""
    return coalesce(length(text), lit(0))


def count_occurrences(text: Column | str, character: str) -> Column:
    """Return the number of occurrences of an ASCII character in the text, or 0 for null."""
    stripped = replace(text, lit(character))
    return coalesce(octet_length(text) - octet_length(stripped), lit(0))


def replace_punctuation_with_spaces(headings: Column | str) -> Column:
    """Replace each ``HEADING_PUNCTUATION`` character in an array of headings with a space."""
    spaces = " " * len(HEADING_PUNCTUATION)
    return transform(
        headings, lambda heading: translate(heading, HEADING_PUNCTUATION, spaces)
    )


@dataclass(frozen=True)
class HeadingTokenizer:
    """Split headings into lowercase words on whitespace and ``punctuation``.

    Each method takes a column with one heading or an array of headings. Null yields no words.
    """

    punctuation: str = ""

    def words(self, headings: Column | str) -> Column:
        """Return all words in order."""
        return regexp_extract_all(self._text(headings), lit(f"{self._letter}+"), 0)

    def find(self, headings: Column | str, keywords: Iterable[str]) -> Column:
        """Return the distinct ``keywords`` found in the headings."""
        pattern = lit(self._whole_word_pattern(keywords))
        return array_distinct(regexp_extract_all(self._text(headings), pattern, 0))

    def last(self, headings: Column | str, keywords: Iterable[str]) -> Column:
        """Return the last keyword match, or null if there is none."""
        pattern = lit(self._whole_word_pattern(keywords))
        return try_element_at(
            regexp_extract_all(self._text(headings), pattern, 0), lit(-1)
        )

    def has_any(self, headings: Column | str, keywords: Iterable[str]) -> Column:
        """Return whether any keyword occurs. Stops at the first match without building an array."""
        return self._text(headings).rlike(self._whole_word_pattern(keywords))

    @staticmethod
    def _text(headings: Column | str) -> Column:
        return lower(join_sentences(headings))

    @property
    def _letter(self) -> str:
        return f"[^{_WHITESPACE}{re.escape(self.punctuation)}]"

    def _is_word(self, text: str) -> bool:
        return text.split() == [text] and set(text).isdisjoint(self.punctuation)

    def _whole_word_pattern(self, keywords: Iterable[str]) -> str:
        choices = "|".join(re.escape(word) for word in keywords if self._is_word(word))
        return (
            f"(?<!{self._letter})(?:{choices})(?!{self._letter})"
            if choices
            else _NO_MATCH
        )


#: Tokenizers for cleaned headings (punctuation replaced with spaces) and for raw headings.
CLEAN_HEADING_TOKENIZER = HeadingTokenizer()
RAW_HEADING_TOKENIZER = HeadingTokenizer(HEADING_PUNCTUATION)


def normalise_heading(heading: Column | str) -> Column:
    """Lowercase a heading, strip its punctuation and join its words with single spaces."""
    return array_join(RAW_HEADING_TOKENIZER.words(heading), " ")
