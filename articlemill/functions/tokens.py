"""Column expressions for vocabulary-based and rule-based token counts."""

import itertools
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, concat_ws, lit, regexp_count
from pyspark.sql.types import IntegerType

from articlemill.functions.lexicon import count_batch, utf8_bytes
from articlemill.functions.unigram import UNIGRAM_COUNTS, count_unigram_batch
from articlemill.functions.vocabulary import Vocabulary, any_of
from articlemill.runtime.session import ship_package
from articlemill.schemas import build_schema

#: Counting needs several times the memory of the texts, so large batches are processed in slices.
#: Excluding its first text, each slice is smaller than this.
_SLICE_BYTES = 2 << 20


class TokenRule(NamedTuple):
    """Define a token as a maximal run of bytes matching ``run``, or one byte matching ``alone``.

    Both are regex character classes over UTF-8 bytes, and neither may match a space.
    """

    run: bytes
    alone: bytes | None = None


#: Rules that need no vocabulary. UTF-8 continuation bytes (0x80 to 0xBF) are not counted.
TOKEN_RULES = {
    "wordpunct": TokenRule(run=rb"[A-Za-z0-9]", alone=rb"[^A-Za-z0-9 \t\r\n\x80-\xbf]"),
    "space": TokenRule(run=rb"[^ \t\r\n]"),
    "word": TokenRule(run=rb"[A-Za-z]"),
}


def vocabulary_token_counts(
    text: Column | str, vocabularies: Sequence[Vocabulary]
) -> Column:
    """Return a struct of token counts per vocabulary, sending the text to Python only once."""
    vocabularies = tuple(vocabularies)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return count_batch(texts, vocabularies)

    return _make_count_udf(
        count_tokens, [vocabulary.name for vocabulary in vocabularies]
    )(text)


def special_token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count occurrences of the vocabulary's special tokens in the text."""
    if not vocabulary.specials:
        return lit(0)
    return coalesce(regexp_count(text, lit(any_of(vocabulary.specials))), lit(0))


def unigram_counts(text: Column | str, file: str | None = None) -> Column:
    """Return a struct of ``UNIGRAM_COUNTS``, using a unigram model file or the fallback model."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return count_unigram_batch(texts, file)

    return _make_count_udf(count_tokens, UNIGRAM_COUNTS)(text)


def rule_token_counts(
    text: Column | str, rules: Mapping[str, TokenRule] = TOKEN_RULES
) -> Column:
    """Return a struct of token counts per named rule. Nulls are treated as empty text.

    ``regexp_count`` gives the same counts, but it allocates a string for every token and is
    several times slower than classifying the bytes of a whole batch.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        content = data.tobytes()
        start_masks = (_token_start_mask(content, rule) for rule in rules.values())
        counts = [
            np.add.reduceat(mask, offsets[:-1], dtype=np.int32) for mask in start_masks
        ]
        return pa.StructArray.from_arrays(counts, list(rules))

    # Prepend a space so that no text is empty and no run continues from the previous text.
    return _make_count_udf(count_tokens, list(rules))(concat_ws("", lit(" "), text))


def _make_count_udf(
    count_fn: Callable[[pa.Array], pa.Array], fields: Sequence[str]
) -> Callable:
    """Build an Arrow UDF that returns a struct of counts, and ship this package to executors."""

    def count_in_slices(texts: pa.Array) -> pa.Array:
        end_offsets = (
            pc.binary_length(texts).fill_null(0).to_numpy().cumsum(dtype=np.int64)
        )
        split_indices = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
        slices = itertools.pairwise([0, *split_indices, len(texts)])
        return pa.concat_arrays([count_fn(texts[start:end]) for start, end in slices])

    ship_package(SparkSession.active())
    return arrow_udf(
        count_in_slices, build_schema(**dict.fromkeys(fields, IntegerType()))
    )


def _token_start_mask(content: bytes, rule: TokenRule) -> np.ndarray:
    in_run = _byte_class_mask(content, rule.run)
    is_run_start = in_run & ~np.roll(in_run, 1)
    return (
        is_run_start | _byte_class_mask(content, rule.alone)
        if rule.alone
        else is_run_start
    )


def _byte_class_mask(content: bytes, byte_class: bytes) -> np.ndarray:
    lookup_table = bytes(
        bool(re.match(byte_class, bytes([value]))) for value in range(256)
    )
    return np.frombuffer(content.translate(lookup_table), bool)
