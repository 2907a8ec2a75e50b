"""Check column expressions against plain Python equivalents on adversarial strings."""

import random
import re
import sys
import time

import pytest
from pyspark.sql.functions import col

from articlemill.functions.hashing import is_in_sample_fraction, random_key
from articlemill.functions.markup import (
    remove_markup,
    remove_nested_markup,
    strip_sentence_tags,
)
from articlemill.functions.text import (
    CLEAN_HEADING_TOKENIZER,
)
from articlemill.functions.tokens import rule_token_counts
from tests import awkward

MARKUP_PIECES = [
    "<",
    "S",
    ">",
    "/",
    " ",
    "@x",
    "cite",
    "math",
    "7",
    "٣",
    "<S>",
    "</S>",
    "@xcite",
]


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def random_texts(fragments, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def test_markup_examples(spark):
    examples = {
        "<S> a @xcite b @xmath12 . </S>": "a b .",
        "<S<S>>": "<S>",
        "@xmath and @xmath٣": "@xmath and",
        "<s> @XCITE\xa0@xcite": "<s> @XCITE\xa0",
        None: None,
    }
    assert evaluate(spark, remove_markup, examples) == list(examples.values())


def test_math_placeholders_accept_any_unicode_decimal_digit(spark):
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    assert evaluate(spark, remove_markup, [f"@xmath{digits}²"]) == ["²"]


def test_strips_sentence_tags_in_single_pass(spark):
    texts = ["<S> a @xcite </S>", "<<S>S>", "<s>"]
    assert evaluate(spark, strip_sentence_tags, texts) == [" a @xcite ", "<S>", "<s>"]


def test_rule_token_counts_equal_regex_match_counts(spark):
    patterns = (r"[A-Za-z0-9]+|[^A-Za-z0-9 \t\r\n]", r"[^ \t\r\n]+", r"[A-Za-z]+")
    texts = [None, "".join(map(chr, range(300))), *random_texts(awkward.FRAGMENTS)]
    expected = [
        [len(re.findall(pattern, text or "")) for pattern in patterns] for text in texts
    ]
    assert list(map(list, evaluate(spark, rule_token_counts, texts))) == expected


@pytest.mark.parametrize("rule, prepare", [(CLEAN_HEADING_TOKENIZER, str)])
def test_whole_word_matching_handles_special_characters(spark, rule, prepare):
    keywords = ["", "a", "a b", "a.b", "a/b", "a+", "ab", "k", "é", "$", "\\e", "𝓜"]
    texts = random_texts(
        [*keywords, " ", " ", "\xa0", ".", "A", "É", "\N{KELVIN SIGN}", "\\E"]
    )
    expected = [set(prepare(text).lower().split()) & set(keywords) for text in texts]
    found = evaluate(spark, lambda heading: rule.find(heading, keywords), texts)
    assert list(map(sorted, found)) == list(map(sorted, expected))
    matched = evaluate(spark, lambda heading: rule.has_any(heading, keywords), texts)
    assert matched == list(map(bool, expected))


def test_headings_split_exactly_on_unicode_whitespace(spark):
    text = "x".join(chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000)
    [words] = evaluate(spark, CLEAN_HEADING_TOKENIZER.words, [text])
    assert list(map(len, words)) == list(map(len, text.lower().split()))


@pytest.mark.parametrize("share", [0, 0.1, 0.8, 1])
def test_hash_sampling_selects_expected_fraction(spark, share):
    sampled_count = (
        spark.range(20_000)
        .filter(is_in_sample_fraction(random_key(3, "id"), share))
        .count()
    )
    assert sampled_count / 20_000 == pytest.approx(share, abs=0.01)


def test_nested_markup_removal_avoids_extra_passes_on_long_sentence(spark):
    df = spark.createDataFrame([("a < b @xcite , " * 70_000,)], "sentence string")
    start_time = time.perf_counter()
    cleaned = df.select(remove_nested_markup(col("sentence"))).collect()[0][0]
    assert (cleaned.text, cleaned.repeats) == ("a < b , " * 70_000, 1)
    assert time.perf_counter() - start_time < 20
