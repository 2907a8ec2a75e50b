"""Text statistics and the features derived from them for the document quality model."""

import string
from typing import NamedTuple

import numpy as np

from articlemill.llm.arrays import parent_indices, rabin_karp, find_runs
from articlemill.llm.texts import Texts, Words, hash_ranges

#: Each feature's allowed effect on the score: increasing (1), decreasing (-1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "words": 1,
    "word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "stops_per_word": 0,
    "letter_share": 1,
    "capital_share": -1,
    "digit_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
}

#: Byte classes to count. A non-ASCII character counts as a letter through its UTF-8 lead byte.
_BYTE_CLASSES = {
    "space": string.whitespace.encode(),
    "small": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "stop": b".,;:?",
    "exclamation": b"!",
    "continuation": bytes(range(0x80, 0xC0)),
    "other": b"",
}
_BYTE_CLASS_LOOKUP = np.full(256, len(_BYTE_CLASSES) - 1)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _number

_NGRAM_SIZE = 3


class TextCounts(NamedTuple):
    """Per-text counts of words, word code points, symbols, duplicate lines and repeated words."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def extract_features(texts: Texts) -> tuple[TextCounts, np.ndarray]:
    """Return per-text counts and a feature matrix in ``MONOTONE_CONSTRAINTS`` column order."""
    words = Words.of(texts)
    byte_counts = _count_bytes(texts)
    n_lines, n_dup_lines = _count_lines(words)
    word_chars = texts.lengths - byte_counts["space"] - byte_counts["continuation"]
    counts = TextCounts(
        words.counts,
        word_chars,
        byte_counts["symbol"],
        n_dup_lines,
        _count_repeated_ngram_words(words),
    )
    ratios = {
        "words": (counts.n_words, 1),
        "word_length": (word_chars, counts.n_words),
        "words_per_line": (counts.n_words, n_lines),
        "short_word_share": (
            words.tally(words.ends - words.starts <= 3),
            counts.n_words,
        ),
        "stops_per_word": (byte_counts["stop"], counts.n_words),
        "letter_share": (byte_counts["small"] + byte_counts["capital"], word_chars),
        "capital_share": (byte_counts["capital"], word_chars),
        "digit_share": (byte_counts["digit"], word_chars),
        "symbols_per_word": (counts.n_symbols, counts.n_words),
        "exclamations_per_word": (byte_counts["exclamation"], counts.n_words),
        "repeated_line_share": (n_dup_lines, n_lines),
        "repeated_word_share": (counts.n_repeat_words, counts.n_words),
    }
    features = [
        ratios[name][0] / np.maximum(ratios[name][1], 1)
        for name in MONOTONE_CONSTRAINTS
    ]
    return counts, np.column_stack(features)


def _count_bytes(texts: Texts) -> dict[str, np.ndarray]:
    n_bins = len(texts.lengths) * len(_BYTE_CLASSES)
    bins = _BYTE_CLASS_LOOKUP.take(texts.data)
    bins += np.arange(0, n_bins, len(_BYTE_CLASSES)).repeat(texts.lengths)
    return dict(
        zip(
            _BYTE_CLASSES,
            np.bincount(bins, minlength=n_bins).reshape(-1, len(_BYTE_CLASSES)).T,
        )
    )


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    data, offsets = words.texts
    starts = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
    has_word = np.diff(words.starts.searchsorted(starts)) > 0
    starts, ends = starts[:-1][has_word], starts[1:][has_word]
    hashes = hash_ranges(data, starts, ends - (data[ends - 1] == ord("\n")))
    rows = offsets.searchsorted(starts, "right") - 1
    run_starts, _ = find_runs(rows, hashes[np.lexsort((hashes, rows))])
    n_lines = np.bincount(rows, minlength=len(offsets) - 1)
    return n_lines, n_lines - np.bincount(rows[run_starts], minlength=len(n_lines))


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    window_starts, counts = words.windows(_NGRAM_SIZE)
    ngram_hashes = rabin_karp(words.hashes(), _NGRAM_SIZE)[window_starts].view(
        np.int64
    ) + parent_indices(counts)
    order = np.argsort(ngram_hashes)
    _, run_lengths = find_runs(ngram_hashes[order])
    repeated_starts = window_starts[order[(run_lengths > 1).repeat(run_lengths)]]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(_NGRAM_SIZE):
        is_repeated[repeated_starts + offset] = True
    return words.tally(is_repeated)
