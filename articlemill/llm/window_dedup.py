"""Deduplicate passages across documents by hashing word windows, keeping the earliest document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from articlemill.llm.arrays import (
    HASH_BASES,
    interval_mask,
    merge_intervals,
    lengths_to_offsets,
    parent_indices,
    rabin_karp,
    concat_ranges,
)
from articlemill.llm.frames import Corpus, compute_columns, field_names, store
from articlemill.llm.parcels import PARCEL_SCHEMA
from articlemill.llm.repeats import Places, RepeatCounter
from articlemill.llm.texts import (
    Texts,
    Words,
    iter_chunks,
    flatten,
    hash_ranges,
    make_list_array,
    make_struct_array,
)

_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Each window gets a Rabin-Karp hash and is shuffled by it. Windows outside the first document
    with their hash are merged into maximal intervals. Matching uses the original text, not the
    text left after removal. A false match requires both the 64-bit hash and the bucket to
    collide, which is expected about once in several hundred TB of text.

    Adds the following columns, replacing any with the same name; other columns pass through:

    * ``n_words``: the number of words, split on ASCII whitespace and compared without normalisation
    * ``n_removed``, ``removed``: the number of removed words and their intervals (end exclusive)
    * ``kept_text``: the remaining words, joined by single spaces

    Every row is returned. A null text has no words, and texts are never truncated. Rows with the
    same id, including duplicate rows, are never deduplicated against each other. Null ids sort
    last. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    corpus = Corpus.of(docs)
    counter = RepeatCounter(corpus.exchange(), keep_first=True)

    def submit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(Texts.of(chunk["text"]))
            window_starts, counts = words.windows(window)
            rows, hashes = parent_indices(counts), words.hashes()
            fingerprints, partition_hashes = (
                rabin_karp(hashes, window, base)[window_starts] for base in HASH_BASES
            )
            positions = Places.of(chunk, rows, window_starts - words.offsets[rows], 1)
            yield from counter.submit(fingerprints, partition_hashes, positions)

    repeats = store(
        counter.intervals(
            corpus.ordered_texts().mapInArrow(submit_windows, PARCEL_SCHEMA)
        )
    )
    inputs = col("row.text").cast("string"), col("starts"), col("ends")
    result = compute_columns(
        lambda: partial(_remove_word_spans, window), _RESULT_SCHEMA, *inputs
    )
    return corpus.beside(repeats, field_names(_RESULT_SCHEMA)).select("row.*", result)


def _remove_word_spans(
    window: int, column: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.StructArray:
    words = Words.of(Texts.of(column))
    rows, window_starts = _find_all_occurrences(words, window, starts, ends)
    starts, ends, rows = merge_intervals(window_starts, window_starts + window, rows)
    row_offsets = words.offsets[rows]
    n_removed = np.bincount(rows, ends - starts, len(column)).astype(np.int64)
    keep_mask = ~interval_mask(
        starts + row_offsets, ends + row_offsets, len(words.starts)
    )
    return make_struct_array(
        n_words=words.counts,
        n_removed=n_removed,
        removed=make_list_array(
            make_struct_array(start=starts, end=ends),
            np.bincount(rows, minlength=len(column)),
        ),
        kept_text=_join_words(words, keep_mask, words.counts - n_removed).view(
            pa.string()
        ),
    )


def _find_all_occurrences(
    words: Words, window: int, starts: pa.Array, ends: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and first word index of every window matching a reported one in its row.

    A window that occurs several times in a document may have been reported at only one position.
    """
    (starts, n_intervals), (ends, _) = flatten(starts), flatten(ends)
    counts = np.where(n_intervals > 0, words.counts, 0)
    word_indices = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    hashes = hash_ranges(
        words.texts.data, words.starts[word_indices], words.ends[word_indices]
    )
    fingerprints = rabin_karp(hashes, window).view(np.int64)
    rows = parent_indices(counts)
    fingerprints += rows[: len(fingerprints)]
    reported = fingerprints[
        concat_ranges(starts + offsets[:-1].repeat(n_intervals), ends - starts)
    ]
    window_starts = concat_ranges(offsets[:-1], np.maximum(counts - window + 1, 0))
    is_match = pc.is_in(fingerprints[window_starts], pa.array(reported)).to_numpy(
        zero_copy_only=False
    )
    window_starts = window_starts[is_match]
    return rows[window_starts], window_starts - offsets[rows[window_starts]]


def _join_words(words: Words, keep_mask: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join the words selected by ``keep_mask`` with spaces, given their ``counts`` per text."""
    bounds = np.concatenate([[0], np.column_stack([words.starts, words.ends]).ravel()])
    gaps_and_words = Texts(words.texts.data, bounds).to_arrow()
    return pc.binary_join(
        make_list_array(gaps_and_words.take(2 * np.flatnonzero(keep_mask) + 1), counts),
        b" ",
    )
