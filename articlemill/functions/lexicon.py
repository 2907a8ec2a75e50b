"""Count tokens in an Arrow batch of texts using cached counts for its distinct words.

Tokenization is the most expensive step of every job. Most subword tokenizers never merge across
the space after a word, so a text's count is the sum of its per-word counts, and a corpus has far
fewer distinct words than total words. Each Python worker tokenizes only the words missing from
its cache; the counts are identical to those from tokenizing the full texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from articlemill.functions.vocabulary import Vocabulary, any_of

#: The cache is cleared once it exceeds this size (about a million words).
_MAX_CACHE_BYTES = 32 << 20

# A space may merge with preceding whitespace or SentencePiece's space marker. A space therefore
# starts a word only after a byte that cannot be the last byte of such a character.
_WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["▁"]
_IS_WORD_END_BYTE = ~np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)

_UNKNOWN = -1

_WordCounter = Callable[[list[str]], np.ndarray]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and text boundary offsets of a batch without nulls."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in a batch, with leading spaces, and the index of each text's first word.

    The split is zero-copy. An empty text yields one empty word.
    """
    data, text_offsets = utf8_bytes(texts)
    is_inner_space = data == ord(" ")
    is_inner_space[text_offsets[text_offsets < len(data)]] = False
    space_offsets = np.flatnonzero(is_inner_space)
    split_offsets = space_offsets[_IS_WORD_END_BYTE[data[space_offsets - 1]]]
    insert_indices = np.searchsorted(split_offsets, text_offsets)
    word_offsets = np.insert(split_offsets, insert_indices, text_offsets)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
    first_word_indices = insert_indices[:-1] + np.arange(len(texts))
    return (
        pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers),
        first_word_indices,
    )


class _WordCountCache:
    """Per-worker cache that assigns ids to words and stores their token counts.

    Words are stored in a single Arrow array, as dict keys would take several times the memory.
    """

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._counts: dict[_WordCounter, np.ndarray] = {}

    def number(self, words: pa.Array) -> np.ndarray:
        """Look up or assign ids for distinct ``words``. The ids are valid until the next call."""
        if (
            sum(array.nbytes for array in (self._words, *self._counts.values()))
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        batch_indices = pc.index_in(self._words, words)
        word_ids = np.full(len(words), _UNKNOWN, np.intp)
        word_ids[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_indices = np.flatnonzero(word_ids == _UNKNOWN)
        word_ids[new_indices] = len(self._words) + np.arange(len(new_indices))
        self._words = pa.concat_arrays([self._words, words.take(new_indices)])
        return word_ids

    def count(
        self, words: pa.Array, word_ids: np.ndarray, counter: _WordCounter
    ) -> np.ndarray:
        """Return the token count of each word, passing only cache misses to ``counter``."""
        cached = self._counts.get(counter, np.empty(0, np.int32))
        cached = np.pad(
            cached, (0, len(self._words) - len(cached)), constant_values=_UNKNOWN
        )
        is_new = cached[word_ids] == _UNKNOWN
        new_words = words.filter(is_new).to_numpy(zero_copy_only=False)
        cached[word_ids[is_new]] = counter(new_words.tolist())
        self._counts[counter] = cached
        return cached[word_ids]


_lexicon = _WordCountCache()


class BatchWords:
    """Dictionary-encoded words of a batch without nulls. Valid until the next one is created."""

    def __init__(self, texts: pa.Array):
        all_words, self._text_starts = _split_words(texts)
        encoded = all_words.dictionary_encode()
        self._words = encoded.dictionary
        self._codes = encoded.indices.to_numpy().astype(np.intp)
        self._numbers = _lexicon.number(self._words)

    def sums(
        self, counter: _WordCounter, first_counter: _WordCounter | None = None
    ) -> np.ndarray:
        """Sum ``counter`` over each text's words, using ``first_counter`` for the first if set."""
        counts = _lexicon.count(self._words, self._numbers, counter).take(self._codes)
        if first_counter:
            codes = self._codes[self._text_starts]
            first_counts = _lexicon.count(
                self._words.take(codes), self._numbers[codes], first_counter
            )
            counts[self._text_starts] = first_counts
        return np.add.reduceat(counts, self._text_starts, dtype=np.int32)


def count_batch(texts: pa.Array, vocabularies: Sequence[Vocabulary]) -> pa.StructArray:
    """Count tokens per text and vocabulary, including BOS/EOS. Nulls are treated as empty text."""
    texts = texts.fill_null("")
    words = BatchWords(texts) if any(v.by_word for v in vocabularies) else None
    columns = [
        pa.array(_count(texts, words, v) + v.marks, pa.int32()) for v in vocabularies
    ]
    return pa.StructArray.from_arrays(columns, [v.name for v in vocabularies])


def _count(
    texts: pa.Array, words: BatchWords | None, vocabulary: Vocabulary
) -> np.ndarray:
    if not vocabulary.by_word:
        return vocabulary.tokenizer().count_texts(texts.to_pylist())
    base_tokenizer = replace(vocabulary, specials=()).tokenizer()
    first_counter = (
        base_tokenizer.count_first_words if base_tokenizer.start_is_special else None
    )
    counts = words.sums(base_tokenizer.count_later_words, first_counter)
    if vocabulary.specials:
        # Special tokens affect how adjacent words are tokenized, so recount those texts in full.
        rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, any_of(vocabulary.specials))
        )
        counts[rows.to_numpy()] = vocabulary.tokenizer().count_texts(
            texts.take(rows).to_pylist()
        )
    return counts
