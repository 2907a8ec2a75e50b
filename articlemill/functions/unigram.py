"""Count total and unknown tokens with a unigram tokenizer."""

import functools
import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from articlemill.functions.lexicon import BatchWords
from articlemill.functions.vocabulary import (
    PEGASUS_X,
    locate,
    open_json,
    open_sentencepiece,
)

#: Field names of the result struct.
UNIGRAM_COUNTS = ("text_tokens", "unknown_tokens")

_NUM_EOS_TOKENS = 1
_SPACE_MARKER = "▁"

#: Unicode whitespace (Python's, excluding the four information separators) or the space marker.
_WORD_BREAK = re.compile(rf"[^\S\x1c-\x1f]|{_SPACE_MARKER}")

#: Ids below this are control and byte pieces.
_FIRST_PIECE_ID = 259

#: Added to every piece's cost, so that ties go to the segmentation with fewer pieces.
_TIE_BREAK = 2**-26


class _FallbackUnigramModel:
    """Unigram model built from the default SentencePiece pieces, used when no file is given.

    A piece's cost is the bit length of its id, so frequent pieces are cheap. Text is normalised to
    NFKC and split on whitespace; each word is prefixed with the space marker and segmented at
    minimum cost. A run of out-of-vocabulary characters counts as one unknown token.
    """

    def __init__(self):
        from tokenizers.models import Unigram

        sp_model = open_sentencepiece(locate(PEGASUS_X.file))
        pieces = {
            sp_model.id_to_piece(n): n for n in range(_FIRST_PIECE_ID, len(sp_model))
        }
        scores = [(piece, -n.bit_length() - _TIE_BREAK) for piece, n in pieces.items()]
        self._model = Unigram(scores, None, False)
        self._unknown = re.compile(
            f"[^{re.escape(''.join(sorted(set(''.join(pieces)))))}]+"
        )

    def tokens(self, texts: list[str]) -> list[int]:
        return [
            sum(len(self._model.tokenize(part)) + 1 for word in words for part in word)
            - len(words)
            for words in map(self._known_parts, texts)
        ]

    def unknown_tokens(self, texts: list[str]) -> list[int]:
        return [
            sum(map(len, words)) - len(words) for words in map(self._known_parts, texts)
        ]

    def _known_parts(self, text: str) -> list[list[str]]:
        """Split the text into words, then split each word on its unknown tokens."""
        words = _WORD_BREAK.split(unicodedata.normalize("NFKC", text))
        return [self._unknown.split(_SPACE_MARKER + word) for word in words if word]


_get_fallback_model = functools.cache(_FallbackUnigramModel)


@functools.cache
def _load_encoder(file: str) -> tuple[Callable[[str], list[int]], int]:
    """Load a SentencePiece or ``tokenizers`` file and return its encoder and unknown token id."""
    if file.endswith(".model"):
        model = open_sentencepiece(locate(file))
        return model.encode, model.unk_id()
    model = open_json(locate(file))
    unknown_id = json.loads(model.to_str())["model"].get("unk_id")
    return lambda text: model.encode(text, add_special_tokens=False).ids, unknown_id


def count_unigram_batch(texts: pa.Array, file: str | None = None) -> pa.StructArray:
    """Compute ``UNIGRAM_COUNTS`` per text, including one EOS token. Nulls are treated as empty.

    Pieces, scores and normalisation come from ``file`` if given, otherwise from the fallback model.
    """
    texts = texts.fill_null("")
    if file is None:
        words = BatchWords(texts)
        n_tokens = words.sums(_get_fallback_model().tokens)
        n_unknown = words.sums(_get_fallback_model().unknown_tokens)
    else:
        encode, unknown_id = _load_encoder(file)
        counts = [
            (len(ids), ids.count(unknown_id)) for ids in map(encode, texts.to_pylist())
        ]
        n_tokens, n_unknown = np.array(counts, np.int32).reshape(-1, 2).T
    return pa.StructArray.from_arrays(
        [n_tokens + _NUM_EOS_TOKENS, n_unknown], UNIGRAM_COUNTS
    )
