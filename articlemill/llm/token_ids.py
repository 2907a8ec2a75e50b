"""Load byte-level BPE vocabularies and tokenize text chunks, encoding each distinct word once."""

import base64
import hashlib
import json
import os
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from articlemill.functions.vocabulary import BYTE_LEVEL_PATTERN
from articlemill.llm.texts import Texts, is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

#: Token ids are serialised into binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

#: Larger chunks contain more repeated words, so they benefit more from deduplication.
ENCODING_CHUNK_BYTES = 4 << 20

_MAX_CACHE_BYTES = 80 << 20
_ENTRY_BYTES = 130

#: Lookup table of the last two UTF-8 bytes of each non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_SUFFIX = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _IS_MULTIBYTE_SPACE_SUFFIX[tuple(_space.encode()[-2:])] = True


def tokenizer_path(file: str) -> Path:
    """Resolve a bare file name against ``$TOKENIZER_DIR``; use a path with a directory as is."""
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )


@dataclass(frozen=True)
class ByteVocabulary:
    """Token bytes by id, merge rules (left, right, result) by priority, and special tokens."""

    version: str
    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]

    @classmethod
    def read(cls, file: str) -> "ByteVocabulary":
        """Read a ``tokenizer.json`` file, or a ``.tiktoken`` file, which lists no merges."""
        path = tokenizer_path(file)
        content = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        if path.suffix == ".tiktoken":
            lines = map(bytes.split, content.splitlines())
            tokens_by_id, merges, specials = (
                {int(rank): base64.b64decode(encoded) for encoded, rank in lines},
                [],
                {},
            )
        else:
            tokens_by_id, merges, specials = _parse_definition(json.loads(content))
        return cls(
            version,
            [
                tokens_by_id.get(token_id, b"")
                for token_id in range(max(tokens_by_id) + 1)
            ],
            merges,
            specials,
        )

    @cached_property
    def ranked_encoding(self) -> tiktoken.Encoding:
        """A tiktoken encoding that uses token ids as merge ranks."""
        merged_ids = [merged_id for _, _, merged_id in self.merges]
        if merged_ids != sorted(merged_ids):
            raise ValueError(
                f"the ids of {self.version} are not in the order of its merges"
            )
        special_ids = set(self.specials.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.tokens)
            if token and token_id not in special_ids
        }
        return tiktoken.Encoding(
            self.version,
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.specials,
        )


def _parse_definition(definition: dict) -> tuple[dict, list, dict]:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    unsupported = (
        model.get("type", "BPE") != "BPE"
        or definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(name)
            for name in ("dropout", "ignore_merges", "end_of_word_suffix")
        )
        or any(
            token.get(name)
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        )
        or any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
    )
    if unsupported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    # The file stores printable bytes as is and maps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    vocab = model["vocab"]
    specials = {token["content"]: token["id"] for token in added_tokens}
    ordinary_tokens = (
        (text, token_id) for text, token_id in vocab.items() if text not in specials
    )
    tokens_by_id = {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in ordinary_tokens
    }
    tokens_by_id |= {token_id: text.encode() for text, token_id in specials.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return (
        tokens_by_id,
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
        specials,
    )


class WordEncoder(dict):
    """A text encoder with a memory-bounded cache of token ids per word.

    No token spans a transition from non-whitespace to whitespace, so a text can be split there
    and each word encoded independently. This class encodes the words with tiktoken.
    """

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self._bytes = 0

    def encode_word(self, word: str) -> bytes:
        """Encode a word, including its leading whitespace, as packed token ids."""
        encoding = self.vocabulary.ranked_encoding
        for special_token in self.vocabulary.specials:
            if special_token in word:
                return pack_ids(encoding.encode(word, allowed_special="all"))
        return pack_ids(encoding.encode_ordinary(word))

    def __missing__(self, word: bytes) -> bytes:
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        ids = self[word] = self.encode_word(word.decode(errors="replace"))
        self._bytes += _ENTRY_BYTES + len(word) + len(ids)
        return ids

    def encode(self, column: pa.Array) -> Texts:
        """Encode each text in a column as packed ``ID_TYPE`` ids. Nulls produce no tokens."""
        texts = Texts.of(column)
        boundaries = _word_boundaries(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            list(map(self.__getitem__, distinct_words)), pa.large_binary()
        )
        ids = Texts.of(encoded.take(words.indices))
        return Texts(ids.data, ids.offsets[boundaries.searchsorted(texts.offsets)])


def _word_boundaries(texts: Texts) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace that follows non-whitespace."""
    data = texts.data
    space_mask = is_space(texts.data)
    last_bytes = np.flatnonzero(space_mask[1:] & ~space_mask[:-1])
    non_ascii_ends = last_bytes[data[last_bytes] >= 0x80]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[last_bytes + 1] = True
    is_boundary[non_ascii_ends + 1] = ~_IS_MULTIBYTE_SPACE_SUFFIX[
        data[non_ascii_ends - 1], data[non_ascii_ends]
    ]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids into bytes as ``ID_TYPE`` values."""
    return struct.pack(f"<{len(ids)}I", *ids)
