"""Encode text to byte-level BPE token ids with the backtracking encoder, and decode ids to text.

Results match the ``tokenizers`` library for the same ``tokenizer.json``, without added special
tokens, truncation or padding. A special token in the text maps to a single id and back.
No shuffle is required.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from articlemill.functions.vocabulary import BYTE_LEVEL_PATTERN
from articlemill.llm.arrays import lengths_to_offsets, concat_ranges
from articlemill.llm.backtracking import BacktrackingTables
from articlemill.llm.frames import add_columns, text_column
from articlemill.llm.texts import Texts, make_struct_array
from articlemill.llm.token_ids import (
    DEFAULT_TOKENIZER,
    ID_TYPE,
    ByteVocabulary,
    WordEncoder,
    pack_ids,
)

_ENCODED_SCHEMA = "n_tokens long, token_ids binary"
_DECODED_SCHEMA = "decoded_text string"


class BacktrackingEncoder(WordEncoder):
    """Pre-tokenizes a word like the tokenizer and encodes each distinct piece by backtracking."""

    def __init__(self, vocabulary: ByteVocabulary, backtracker: BacktrackingTables):
        super().__init__(vocabulary)
        self._backtracker = backtracker
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self._exact_splitter = ByteLevel(add_prefix_space=False)

    def encode_word(self, word: str) -> bytes:
        if word in self.vocabulary.specials:
            return pack_ids([self.vocabulary.specials[word]])
        parts = self._specials.split(word)
        if len(parts) == 1:
            parts = self._pieces(word)
        if len(parts) == 1:
            return pack_ids(self._backtracker.encode(word.encode()))
        return b"".join([self[part.encode()] for part in parts if part])

    def _pieces(self, word: str) -> list[str]:
        if word.removeprefix(" ").isalpha():
            return [word]
        if word.isascii() or word.lstrip().isprintable():
            return self._pattern.findall(word)
        # Regex engines classify recently assigned Unicode characters differently.
        return [
            word[start:end]
            for _, (start, end) in self._exact_splitter.pre_tokenize_str(word)
        ]


class Decoder:
    """Decodes ids using a contiguous buffer of token bytes and an offset table."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._table = Texts.of(pa.array([*vocabulary.tokens, b""], pa.binary()))
        self._lengths = self._table.lengths

    def decode(self, encoded: Texts) -> pa.Array:
        """Decode each row of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = np.minimum(encoded.data.view(ID_TYPE), len(self._lengths) - 1)
        lengths = self._lengths[ids]
        data = self._table.data[concat_ranges(self._table.offsets[ids], lengths)]
        texts = Texts(
            data, lengths_to_offsets(lengths)[encoded.offsets // ID_TYPE.itemsize]
        ).to_arrow()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def encode(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, decoded: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers) for ``text``.

    If ``decoded`` is set, also add ``decoded_text`` in the same pass, as ``decode`` would.
    ``tokenizer`` is a path on the driver, or the name of a file in ``$TOKENIZER_DIR``.

    Existing columns with the same names are replaced; other columns pass through. All rows are
    returned regardless of id, including duplicates. Null text is treated as empty, and text is
    never truncated. Empty input produces empty output.
    """
    vocabulary = ByteVocabulary.read(tokenizer)
    tables = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, BacktrackingTables(vocabulary))
    )

    def init_task() -> Callable[[pa.Array], pa.StructArray]:
        encoder = BacktrackingEncoder(*tables.value)
        decoder = Decoder(tables.value[0])

        def encode_chunk(column: pa.Array) -> pa.StructArray:
            ids = encoder.encode(column)
            decoded_fields = {"decoded_text": decoder.decode(ids)} if decoded else {}
            n_tokens = ids.lengths // ID_TYPE.itemsize
            return make_struct_array(
                n_tokens=n_tokens, token_ids=ids.to_arrow(), **decoded_fields
            )

        return encode_chunk

    schema = f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}" if decoded else _ENCODED_SCHEMA
    return add_columns(docs, init_task, schema, text_column())


def decode(df: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Add ``decoded_text`` for the ``token_ids`` produced by ``encode`` or packing.

    Null is treated as empty. Rows and other columns are handled as in ``encode``.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(ByteVocabulary.read(tokenizer))

    def init_task() -> Callable[[pa.Array], pa.StructArray]:
        decoder = Decoder(vocabulary.value)
        return lambda column: make_struct_array(
            decoded_text=decoder.decode(Texts.of(column))
        )

    return add_columns(df, init_task, _DECODED_SCHEMA, col("token_ids"))
