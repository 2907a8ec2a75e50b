"""Store text batches in one byte buffer and split them into words without per-item objects."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from articlemill.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

#: Bytes of text that a task processes at a time. A longer text gets its own chunk.
CHUNK_BYTES = 2 << 20


class Texts(NamedTuple):
    """A batch of texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        size = len(self.offsets) - 1
        return pa.Array.from_buffers(pa.large_binary(), size, buffers).cast(pa.binary())

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges of ``data``, which may overlap, into an Arrow binary array."""
        raw = memoryview(self.data)
        bounds = zip(starts.tolist(), ends.tolist())
        return pa.array(
            [raw[start:end].tobytes() for start, end in bounds], pa.binary()
        )

    def lower_ascii(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) << 5), self.offsets)


class Words(NamedTuple):
    """The byte spans of words delimited by ASCII whitespace.

    ``starts`` and ``ends`` index into the text buffer. The words of text ``i`` run from
    ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split all texts into words."""
        in_word = ~is_space(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1 : len(in_word)])
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a boolean mask over all words."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.texts.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each sliding window and the window count per text.

        Windows never cross text boundaries.
        """
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    block_sizes = np.minimum(lengths[long_ranges].repeat(tail_counts) - tail_offsets, 8)
    tail_blocks = (
        blocks[starts[long_ranges].repeat(tail_counts) + tail_offsets]
        & LOW_BYTE_MASKS[block_sizes]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(tail_offsets)), lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes + lengths.view(np.uint64)


def chunk_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that split a text column into chunks of about ``max_bytes``."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold about ``CHUNK_BYTES`` in ``column``."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column]):
            yield batch[row_slice]


def make_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-row lengths of a list column, treating nulls as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(), lengths


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
