"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from articlemill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
)
from articlemill.llm.frames import Corpus, text_column
from articlemill.llm.parcels import bucket_of, group_round_robin
from articlemill.llm.texts import Texts, chunk_slices
from articlemill.llm.token_ids import (
    DEFAULT_TOKENIZER,
    ENCODING_CHUNK_BYTES,
    ID_TYPE,
    ByteVocabulary,
    WordEncoder,
)

_TOKENIZED_PIECE_SCHEMA = (
    "group int, lot long, doc_id long, start long, doc_tokens long, token_ids binary"
)
_PACKED_PIECE_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


class TournamentTree:
    """Tracks remaining bin capacity. Each internal node stores the maximum in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough capacity and return that bin's index."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        leaf = node
        remaining[leaf] -= size
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return leaf - self._leaves


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, placing the largest first and breaking ties by input order."""
    tree = TournamentTree(len(sizes), capacity)
    order = np.argsort(-sizes, kind="stable")
    bins = np.empty(len(sizes), np.int64)
    bins[order] = [tree.place(size) for size in sizes[order].tolist()]
    return bins


@dataclass(frozen=True)
class PackingConfig:
    """Sequence layout and partitioning settings."""

    capacity: int = 1024
    #: Token id appended to every document.
    separator: int = 0
    #: Gaps of at least this many tokens are filled by splitting the least-filled sequences. If
    #: ``None``, only documents longer than a sequence are split.
    min_gap: int | None = 16
    #: Approximate bytes of text per packing group. Larger groups need slightly less padding.
    group_bytes: int = 8 << 20
    seed: int = 42


def pack_documents(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and split documents, assigning each piece to a position in a sequence.

    Each document is split into sequence-length pieces plus a remainder. Pieces are randomly
    assigned to groups of bounded size, regardless of source or document, and each group is packed
    independently using first-fit decreasing.

    Returns one row per piece, with only these columns: ``doc_id``, ``start`` (token offset within
    the document), ``length``, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` (contiguous from 0).

    Every token is in exactly one piece. Null or empty text yields only the separator. Each row is
    treated as a document, including duplicates and rows with null ids. Empty input yields empty
    output. If ids are unique, the result is deterministic for the given rows and seed.
    """
    if packing.capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {packing.capacity}")
    corpus = Corpus.of(docs)
    vocabulary = ByteVocabulary.read(tokenizer)
    n_groups = corpus.portions(packing.group_bytes)
    # Use the smallest dtype that fits the token ids to reduce shuffle size.
    token_dtype = np.min_scalar_type(max(len(vocabulary.tokens), packing.separator))
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary_bc.value)
        for batch in batches:
            for chunk in chunk_slices(batch["text"], ENCODING_CHUNK_BYTES):
                yield _tokenize_and_split(
                    batch[chunk], encoder, packing, n_groups, token_dtype
                )

    pieces = group_round_robin(
        _with_random_keys(corpus, packing.seed).mapInArrow(
            tokenize_partition, _TOKENIZED_PIECE_SCHEMA
        ),
        "group",
    )
    return pieces.applyInArrow(
        lambda group: _pack_group(group, packing, token_dtype), _PACKED_PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, padding: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``piece_lengths`` and ``token_ids`` per sequence.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "length", "token_ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_token_hex = lit(np.array(padding, ID_TYPE).tobytes().hex())
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.length").alias("piece_lengths"),
        concat(token_ids, unhex(repeat(pad_token_hex, pad_length.cast("int")))).alias(
            "token_ids"
        ),
    )


def _with_random_keys(corpus: Corpus, seed: int) -> DataFrame:
    """Assign each row a pseudorandom key (``lot``) that is stable across task retries."""
    docs = corpus.docs.select(*corpus.key(), col("doc_id").cast("long"), text_column())
    hash_cols = [lit(seed), col("id")]
    if not corpus.has_unique_ids:
        docs = docs.sortWithinPartitions("id", "variant")
        hash_cols.append(monotonically_increasing_id())
    return docs.select(xxhash64(*hash_cols).alias("lot"), "doc_id", "text")


def _tokenize_and_split(
    docs: pa.RecordBatch,
    encoder: WordEncoder,
    packing: PackingConfig,
    n_groups: int,
    token_dtype: np.dtype,
) -> pa.RecordBatch:
    encoded = encoder.encode(docs["text"])
    ends = encoded.offsets[1:] // ID_TYPE.itemsize
    token_ids = np.insert(
        encoded.data.view(ID_TYPE).astype(token_dtype), ends, packing.separator
    )
    doc_tokens = encoded.lengths // ID_TYPE.itemsize + 1
    n_pieces = -(-doc_tokens // packing.capacity)
    rows = parent_indices(n_pieces)
    starts = packing.capacity * concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(doc_tokens[rows] - starts, packing.capacity)
    random_keys = mix64(docs["lot"].to_numpy()[rows] + starts).view(np.int64)
    return pa.record_batch(
        {
            "group": bucket_of(random_keys, n_groups).astype(np.int32),
            "lot": random_keys,
            "doc_id": docs["doc_id"].take(rows),
            "start": starts,
            "doc_tokens": doc_tokens[rows],
            "token_ids": Texts(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths * token_dtype.itemsize),
            ).to_arrow(),
        }
    )


def _pack_group(
    group: pa.Table, packing: PackingConfig, token_dtype: np.dtype
) -> pa.Table:
    group = group.sort_by("lot")
    token_ids = Texts.of(group["token_ids"])
    sizes = token_ids.lengths // token_dtype.itemsize
    bins = first_fit_decreasing(sizes, packing.capacity)
    rows, fragment_starts, lengths, bins = _fill_gaps(sizes, bins, packing)

    bin_order = np.lexsort((-lengths, bins))
    run_starts, run_lengths = find_runs(bins[bin_order])
    group_offsets = lengths_to_offsets(lengths[bin_order])[:-1]
    offsets = np.empty_like(lengths)
    offsets[bin_order] = group_offsets - group_offsets[run_starts].repeat(run_lengths)
    upcast_ids = token_ids.data.view(token_dtype).astype(ID_TYPE).view(np.uint8)
    return pa.table(
        {
            "doc_id": group["doc_id"].take(rows),
            "start": group["start"].to_numpy()[rows] + fragment_starts,
            "length": lengths,
            "token_ids": Texts(
                upcast_ids, lengths_to_offsets(lengths * ID_TYPE.itemsize)
            ).to_arrow(),
            "doc_tokens": group["doc_tokens"].take(rows),
            "sequence_id": group["group"][0].as_py() << 32 | bins,
            "offset": offsets,
        }
    )


def _fill_gaps(
    sizes: np.ndarray, bins: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, ...]:
    """Redistribute as many of the least-filled bins as fit into other bins, largest gap first.

    Returns each fragment's item index, token offset within the item, length and bin index,
    ordered by item.
    """
    bin_loads = np.bincount(bins, sizes).astype(np.int64)
    bins_by_load = np.argsort(bin_loads, kind="stable")
    gaps = packing.capacity - bin_loads[bins_by_load]
    gaps[gaps < (packing.capacity if packing.min_gap is None else packing.min_gap)] = 0
    n_source_bins = np.count_nonzero(
        bin_loads[bins_by_load].cumsum() <= gaps.sum() - gaps.cumsum()
    )
    is_moved = np.isin(bins, bins_by_load[:n_source_bins])
    moved = np.flatnonzero(is_moved)
    unmoved = np.flatnonzero(~is_moved)

    item_starts = lengths_to_offsets(sizes[moved])
    gap_starts = lengths_to_offsets(gaps[n_source_bins:])
    splits = np.union1d(item_starts, gap_starts[gap_starts < item_starts[-1]])
    item, gap = (
        starts.searchsorted(splits[:-1], "right") - 1
        for starts in (item_starts, gap_starts)
    )
    unmoved_fields = unmoved, np.zeros_like(unmoved), sizes[unmoved], bins[unmoved]
    moved_fields = (
        moved[item],
        splits[:-1] - item_starts[item],
        np.diff(splits),
        bins_by_load[n_source_bins + gap],
    )
    fragments = [np.concatenate(pair) for pair in zip(unmoved_fields, moved_fields)]
    order = np.argsort(fragments[0], kind="stable")
    return tuple(field[order] for field in fragments)
