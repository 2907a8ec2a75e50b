"""Build per-document shingle sets, sorted by ascending document frequency."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from articlemill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    rabin_karp,
    concat_ranges,
    find_runs,
    mix64,
)
from articlemill.llm.frames import Corpus
from articlemill.llm.parcels import PARCEL_SCHEMA, Exchange, group_round_robin, unpack
from articlemill.llm.texts import Texts, Words, make_list_array

_SIGNATURE_SCHEMA = (
    "id long, variant long, rows long, size long, n_shared long, shared array<long>, "
    "prefix array<long>, set_digest binary, group_digest binary"
)


def compute_signatures(corpus: Corpus, width: int, threshold: Fraction) -> DataFrame:
    """Return one signature per document key for a prefix-filtered join at ``threshold``.

    ``size`` is the number of distinct shingles. Shingles unique to one document cannot match, so
    ``shared`` omits them. ``prefix`` holds the shared shingles that fall in the document's prefix.
    If there are none, the document has no candidate matches and both lists are empty. Identical
    sets have the same ``set_digest``, and documents with the same size and prefix have the same
    ``group_digest``.

    Each document shard sends partial counts to the shingle buckets and receives the totals, so
    even a shingle that appears in every document produces only one record per shard.
    """
    exchange = corpus.exchange()
    shingler = _Shingler(width, threshold, exchange)
    shards = group_round_robin(corpus.shards(exchange.buckets), "shard")
    counts = shards.applyInArrow(lambda shard: shingler.count(shard), PARCEL_SCHEMA)
    totals = exchange.deliver(counts).applyInArrow(
        lambda bucket: shingler.total(bucket), PARCEL_SCHEMA
    )
    cogrouped = shards.cogroup(exchange.deliver(totals))
    return cogrouped.applyInArrow(
        lambda shard, shard_totals: shingler.sign(shard, shard_totals),
        _SIGNATURE_SCHEMA,
    )


@dataclass(frozen=True)
class _Shingler:
    width: int
    threshold: Fraction
    exchange: Exchange

    def count(self, shard: pa.Table) -> pa.Table:
        slots = self._slots(self._sets(shard)[1])
        run_starts, counts = find_runs(slots)
        slots = slots[run_starts]
        shard_ids = np.broadcast_to(shard["shard"][0].as_py(), len(run_starts))
        return pa.table(
            self.exchange.pack(slots >> 32, slots & 0xFFFFFFFF, counts, shard_ids)
        )

    def total(self, bucket: pa.Table) -> pa.Table:
        """Sum the counts per hash slot and route totals above 1 back to the source shards."""
        slots, counts, shard_ids = unpack(bucket, 3)
        order = np.argsort(slots)
        run_starts, run_lengths = find_runs(slots[order])
        totals = np.add.reduceat(counts[order], run_starts).repeat(run_lengths)
        order = order[totals > 1]
        totals = totals[totals > 1]
        slots = bucket["bucket"][0].as_py() << 32 | slots[order]
        return pa.table(self.exchange.pack(shard_ids[order], slots, totals))

    def sign(self, shard: pa.Table, totals: pa.Table) -> pa.Table:
        rows, shingles = self._sets(shard)
        frequencies = _lookup_frequencies(self._slots(shingles), *unpack(totals, 2))
        sizes = np.bincount(rows, minlength=len(shard))
        n_shared = np.bincount(rows[frequencies > 1], minlength=len(shard))
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        n_prefix = np.clip(n_shared - min_overlap + 1, 0, n_shared)
        n_shared[n_prefix == 0] = 0

        shared_indices = np.flatnonzero((frequencies > 1) & (n_prefix > 0)[rows])
        shared_indices = shared_indices[
            np.lexsort(
                (
                    shingles[shared_indices],
                    frequencies[shared_indices],
                    rows[shared_indices],
                )
            )
        ]
        prefix_indices = shared_indices[
            concat_ranges(lengths_to_offsets(n_shared)[:-1], n_prefix)
        ]
        return pa.table(
            {
                **{name: shard[name] for name in ("id", "variant", "rows")},
                "size": sizes,
                "n_shared": n_shared,
                "shared": make_list_array(shingles[shared_indices], n_shared),
                "prefix": make_list_array(shingles[prefix_indices], n_prefix),
                "set_digest": _hash_shingle_sets(rows, shingles, sizes),
                "group_digest": _hash_shingle_sets(
                    rows[prefix_indices], shingles[prefix_indices], sizes
                ),
            }
        )

    def _sets(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of each distinct shingle in each text."""
        words = Words.of(Texts.of(shard["text"]).lower_ascii())
        hashes = words.hashes()
        window_starts, counts = words.windows(self.width)
        short_rows = np.flatnonzero((words.counts > 0) & (counts == 0))
        short_lengths = words.counts[short_rows]
        position_hashes = mix64(
            concat_ranges(np.ones_like(short_lengths), short_lengths)
        )
        salted_hashes = mix64(
            hashes[concat_ranges(words.offsets[short_rows], short_lengths)]
            ^ position_hashes
        )
        short_text_hashes = np.add.reduceat(
            salted_hashes, lengths_to_offsets(short_lengths)[:-1]
        )
        shingles = np.concatenate(
            [rabin_karp(hashes, self.width)[window_starts], short_text_hashes]
        )
        rows = np.concatenate([parent_indices(counts), short_rows])
        shingles = shingles.view(np.int64)
        order = np.argsort(shingles + rows)
        rows, shingles = rows[order], shingles[order]
        run_starts, _ = find_runs(rows, shingles)
        return rows[run_starts], shingles[run_starts]

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        """Map shingles to hash slots for counting: a bucket id followed by 32 hash bits.

        The occasional collision overestimates a frequency but never causes a missed pair.
        """
        step = np.uint64((1 << 32) // self.exchange.buckets + 1)
        return (shingles.view(np.uint64) // step).view(np.int64)


def _lookup_frequencies(
    query_slots: np.ndarray, slots: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    if not len(slots):
        return np.ones_like(query_slots)
    order = np.argsort(slots)
    candidates = order.take(slots[order].searchsorted(query_slots), mode="clip")
    return np.where(slots[candidates] == query_slots, totals[candidates], 1)


def _hash_shingle_sets(
    rows: np.ndarray, shingles: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Compute an order-independent 128-bit digest of each row's set size and shingles."""
    halves = np.stack([mix64(sizes)] * 2)
    for half in halves:
        shingles = mix64(shingles)
        np.add.at(half, rows, shingles)
    return Texts(
        halves.T.ravel().view(np.uint8), 16 * np.arange(len(sizes) + 1)
    ).to_arrow()
