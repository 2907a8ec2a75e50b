"""Count fingerprints across a corpus and find the duplicate spans in each document.

Each task first pre-aggregates within its own chunk. Duplicates found locally are emitted
immediately, and only one span per fingerprint is shuffled to the fingerprint's bucket. This limits
skew: a passage shared by a third of all documents adds one record per chunk to its bucket, rather
than one per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from articlemill.llm.arrays import merge_intervals, parent_indices, find_runs
from articlemill.llm.parcels import PARCEL_SCHEMA, Exchange, unpack
from articlemill.llm.texts import make_list_array

INTERVALS_SCHEMA = "id long, variant long, starts array<long>, ends array<long>"


class Places(NamedTuple):
    """Document spans, each defined by a document key, a start offset and a length."""

    ids: np.ndarray
    variants: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        keys: pa.RecordBatch,
        rows: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray | int,
    ) -> "Places":
        """Build spans for the given ``rows`` of a batch with ``id`` and ``variant`` columns."""
        ids = keys["id"].to_numpy()[rows]
        variants = keys["variant"].to_numpy()[rows]
        return cls(ids, variants, starts, np.broadcast_to(lengths, len(starts)))

    def take(self, indexer: np.ndarray) -> "Places":
        """Select spans by boolean mask or index array."""
        return Places(*(field[indexer] for field in self))

    def merged(self) -> "Places":
        """Merge the spans into maximal intervals, sorted by document key and start offset."""
        spans = self.take(np.lexsort((self.starts, self.variants, self.ids)))
        run_starts, run_lengths = find_runs(spans.ids, spans.variants)
        ends = spans.starts + spans.lengths
        starts, ends, doc_indices = merge_intervals(
            spans.starts, ends, parent_indices(run_lengths)
        )
        rows = run_starts[doc_indices]
        return Places(spans.ids[rows], spans.variants[rows], starts, ends - starts)


@dataclass(frozen=True)
class RepeatCounter:
    """Find duplicate spans, with ``submit`` as the map side and ``intervals`` as the reduce side.

    With ``keep_first``, a span is a duplicate if its fingerprint also occurs under a smaller id.
    Otherwise, it is a duplicate if its fingerprint occurs anywhere else.
    """

    exchange: Exchange
    keep_first: bool = False

    def submit(
        self, fingerprints: np.ndarray, partition_keys: np.ndarray, spans: Places
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate one chunk's spans and yield packed shuffle records.

        ``partition_keys`` determines the bucket. Using a second hash of the same content
        effectively widens the fingerprint without storing extra bits, and the gain grows with the
        size of the corpus.
        """
        is_duplicate, is_representative = self._count(fingerprints, spans.ids)
        yield self.settle(spans.take(is_duplicate))
        buckets = self.exchange.bucket_of(partition_keys[is_representative])
        yield self.exchange.pack(
            buckets, fingerprints[is_representative], *spans.take(is_representative)
        )

    def settle(self, spans: Places) -> pa.RecordBatch:
        """Pack confirmed duplicates, partitioned by document key into buckets with negative ids."""
        spans = spans.merged()
        return self.exchange.pack(
            ~self.exchange.bucket_of(spans.ids ^ spans.variants), *spans
        )

    def intervals(self, shuffle_records: DataFrame) -> DataFrame:
        """Return one ``INTERVALS_SCHEMA`` row for each document key that has duplicate spans."""

        def find_duplicates(bucket: pa.Table) -> pa.Table:
            if bucket["bucket"][0].as_py() < 0:
                return bucket
            fingerprints, *fields = unpack(bucket, 1 + len(Places._fields))
            spans = Places(*fields)
            return pa.table(
                self.settle(spans.take(self._count(fingerprints, spans.ids)[0]))
            )

        duplicates = self.exchange.deliver(shuffle_records).applyInArrow(
            find_duplicates, PARCEL_SCHEMA
        )
        return self.exchange.deliver(duplicates).applyInArrow(
            _group_intervals_by_document, INTERVALS_SCHEMA
        )

    def _count(
        self, fingerprints: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the duplicates and for one lowest-id representative per fingerprint."""
        order = np.argsort(fingerprints)
        run_starts, run_lengths = find_runs(fingerprints[order])
        ids = ids[order]
        exceeds_min_id = ids > np.minimum.reduceat(ids, run_starts).repeat(run_lengths)
        is_duplicate, is_representative = np.zeros((2, len(ids)), bool)
        is_duplicate[
            order[
                (
                    exceeds_min_id
                    if self.keep_first
                    else (run_lengths > 1).repeat(run_lengths)
                )
            ]
        ] = True
        is_representative[
            np.maximum.reduceat(np.where(exceeds_min_id, -1, order), run_starts)
        ] = True
        return is_duplicate, is_representative


def _group_intervals_by_document(bucket: pa.Table) -> pa.Table:
    spans = Places(*unpack(bucket, len(Places._fields))).merged()
    run_starts, run_lengths = find_runs(spans.ids, spans.variants)
    return pa.table(
        {
            "id": spans.ids[run_starts],
            "variant": spans.variants[run_starts],
            "starts": make_list_array(spans.starts, run_lengths),
            "ends": make_list_array(spans.starts + spans.lengths, run_lengths),
        }
    )
