"""Shuffle large volumes of small integer records, packed into one row per mapper and bucket.

A Spark row takes several times the 12 bytes needed for a hash and a position. A packed row, or
parcel, uses frame-of-reference encoding: each field is stored as an offset from its minimum value,
in as few bytes as possible. Spark shuffles the parcels and groups them by ``bucket``.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from articlemill.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from articlemill.llm.texts import Texts
from articlemill.runtime.session import get_shuffle_partitions

PARCEL_SCHEMA = "bucket int, size long, layout binary, records binary"

#: Maximum parcels per mapper. Beyond this, parcels are so small that a second shuffle is cheaper.
FAN_OUT = 1 << 15

_FIELD_LAYOUT_DTYPE = np.dtype([("least", "<i8"), ("width", "u1")])


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle that routes records to buckets, whose count scales with the corpus.

    If every mapper wrote to every bucket, the parcel count would grow quadratically with corpus
    size and parcels would shrink to single records. With more than ``FAN_OUT`` buckets, records are
    therefore routed to an intermediate bucket in the target range of size ``strides[0]``, repacked
    with records from other mappers, and forwarded to progressively smaller ranges.
    """

    buckets: int
    strides: tuple[int, ...]

    @classmethod
    def over(cls, n_buckets: int) -> "Exchange":
        """Create the exchange with the fewest shuffle stages for ``n_buckets`` buckets."""
        n_stages = next(
            count for count in itertools.count(1) if FAN_OUT**count >= n_buckets
        )
        fan_out = math.ceil(n_buckets ** (1 / n_stages))
        return cls(
            n_buckets,
            tuple(fan_out**remaining for remaining in reversed(range(n_stages))),
        )

    def bucket_of(self, values: np.ndarray) -> np.ndarray:
        """Return the bucket id of each 64-bit value."""
        return bucket_of(values, self.buckets)

    def pack(self, bucket_ids: np.ndarray, *fields: np.ndarray) -> pa.RecordBatch:
        """Pack records destined for ``bucket_ids`` into parcels for the first shuffle stage."""
        return _pack(self.strides[0], bucket_ids, fields)

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels from ``pack`` and group them by destination bucket."""
        for stride in self.strides[1:]:
            parcels = group_round_robin(parcels, "bucket").applyInArrow(
                _make_repacker(stride), PARCEL_SCHEMA
            )
        return group_round_robin(parcels, "bucket")


def group_round_robin(rows: DataFrame, number: str) -> GroupedData:
    """Group by a column of consecutive integers, assigning groups to partitions round-robin.

    Hash partitioning would cause skew, giving some tasks twice as many large groups as others.
    """
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), number
    ).groupBy(number)


def bucket_of(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash 64-bit values uniformly into buckets; equal values map to the same bucket."""
    return (mix64(values) % np.uint64(n_buckets)).view(np.int64)


def unpack(parcels: pa.Table, n_fields: int) -> list[np.ndarray]:
    """Decode the first ``n_fields`` fields of all records in ``parcels`` as int64 arrays."""
    if not len(parcels):
        return list(np.empty((n_fields, 0), np.int64))
    sizes = parcels["size"].to_numpy()
    layouts = (
        Texts.of(parcels["layout"])
        .data.view(_FIELD_LAYOUT_DTYPE)
        .reshape(len(parcels), -1)
    )
    raw_values = sliding_uint64(Texts.of(parcels["records"]).data).view("<i8")
    cursor = lengths_to_offsets(
        layouts["width"].sum(axis=1, dtype=np.int64).repeat(sizes)
    )[:-1]
    fields = []
    for layout in layouts.T[:n_fields]:
        values = layout["least"].repeat(sizes)
        if layout["width"].any():
            values += raw_values[cursor] & LOW_BYTE_MASKS.view(np.int64)[
                layout["width"]
            ].repeat(sizes)
            cursor += layout["width"].repeat(sizes)
        fields.append(values)
    return fields


def _pack(
    stride: int, bucket_ids: np.ndarray, fields: tuple[np.ndarray, ...]
) -> pa.RecordBatch:
    """Build one parcel per bucket range, appending each record's offset to its final bucket."""
    next_hops = bucket_ids
    if stride > 1:
        next_hops = (
            bucket_ids
            - bucket_ids % stride
            + bucket_of(bucket_ids.sum(keepdims=True), stride)
        )
    fits_int16 = np.abs(next_hops).max(initial=0) < 1 << 15
    order = np.argsort(
        next_hops.astype(np.int16) if fits_int16 else next_hops, kind="stable"
    )
    run_starts, sizes = find_runs(next_hops[order])
    layout = np.zeros(len(fields) + 1, _FIELD_LAYOUT_DTYPE)
    encoded_fields = [np.empty((len(order), 0), np.uint8)]
    for index, field in enumerate([*fields, bucket_ids - next_hops]):
        field = field.astype(np.int64, copy=False)
        min_value, max_value = (
            (int(field.min()), int(field.max())) if len(field) else (0, 0)
        )
        width = ((max_value - min_value).bit_length() + 7) // 8
        layout[index] = min_value, width
        if width:
            encoded_fields.append(
                (field[order] - min_value).view(np.uint8).reshape(-1, 8)[:, :width]
            )
    records = np.hstack(encoded_fields)
    return pa.record_batch(
        {
            "bucket": next_hops[order[run_starts]].astype(np.int32),
            "size": sizes,
            "layout": pa.repeat(layout.tobytes(), len(sizes)),
            "records": Texts(
                records.ravel(), lengths_to_offsets(sizes * records.shape[1])
            ).to_arrow(),
        }
    )


def _make_repacker(stride: int) -> Callable[[pa.Table], pa.Table]:
    def repack(parcels: pa.Table) -> pa.Table:
        *fields, bucket_offsets = unpack(
            parcels, len(parcels["layout"][0].as_py()) // _FIELD_LAYOUT_DTYPE.itemsize
        )
        return pa.table(
            _pack(stride, parcels["bucket"][0].as_py() + bucket_offsets, fields)
        )

    return repack
