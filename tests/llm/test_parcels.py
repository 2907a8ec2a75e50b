"""Tests that records packed for a shuffle reach their buckets unchanged."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from articlemill.llm.parcels import FAN_OUT, Exchange, unpack

numbers = st.integers(-(1 << 63), (1 << 63) - 1)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-3, 3), numbers, st.integers(0, 300), st.just(7)))
)
def test_pack_unpack_round_trip(records):
    buckets, *fields = np.array(records, np.int64).reshape(-1, 4).T
    packed = pa.table(Exchange.over(4).pack(buckets, *fields))
    unpacked_buckets = packed["bucket"].to_numpy().repeat(packed["size"].to_numpy())
    assert sorted(zip(unpacked_buckets, *unpack(packed, 3))) == sorted(records)


def test_fan_out_is_bounded_for_large_bucket_counts():
    exchange = Exchange.over(50_000_000)
    values = np.arange(300_000)
    assert len(exchange.strides) == 2
    assert len(exchange.pack(exchange.bucket_of(values), values)) <= FAN_OUT
