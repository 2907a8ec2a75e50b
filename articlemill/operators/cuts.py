"""Exact top-k selection without sorting or shuffling full rows.

``orderBy().limit(k)`` sends up to k full rows from every partition to a single task. This module
instead finds the cutoff, the key of the k-th row, from small histograms of the key columns. Each
row can then be compared with the cutoff independently.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from articlemill.functions.hashing import KEY_BITS
from articlemill.operators.numbering import number_duplicate_rows
from articlemill.runtime.scratch import cached

#: A histogram of random keys has at most 2**12 buckets.
_RADIX_BITS = 12


@dataclass(frozen=True)
class Cut:
    """A top-k cutoff that selects all ``ahead`` rows and ``tied_taken`` of the ``tied`` rows."""

    ahead: Column
    tied: Column
    tied_rows: int = 0
    tied_taken: int = 0

    @classmethod
    def before_all(cls) -> "Cut":
        return cls(lit(False), lit(False))

    @classmethod
    def after_all(cls) -> "Cut":
        return cls(lit(True), lit(False))

    @property
    def reached(self) -> Column:
        """Whether a row sorts before the cutoff or ties with it."""
        return self.ahead | self.tied

    @property
    def surplus(self) -> int:
        """The number of tied rows that exceed the limit."""
        return self.tied_rows - self.tied_taken

    def among(self, is_candidate: Column) -> "Cut":
        """Return this cutoff restricted to rows that satisfy ``is_candidate``."""
        return replace(
            self, ahead=is_candidate & self.ahead, tied=is_candidate & self.tied
        )

    def narrowed(self, tie_breaker: "Cut") -> "Cut":
        """Return this cutoff with ties broken by a second cutoff over the tied rows."""
        ahead = self.ahead | (self.tied & tie_breaker.ahead)
        return replace(tie_breaker, ahead=ahead, tied=self.tied & tie_breaker.tied)


def flag_before_cutoff(rows: DataFrame, cutoff: Cut, flag_column: str) -> DataFrame:
    """Add a boolean column that is true for exactly the rows before the cutoff.

    The cutoff's keys should uniquely identify distinct rows, so that only duplicates remain tied.
    """
    if not cutoff.surplus:
        return rows.withColumn(flag_column, cutoff.reached)
    untied_df = rows.filter(~cutoff.tied).withColumn(flag_column, cutoff.ahead)
    tied_df = number_duplicate_rows(rows.filter(cutoff.tied), flag_column)
    return untied_df.unionByName(
        tied_df.withColumn(flag_column, col(flag_column) <= cutoff.tied_taken)
    )


class SortKey(NamedTuple):
    """A sort expression and direction. Nulls sort last in either direction."""

    value: Column
    descending: bool = False

    def order(self) -> Column:
        return (
            self.value.desc_nulls_last()
            if self.descending
            else self.value.asc_nulls_last()
        )

    def precedes(self, bound: Any) -> Column:
        if bound is None:
            return self.value.isNotNull()
        return self.value.isNotNull() & (
            self.value > bound if self.descending else self.value < bound
        )


def find_top_k_cutoff(rows: DataFrame, keys: Sequence[SortKey], limit: int) -> Cut:
    """Find the cutoff after the first ``limit`` rows ordered by ``keys``.

    Each key costs one aggregation, from which at most ``limit`` rows are collected. Later keys are
    evaluated only for rows that tie at the cutoff on all preceding keys.
    """
    if limit <= 0:
        return Cut.before_all()
    key, *remaining_keys = keys
    histogram = rows.groupBy(key.value.alias("value")).count()
    top_buckets = histogram.orderBy(SortKey(col("value"), key.descending).order()).take(
        limit
    )
    for value, count in top_buckets:
        if count >= limit:
            cutoff = Cut(key.precedes(value), key.value.eqNullSafe(value), count, limit)
            if cutoff.surplus and remaining_keys:
                return cutoff.narrowed(
                    find_top_k_cutoff(rows.filter(cutoff.tied), remaining_keys, limit)
                )
            return cutoff
        limit -= count
    return Cut.after_all()


class RandomOrder:
    """A row ordering by a uniformly distributed 64-bit key, supporting cutoffs at any position.

    Radix selection narrows to the bucket containing the position, twelve bits at a time, so a
    trillion rows need four small aggregations over the keys. Create one with ``random_order``.
    """

    def __init__(self, keys_df: DataFrame, key: Column):
        self._keys = keys_df
        self._key = key
        self._top = self._histogram(keys_df, KEY_BITS - _RADIX_BITS)
        self.size = sum(bucket.rows for bucket in self._top)

    @staticmethod
    def _histogram(keys_df: DataFrame, shift: int) -> list[Row]:
        buckets = keys_df.groupBy(shiftright("key", shift)).agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.count("*").alias("rows"),
        )
        return sorted(buckets.select("low", "high", "rows").collect())

    def cut(self, position: int) -> Cut:
        """Find the cutoff after ``position`` rows. If it has a surplus, tied rows share one key."""
        if position <= 0:
            return Cut.before_all()
        if position >= self.size:
            return Cut.after_all()
        buckets, shift = self._top, KEY_BITS - _RADIX_BITS
        while True:
            for low, high, row_count in buckets:
                if row_count >= position:
                    break
                position -= row_count
            if low == high or row_count == position:
                return Cut(
                    self._key < low, self._key.between(low, high), row_count, position
                )
            shift = max(shift - _RADIX_BITS, 0) if row_count > 2**_RADIX_BITS else 0
            buckets = self._histogram(
                self._keys.filter(col("key").between(low, high)), shift
            )


@contextmanager
def random_order(rows: DataFrame, key: Column) -> Iterator[RandomOrder]:
    """Yield a ``RandomOrder``, scanning ``rows`` once and caching the keys (eight bytes per row)."""
    with cached(rows.select(key.alias("key"))) as keys_df:
        yield RandomOrder(keys_df, key)
