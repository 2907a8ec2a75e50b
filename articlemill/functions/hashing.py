"""Seeded hashes as a deterministic replacement for random numbers.

``rand()`` depends on row position, so task retries or repartitioning can change its values.
A hash of the row's values is stable across retries and partitionings.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64

DEFAULT_SEED = 42
KEY_BITS = 64


def random_key(seed: int, *columns: Column | str) -> Column:
    """Return a uniformly distributed, signed 64-bit hash of the seed and column values."""
    return xxhash64(lit(seed).cast("long"), *columns)


def row_hash(seed: int, column_names: Sequence[str]) -> Column:
    """Return the ``random_key`` of a row, including null flags because the hash skips nulls."""
    return random_key(seed, *column_names, *(isnull(name) for name in column_names))


def is_in_sample_fraction(hash_key: Column, fraction: float) -> Column:
    """Return whether ``hash_key`` falls in the lowest ``fraction`` of the hash range."""
    if fraction >= 1:
        return lit(True)
    return hash_key < int(fraction * 2**KEY_BITS) - 2 ** (KEY_BITS - 1)
