"""NumPy helpers for ragged arrays: runs, ranges, intervals and hashes."""

from functools import lru_cache

import numpy as np

#: Odd multipliers for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF93)

#: Bit masks that select the lowest 0 to 8 bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each element of a flattened ragged array."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.empty(size + 1, bool)
    is_boundary[0] = is_boundary[size] = True
    np.not_equal(columns[0][1:], columns[0][:-1], out=is_boundary[1:size])
    for column in columns[1:]:
        is_boundary[1:size] |= column[1:] != column[:-1]
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group; return starts, ends and groups.

    The input must be sorted by group id and start. Ends are exclusive and must be below 2**32.
    """
    group_offsets = groups.astype(np.int64) << 32
    max_ends = np.maximum.accumulate(ends + group_offsets)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts + group_offsets)[1:] > max_ends[:-1]
    return (
        starts[is_start],
        (max_ends - group_offsets)[np.roll(is_start, -1)],
        groups[is_start],
    )


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within the sorted, disjoint intervals."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return (np.arange(len(bounds) - 1) % 2 == 1).repeat(np.diff(bounds))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 that starts at each offset of a byte array."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses every input bit across the output."""
    values = values.astype(np.uint64)
    for base in HASH_BASES:
        values ^= values >> 32
        values *= np.uint64(base)
    values ^= values >> 32
    return values


def rabin_karp(
    symbols: np.ndarray, width: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the rolling polynomial hash, modulo 2**64, of every window of ``width`` symbols.

    Each hash is the difference of two prefix sums, so the cost does not depend on the width.
    """
    size = len(symbols)
    if size < width:
        return np.empty(0, np.uint64)
    powers, inverse_powers = _powers(base, 1 << size.bit_length())
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(symbols * inverse_powers[:size], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width : size + 1]


@lru_cache(maxsize=len(HASH_BASES))
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(
        size, axis=1
    )
    factors[:, 0] = 1
    return np.cumprod(factors, axis=1, out=factors)
