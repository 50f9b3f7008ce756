"""NumPy utilities for sorted keys and ragged arrays.

A ragged array is a flat array with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Sequence

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def argsort_columns(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows by the given integer columns.

    NumPy's integer sort is many times faster than argsort, so this packs the indices into the low
    bits and radix sorts the keys in the remaining bits, least significant digit first.
    """
    order = np.arange(len(columns[0]))
    if not len(order):
        return order
    indices = order.astype(np.uint64)
    index_bits = len(order).bit_length()
    for column in reversed(columns):
        keys = np.subtract(column, column.min(), dtype=np.int64).view(np.uint64)
        for shift in range(0, int(keys.max()).bit_length(), 64 - index_bits):
            packed = keys.take(order)
            packed >>= shift
            packed <<= index_bits
            packed |= indices
            packed.sort()
            packed &= 2**index_bits - 1
            order = order.take(packed.view(np.int64))
    return order


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, followed by each column's per-key sums."""
    order = np.argsort(keys)
    keys = keys[order]
    bounds = find_run_bounds(keys)
    return keys[bounds[:-1]], *(row_sums(column[order], bounds) for column in columns)


def sum_by_keys(
    keys: Sequence[np.ndarray], *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Like `sum_by_key`, but for a composite key of integer columns."""
    order = argsort_columns(*keys)
    keys = [key[order] for key in keys]
    bounds = find_run_bounds(*keys)
    sums = (row_sums(column[order], bounds) for column in columns)
    return *(key[bounds[:-1]] for key in keys), *sums


def look_up(
    keys: np.ndarray, values: np.ndarray, query: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query), len(keys) - 1)
    return np.where(keys[indices] == query, values[indices], default)


class HashIndex:
    """Vectorized index lookup for an array of distinct, uniformly distributed 64-bit hashes.

    The leading bits of a hash select its slot in a sparse table. The few hashes displaced by a
    collision are rehashed into a smaller overflow index.
    """

    def __init__(self, hashes: np.ndarray):
        slot_bits = len(hashes).bit_length() + 1
        self.hashes = np.append(hashes, np.uint64(0))
        self.shift = 64 - slot_bits
        slots = self._slots(hashes)
        indices = np.arange(len(hashes), dtype=np.min_scalar_type(-1 - len(hashes)))
        self.owners = np.full(2**slot_bits, -1, indices.dtype)
        self.owners[slots] = indices
        self.losers = np.flatnonzero(self.owners.take(slots) != indices)
        self.is_shared = np.zeros(2**slot_bits, bool)
        self.is_shared[slots[self.losers]] = True
        self.rest = (
            HashIndex(hash_integers(hashes[self.losers])) if len(self.losers) else None
        )

    def find(self, query: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or -1 if it is not found."""
        slots = self._slots(query)
        indices = self.owners.take(slots).astype(np.int64)
        misses = np.flatnonzero(self.hashes.take(indices) != query)
        indices[misses] = -1
        misses = misses[self.is_shared.take(slots.take(misses))]
        if len(misses):
            overflow_indices = self.rest.find(hash_integers(query[misses]))
            indices[misses] = np.where(
                overflow_indices < 0, -1, self.losers[overflow_indices]
            )
        return indices

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)


def hash_rows(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash for each row of the given integer columns."""
    hashes = hash_integers(first_column)
    for column in other_columns:
        hashes = hash_integers(hashes ^ column.astype(np.uint64))
    return hashes


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values using the SplitMix64 constants."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes
