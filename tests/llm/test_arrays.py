"""Test integer sorting and hash lookups against NumPy and plain Python."""

import numpy as np
import pytest

from masterloom.llm.arrays import HashIndex, hash_integers, argsort_columns


@pytest.mark.parametrize("size", [0, 1, 2, 255, 256, 5000])
def test_argsort_columns_is_stable_for_any_key_range(size):
    rng = np.random.default_rng(size)
    columns = [
        rng.choice([-(2**63), -1, 0, 1, 2**63 - 1], size),
        np.full(size, 7),
        rng.choice(np.array([-(2**31), 5, 2**31 - 1], np.int32), size),
        rng.choice(np.array([0, 2**63, 2**64 - 1], np.uint64), size),
        rng.choice(rng.integers(2**60, size=20), size),
    ]
    assert argsort_columns(*columns).tolist() == np.lexsort(columns[::-1]).tolist()


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 40_000])
@pytest.mark.parametrize("in_one_slot", [False, True])
def test_hash_index_finds_only_indexed_hashes(size, in_one_slot):
    numbers = np.arange(2 * size + 1, dtype=np.uint64)
    hashes = numbers if in_one_slot else hash_integers(numbers)
    index = HashIndex(hashes[:size])
    assert index.find(hashes).tolist() == [*range(size), *[-1] * (size + 1)]
    assert index.find(hashes[:0]).tolist() == []


def test_hash_integers_matches_splitmix64_without_mutating_input():
    states = np.array([0, 0x9E3779B97F4A7C15], np.uint64)
    assert hash_integers(states).tolist() == [0xE220A8397B1DCDAF, 0x6E789E6AA1B965F4]
    assert states.tolist() == [0, 0x9E3779B97F4A7C15]
