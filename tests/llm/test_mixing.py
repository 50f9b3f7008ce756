"""Test budget allocation, permutations and shard scheduling for data mixing."""

from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from masterloom.llm.mixing import Schedule, permute, allocate_budget
from masterloom.schemas import InputError


def redistributed_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / max(
            sum(weights.values()), 1
        )
        capped = [
            source
            for source, weight in weights.items()
            if rate * weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_each_key_selects_a_permutation(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    first, second = (
        permute(indices, sizes, np.full(size, key, np.uint64)) for key in (1, 9)
    )
    assert sorted(first) == sorted(second) == list(indices)
    assert size < 64 or (first != second).mean() > 0.8


def test_shard_counts_have_sampling_variance_and_sum_to_quotas():
    quotas = np.array([50_000, 20_000, 0, 10_007])
    schedule = Schedule(quotas, quotas, width=1, shard_blocks=800, seed=3)
    offsets, counts = map(np.array, zip(*map(schedule.counts, range(schedule.shards))))
    assert (counts.sum(axis=0) == quotas).all() and (
        counts[:-1].sum(axis=1) == 800
    ).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 5 < counts[:-1, 0].std() < 40


def test_allocation_respects_caps_when_budget_exceeds_them():
    assert allocate_budget(Fraction(100), [1, 1, 0], [10, 20, 30]) == [10, 20, 0]
