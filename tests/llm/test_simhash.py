"""Test SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from masterloom.llm import vantage_points
from masterloom.llm.simhash import find_spanning_edges
from masterloom.llm.vantage_points import ShardTree, find_pairs_within_radius
from masterloom.operators.graph import connected_components
from masterloom.workspace import stage
from tests.llm import brute_force
from tests.support import table


@pytest.fixture(scope="module")
def points():
    """Return fingerprints from random walks that flip 1-3 bits per step, plus one dense cluster."""
    rng = random.Random(2)
    fingerprints = set(range(256))
    for _ in range(150):
        point = rng.getrandbits(64)
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                point ^= 1 << bit
            fingerprints.add(point)
    return sorted(fingerprints)


def all_close_pairs(points, radius):
    return [(a, b) for a, b in combinations(points, 2) if (a ^ b).bit_count() <= radius]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_vp_tree_finds_each_pair_within_radius_once(points, radius, monkeypatch):
    monkeypatch.setattr(vantage_points, "QUERIES_AT_ONCE", 100)
    batches = find_pairs_within_radius(np.array(points, np.uint64), radius)
    pairs = [
        (points[min(pair)], points[max(pair)])
        for batch in batches
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == all_close_pairs(points, radius)


def test_every_close_pair_shares_a_shard(points):
    fingerprints = np.array(points, np.uint64)
    shards = defaultdict(set)
    for leaves, members in ShardTree.fit(fingerprints[::5], 2, leaf_size=24).route(
        fingerprints
    ):
        for leaf, member in zip(leaves.tolist(), members.tolist()):
            shards[member].add(leaf)
    assert all(shards[a] & shards[b] for a, b in all_close_pairs(points, 2))
    shard_sizes = Counter(leaf for leaves in shards.values() for leaf in leaves)
    assert len(shards) == len(points) and max(shard_sizes.values()) < len(points) / 4


def test_components_from_sharded_edges_match_brute_force(spark, points):
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    staged_points = stage(table(spark, {"fingerprint": "bigint"}, zip(signed)))
    groups = defaultdict(set)
    for node, label in connected_components(
        find_spanning_edges(staged_points, 2, 100)
    ).rows.collect():
        groups[label].add(node % 2**64)
    expected = {
        group for group in brute_force.components(points, 2).values() if len(group) > 1
    }
    assert set(map(frozenset, groups.values())) == expected
