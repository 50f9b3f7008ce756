"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993).

By the triangle inequality, if two fingerprints are within ``radius`` of each other, their distances
to any vantage point differ by at most ``radius``. Both sharding and pair search rely on this bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum points in a leaf that is searched by brute force, and the query batch size for that search.
LEAF_SIZE = 128
QUERIES_AT_ONCE = 4096

# Number of candidate vantage points evaluated for each node of the shard tree.
NUM_VANTAGE_CANDIDATES = 8


@dataclass(frozen=True)
class ShardTree:
    """A tree whose leaves are overlapping shards, so every pair within ``radius`` shares a shard.

    A node routes points at a distance above its ``border`` threshold to the outer child, and those
    at a distance of at most ``border + radius`` to the inner child. The outer child's index is
    ``inner + 1``; leaves have ``inner == 0``.
    """

    radius: int
    vantage: np.ndarray
    border: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_size: int) -> "ShardTree":
        """Split a sample until no leaf has more than ``leaf_size`` points, or no split helps."""
        nodes, queue = [], [sample]
        while len(nodes) < len(queue):
            points, queue[len(nodes)] = queue[len(nodes)], None
            nodes.append((0, 0, 0))
            if len(points) <= leaf_size:
                continue
            candidates = points[:: -(-len(points) // NUM_VANTAGE_CANDIDATES)]
            splits = (
                _overlapping_split(points, vantage, radius) for vantage in candidates
            )
            vantage, threshold, partitions = min(
                splits, key=lambda split: max(map(len, split[2]))
            )
            if max(map(len, partitions)) < 0.9 * len(points):
                nodes[-1] = (vantage, threshold, len(queue))
                queue += partitions
        vantage, threshold, inner = zip(*nodes)
        return cls(
            radius, np.array(vantage, np.uint64), np.array(threshold), np.array(inner)
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield leaf indices and the points assigned to them as parallel arrays, level by level."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.inner[nodes] == 0
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            margins = (
                hamming_distances(points, self.vantage[nodes]) - self.border[nodes]
            )
            is_inner = margins <= self.radius
            is_outer = margins > 0
            nodes = np.concatenate(
                [self.inner[nodes[is_inner]], self.inner[nodes[is_outer]] + 1]
            )
            points = np.concatenate([points[is_inner], points[is_outer]])


def hamming_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Count the differing bits between unsigned fingerprints."""
    return np.bitwise_count(points ^ others).astype(np.int16)


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for distinct ``points`` within ``radius``, each pair once.

    This is a self-join in which all points traverse the tree together. Points outside a node's
    threshold probe the inner branch, but not vice versa, as that would produce duplicate pairs. A
    probe skips any branch that the triangle inequality rules out.
    """
    stack = [(np.arange(len(points)), np.arange(0))]
    while stack:
        members, probes = stack.pop()
        if len(members) <= LEAF_SIZE:
            yield from _brute_force_pairs(points, members, probes, radius)
            continue
        vantage = points[members[len(members) // 2]]
        distances = hamming_distances(points[members], vantage)
        probe_distances = hamming_distances(points[probes], vantage)
        threshold = min(int(np.median(distances)), int(distances.max()) - 1)
        new_probes = members[
            (distances > threshold) & (distances <= threshold + radius)
        ]
        inner_probes = np.concatenate(
            [probes[probe_distances <= threshold + radius], new_probes]
        )
        stack.append((members[distances <= threshold], inner_probes))
        stack.append(
            (
                members[distances > threshold],
                probes[probe_distances > threshold - radius],
            )
        )


def _brute_force_pairs(
    points: np.ndarray, members: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    queries = np.concatenate([members, probes])
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        query_batch = points[queries[start : start + QUERIES_AT_ONCE], None]
        rows, columns = np.nonzero(
            hamming_distances(query_batch, points[members]) <= radius
        )
        below_diagonal = start + rows > columns
        yield members[columns[below_diagonal]], queries[start + rows[below_diagonal]]


def _overlapping_split(
    points: np.ndarray, vantage: np.uint64, radius: int
) -> tuple[int, int, list[np.ndarray]]:
    distances = hamming_distances(points, vantage)
    threshold = int(np.median(distances)) - (radius + 1) // 2
    return (
        int(vantage),
        threshold,
        [points[distances <= threshold + radius], points[distances > threshold]],
    )
