"""Compare families (connected components) and nearest sources with a brute-force BFS."""

import random

from masterloom.operators import graph
from tests.support import as_dict, recorded_work, collect_sorted, table

SCHEMA = {"id": "bigint", "page": "string", "image": "string", "source": "bigint"}
LINK_COLUMNS = ["page", "image"]


def make_chain_graph(length):
    """Build a chain where each row shares a page with one neighbour and an image with the other."""
    return [(n, str(n // 2), str((n + 1) // 2), None) for n in range(length)]


def make_random_graph():
    rng = random.Random(3)

    def sample_link_key():
        return rng.choice([None, str(rng.randrange(90)), str(rng.randrange(90))])

    return [
        (n, sample_link_key(), sample_link_key(), n if rng.random() < 0.15 else None)
        for n in range(150)
    ]


def shortest_distances(rows, start):
    distances, queue = {start[0]: 0}, [start]
    for row in queue:
        for other in rows:
            is_adjacent = any(row[i] is not None and row[i] == other[i] for i in (1, 2))
            if is_adjacent and other[0] not in distances:
                distances[other[0]] = distances[row[0]] + 1
                queue.append(other)
    return distances


def test_families_match_bfs(spark):
    rows = make_random_graph()
    families = graph.assign_family_ids(table(spark, SCHEMA, rows), "id", LINK_COLUMNS)
    components = [(row[0], shortest_distances(rows, row)) for row in rows]
    expected = [(n, min(members), len(members)) for n, members in components]
    assert collect_sorted(families, "id", "family_id", "family_size") == expected


def test_long_chain_converges_to_one_family_in_few_iterations(spark, monkeypatch):
    staged_dfs, original_stage = [], graph.stage
    monkeypatch.setattr(
        graph, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    families = graph.assign_family_ids(
        table(spark, SCHEMA, make_chain_graph(2000)), "id", LINK_COLUMNS
    )
    assert set(collect_sorted(families, "family_id", "family_size")) == {(0, 2000)}
    assert len(staged_dfs) < 20


def test_nearest_sources_match_bfs(spark):
    rows = make_random_graph()
    sources = {row[0] for row in rows if row[3] is not None}
    expected = []
    for row in rows:
        if row[0] not in sources:
            candidates = [
                (hops, n)
                for n, hops in shortest_distances(rows, row).items()
                if n in sources
            ]
            expected.append((row[0], *min(candidates, default=(None, None))))
    result = graph.propagate_nearest_source(
        table(spark, SCHEMA, rows), LINK_COLUMNS, "source"
    )
    assert collect_sorted(result, "id", "hops", "source") == expected


def test_source_propagates_along_chain_without_rewriting_unreachable_rows(spark):
    unreachable = [(n, f"page {n // 2}", f"image {n}", None) for n in range(100, 2100)]
    df = table(
        spark, SCHEMA, [(0, "0", "0", 77), *make_chain_graph(20)[1:], *unreachable]
    )
    with recorded_work(spark) as stages:
        hops = as_dict(
            graph.propagate_nearest_source(df, LINK_COLUMNS, "source"), "id", "hops"
        )
    assert hops == {**{n: n for n in range(1, 20)}, **dict.fromkeys(range(100, 2100))}
    assert sum(stage.written for stage in stages) < 4 * len(unreachable)
