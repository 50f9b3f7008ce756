"""Graph algorithms over rows linked by a shared value in any of several columns.

Each shared value is modelled as a hub node. Its rows are never joined pairwise, so the cost
stays linear however many rows share it. Nulls do not create links.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import count, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.operators.joins import attach
from masterloom.workspace import Measured, checkpoint, new_scratch_path, stage


def assign_family_ids(df: DataFrame, node: str, links: Sequence[str]) -> DataFrame:
    """Group transitively linked rows into families. Requires at least two link columns.

    The link columns are replaced by ``family_id``, the family's minimum value of the unique
    column ``node``, and by ``family_size``.
    """
    # Contract rows that share the first link into one node; the other links become the edges.
    first_link, *other_links = links
    nodes_df = stage(df).rows
    representatives_df = (
        nodes_df.dropna(subset=first_link)
        .groupBy(first_link)
        .agg(F.min(node).alias("_node"))
    )
    contracted_df = attach(nodes_df, representatives_df, [first_link]).withColumn(
        "_node", F.coalesce("_node", node)
    )
    nodes_df = stage(contracted_df.drop(first_link)).rows

    hub_keys = ["_link", "_value"]
    members_df = nodes_df.unpivot("_node", other_links, *hub_keys).dropna(
        subset="_value"
    )
    centres_df = (
        members_df.groupBy(*hub_keys)
        .agg(
            F.min_by("_node", _random_rank("_node", seed=0)).alias("_centre"),
            (F.min("_node") != F.max("_node")).alias("_bridges"),
        )
        .filter("_bridges")
    )
    edges_df = attach(members_df, centres_df, hub_keys, "inner").selectExpr(
        "_node AS a", "_centre AS b"
    )
    nodes_df = _relabel(
        nodes_df.drop(*other_links), "_node", connected_components(edges_df)
    )

    families_df = nodes_df.groupBy("_node").agg(
        F.min(node).alias("family_id"), F.count("*").alias("family_size")
    )
    return attach(nodes_df, families_df, ["_node"]).drop("_node")


def connected_components(edges_df: DataFrame) -> Measured:
    """Return the component ``label`` of every ``node`` in the edge list (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    node with the lowest hash among itself and its neighbours. Each iteration is expected to shrink
    the graph by a constant factor, so even a long path takes O(log n) iterations.
    """
    label_maps = []
    for seed in count():
        normalized_df = edges_df.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining_edges = stage(normalized_df.distinct())
        if label_maps and not remaining_edges.count:
            break
        candidates_df = remaining_edges.rows.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(_random_rank("a", seed) < _random_rank("b", seed), F.col("a"))
            .otherwise(F.col("b"))
            .alias("to"),
        )
        label = F.min_by("to", _random_rank("to", seed)).alias("label")
        label_map = checkpoint(candidates_df.groupBy("node").agg(label))
        label_maps.append(label_map)
        edges_df = _relabel(
            _relabel(remaining_edges.rows, "a", label_map), "b", label_map
        )

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = _compose_labels(label_map, labels)
    return checkpoint(labels.rows)


def propagate_nearest_source(
    df: DataFrame, links: Sequence[str], source: str
) -> DataFrame:
    """Propagate ``source`` to every reachable row where it is null, using breadth-first search.

    Returns the rows that had no source, with ``hops``, the shortest distance to a row that has
    one, and the minimum source at that distance. Both are null if no source is reachable.

    The search treats hubs as nodes, and each row without a source adds edges between its hubs.
    Rows and edges are staged once; each iteration writes only the newly visited hubs.
    """
    staged_df = stage(df).rows
    targets_df = staged_df.filter(F.col(source).isNull()).drop(source)
    hubs = [F.concat(F.lit(f"{index}:"), link) for index, link in enumerate(links)]
    hub_pairs = [
        F.struct(a.alias("_hub"), b.alias("_next")) for a, b in permutations(hubs, 2)
    ]
    edges_df = stage(
        targets_df.select(F.inline(F.array(*hub_pairs))).dropna().distinct()
    ).rows

    def build_candidate(hops: int, source_col: str) -> Column:
        return F.struct(
            F.lit(hops).alias("hops"), F.col(source_col).alias(source)
        ).alias("_offer")

    def keep_nearest_per_hub(candidates_df: DataFrame) -> DataFrame:
        return (
            candidates_df.dropna(subset="_hub")
            .groupBy("_hub")
            .agg(F.min("_offer").alias("_offer"))
        )

    frontier_dir = new_scratch_path(df.sparkSession, "frontiers")
    sources_df = staged_df.dropna(subset=source)
    initial_df = sources_df.select(
        F.explode(F.array(*hubs)).alias("_hub"), build_candidate(1, source)
    )
    frontiers = [stage(keep_nearest_per_hub(initial_df), folder=f"{frontier_dir}/1")]
    while frontiers[-1].count:
        hops = len(frontiers) + 1
        traversed_df = attach(edges_df, frontiers[-1], ["_hub"], "inner")
        candidates_df = traversed_df.select(
            F.col("_next").alias("_hub"), build_candidate(hops, f"_offer.{source}")
        )
        # Edges are undirected, so any revisited hub is in one of the last two frontiers.
        for recent_frontier in frontiers[-2:]:
            candidates_df = candidates_df.union(recent_frontier.rows)
        next_frontier_df = keep_nearest_per_hub(candidates_df).filter(
            F.col("_offer.hops") == hops
        )
        frontiers.append(stage(next_frontier_df, folder=f"{frontier_dir}/{hops}"))

    reader = df.sparkSession.read.schema(frontiers[0].rows.schema)
    visited_hubs = Measured(
        reader.parquet(frontier_dir, recursiveFileLookup=True),
        sum(frontier.count for frontier in frontiers),
        sum(frontier.size_in_bytes for frontier in frontiers),
    )
    candidate_cols = [f"_offer_{link}" for link in links]
    for hub, name in zip(hubs, candidate_cols):
        keyed_df = targets_df.withColumn("_hub", hub)
        targets_df = attach(keyed_df, visited_hubs.renamed({"_offer": name}), ["_hub"])
    nearest = F.least(*candidate_cols)
    result_exprs = {source: nearest[source], "hops": nearest["hops"]}
    return targets_df.withColumns(result_exprs).drop("_hub", *candidate_cols)


def _random_rank(node: str, seed: int) -> Column:
    """Return a node's pseudorandom rank for one contraction iteration."""
    return F.xxhash64(F.lit(seed), node)


def _compose_labels(first: Measured, second: Measured) -> Measured:
    """Compose two label mappings. Only node IDs are replaced, so the measured size stays valid."""
    return replace(first, rows=_relabel(first.rows, "label", second))


def _relabel(df: DataFrame, column: str, labels: Measured) -> DataFrame:
    labelled_df = attach(
        df, labels.renamed({"label": "_label", "node": column}), [column]
    )
    return labelled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")
