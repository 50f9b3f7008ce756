"""Near-duplicate detection using SimHash (Charikar, 2002) with exact Hamming distance search."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from masterloom.llm.tasks import Batches, map_batches
from masterloom.llm.vantage_points import ShardTree, find_pairs_within_radius
from masterloom.llm.words import slice_text_batches
from masterloom.operators.dedupe import keep_first
from masterloom.operators.graph import connected_components
from masterloom.operators.joins import attach
from masterloom.workspace import Measured, checkpoint, stage

SEED = 42

# The shard tree is fitted on a sample of at most MAX_SAMPLE distinct fingerprints. Sampling only
# affects shard balance: every fingerprint is still routed and every edge is still found.
SAMPLE_PER_SHARD = 48
MAX_SAMPLE = 4_000_000
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 250, 500_000

_SHINGLES_PER_BATCH = 65_535


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash`` (distinguishes rows with the same ID),
    ``fingerprint`` (a signed integer), ``component_id`` (the group's minimum ID) and
    ``group_size``. Null and empty texts have fingerprint 0 and are matched like any other. Rows
    with a null ID are grouped too, but are ignored when choosing ``component_id``. ``group``
    uniquely identifies a group regardless of its document IDs. Empty input gives empty output.
    """
    df = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    hashed_docs = stage(
        map_batches(df, partial(_compute_fingerprints, shingle_words), schema)
    ).rows

    # Deduplicate fingerprints so that any number of copies becomes a single graph node.
    nodes = stage(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(find_spanning_edges(nodes, max_distance))
    duplicates = stage(
        attach(nodes.rows, components.renamed({"node": "fingerprint"}), ["fingerprint"])
        .filter("label IS NOT NULL OR copies > 1")
        .withColumn("group", F.coalesce("label", "fingerprint"))
    ).rows
    groups = duplicates.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    members = attach(duplicates.select("fingerprint", "group"), groups, ["group"])
    return attach(hashed_docs, members, ["fingerprint"]).withColumns(
        {
            "group": F.coalesce("group", "fingerprint"),
            "component_id": F.coalesce("component_id", "doc_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each group, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    duplicates = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("leads")
    memberships = checkpoint(
        duplicates.select(*join_keys, "group", is_canonical).distinct()
    )

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    flagged_docs = attach(keyed_docs, memberships, join_keys)
    canonical_docs = keep_first(flagged_docs.filter("leads"), ["group"], ["text_hash"])
    return (
        flagged_docs.filter("leads IS NULL").unionByName(canonical_docs).select("row.*")
    )


def find_spanning_edges(
    points: Measured, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all pairs within ``radius``.

    Every such pair is found in at least one shard, and each shard emits at most one edge per
    fingerprint. Defaults to about one shard per shuffle partition, subject to shard size limits.
    """
    partitions = int(points.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_size = shard_size or min(
        max(points.count // partitions, MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    sample_size = min(SAMPLE_PER_SHARD * points.count // shard_size, MAX_SAMPLE)

    fingerprints = points.rows.select("fingerprint")
    hash_bucket = F.pmod(F.xxhash64("fingerprint"), F.lit(max(points.count, 1)))
    sample = fingerprints.filter(hash_bucket < sample_size).limit(MAX_SAMPLE).toArrow()
    tree = ShardTree.fit(
        np.sort(_get_unsigned_fingerprints(sample)), radius, SAMPLE_PER_SHARD
    )

    def assign_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shards, members in tree.route(_get_unsigned_fingerprints(batch)):
                yield pa.record_batch(
                    {"shard": shards, "fingerprint": members.view(np.int64)}
                )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            np.sort(_get_unsigned_fingerprints(shard)), radius
        )

    sharded = map_batches(
        fingerprints, assign_shards, "shard bigint, fingerprint bigint"
    )
    return sharded.groupBy("shard").applyInArrow(find_shard_edges, "a bigint, b bigint")


def _compute_fingerprints(
    shingle_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [simhash(text or b"", shingle_words) for text in texts], np.uint64
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", fingerprints.view(np.int64)
        )


def _build_spanning_forest(points: np.ndarray, radius: int) -> pa.Table:
    """Run union-find on a shard's pairs within ``radius`` and return child-to-root edges."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for left, right in find_pairs_within_radius(points, radius):
        for left_root, right_root in zip(
            map(find, left.tolist()), map(find, right.tolist())
        ):
            if left_root != right_root:
                parents[max(left_root, right_root)] = min(left_root, right_root)
    children = list(parents)
    signed = points.view(np.int64)
    return pa.table(
        {"a": signed[children], "b": signed[[find(child) for child in children]]}
    )


def _get_unsigned_fingerprints(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
