"""Weighted mixing of data sources into shards of fixed-length word blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output
shard samples how many of its slots go to each source. A source's n-th slot across the whole mixture
gets the n-th block in a pseudorandom permutation of that source's blocks, reshuffled every epoch.
Shards compute their assignments independently, from the seed alone.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    hash_integers,
)
from masterloom.llm.tasks import Batches, map_batches
from masterloom.operators.dedupe import keep_first
from masterloom.operators.joins import attach
from masterloom.operators.ordering import running_total
from masterloom.schemas import InputError
from masterloom.workspace import checkpoint, stage

# Cap the source count, since each has its own weight and every shard samples from all of them.
MAX_SOURCES = 100_000

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"
DOCUMENT_SEPARATOR = "\n\n"

_BLOCK_KEYS = ["source_no", "block"]
_SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, n_words bigint"


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    ``layout`` gives each document's word ``offset`` within its source. ``slots`` has one row per
    output slot, with its assigned block and the number of words to take from the block's start.
    """

    texts: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return usage statistics for each document, without shuffling any text.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` is the number of the document's words in the mixture, including repeats.
        """
        columns = ["doc_id", "size", "source_size", "target"]
        usage_df = (
            self._pieces(self.layout)
            .join(self.slots, _BLOCK_KEYS, "left")
            .groupBy(*columns, "source", "offset")
            .agg(F.sum(self._taken()).alias("taken"))
            .select(*columns, "taken", "source")
        )
        empty_docs_df = self.layout.filter("size = 0").selectExpr(
            *columns, "0L AS taken", "source"
        )
        return usage_df.unionByName(empty_docs_df)

    def blocks(self) -> DataFrame:
        """Return the mixture: one row per ``shard`` and ``slot``, with ``text`` and ``doc_ids``.

        Each block has ``block_words`` words, but the last one of a source's epoch or target may be
        shorter. Words keep their trailing whitespace, and documents are separated by a blank line.
        """
        # Non-null join keys let the join reuse the shuffle from deduplicating the texts.
        join_keys = ["number", "lot"]
        doc_key = F.zeroifnull("doc_id")
        deduped_df = keep_first(
            self.texts.withColumn("number", doc_key).drop("doc_id"), join_keys, ["lot"]
        )
        tokenized_df = deduped_df.join(
            self.layout.withColumn("number", doc_key), join_keys
        ).withColumn("words", F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), 0))
        segment_text = F.array_join(
            F.expr("slice(words, int(skipped) + 1, int(length))"), ""
        )
        segments_df = self._pieces(tokenized_df).select(
            *_BLOCK_KEYS,
            "source",
            "doc_id",
            "position",
            "length",
            segment_text.alias("text"),
        )
        truncated_words = F.slice(
            F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), 0),
            1,
            self._taken().cast("int"),
        )
        text = F.when(
            self._taken() < F.col("length"), F.array_join(truncated_words, "")
        )
        segment = F.struct(
            "position", "doc_id", text.otherwise(F.col("text")).alias("text")
        )
        slot_columns = ["shard", "slot", "source", "epoch", "block", "n_words"]
        return (
            segments_df.repartition(*_BLOCK_KEYS)
            .join(self.slots, _BLOCK_KEYS)
            .filter(self._taken() > 0)
            .groupBy("source_no", *slot_columns)
            .agg(F.sort_array(F.collect_list(segment)).alias("parts"))
            .select(
                *slot_columns,
                F.col("parts.doc_id").alias("doc_ids"),
                F.array_join("parts.text", DOCUMENT_SEPARATOR).alias("text"),
            )
        )

    def _pieces(self, layout_df: DataFrame) -> DataFrame:
        """Split documents into segments, with one row per block that a document overlaps.

        Each segment is ``length`` words long, and starts at word offset ``skipped`` in the document
        and ``position`` in the block.
        """
        width = self.block_words
        blocks_expr = (
            f"explode(sequence(offset DIV {width}, (offset + size - 1) DIV {width}))"
        )
        return (
            layout_df.filter("size > 0")
            .withColumn("block", F.expr(blocks_expr))
            .withColumn("skipped", F.expr(f"greatest(block * {width} - offset, 0)"))
            .withColumn("position", F.expr(f"greatest(offset - block * {width}, 0)"))
            .withColumn("length", F.expr(f"least(size - skipped, {width} - position)"))
        )

    @staticmethod
    def _taken() -> Column:
        return F.expr("greatest(least(length, zeroifnull(n_words) - position), 0)")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a weighted mixture of sources totaling ``budget`` times the word count of ``docs``.

    ``weights`` is either a mapping from ``source`` to weight (0 if missing), or a sequence assigned
    cyclically to the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    Targets are met to the nearest word, and a source is exhausted before any of its words repeat.

    Words are split on ASCII whitespace; null and empty texts have none. Null is a valid source, and
    every row is a document, even if it is a duplicate or has a null ``doc_id``. The result depends
    on the rows and the seed, not on row order or partitioning. Empty input gives an empty mixture.
    """
    if min(block_words, blocks_per_shard, max_epochs) < 1 or budget < 0:
        raise ValueError(
            "sizes and epochs must be positive, and the budget must not be negative"
        )
    spark = docs.sparkSession
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD))).cast("bigint").alias("size")
    )
    doc_sizes_df = stage(docs.select("doc_id", doc_hash, "source", word_count)).rows

    totals = (
        doc_sizes_df.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
    )
    totals = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(totals) > MAX_SOURCES:
        raise InputError(f"more than {MAX_SOURCES} sources: group them before mixing")
    if isinstance(weights, Mapping):
        source_weights = [weights.get(source, 0) for source in totals]
    else:
        source_weights = list(islice(cycle(weights), len(totals)))
    sizes = list(totals.values())
    caps = [max_epochs * n_words for n_words in sizes]
    targets = allocate_budget(Fraction(budget) * sum(sizes), source_weights, caps)

    sources = pa.table(
        {
            "source": pa.array(list(totals), pa.string()),
            "source_no": pa.array(range(len(totals)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
        }
    )
    enriched_df = attach(
        doc_sizes_df, checkpoint(spark.createDataFrame(sources)), ["source"]
    )
    layout_df = running_total(
        enriched_df, ["source_no"], ["lot", "doc_id"], F.col("size"), "offset"
    )
    layout_df = stage(
        layout_df.withColumn("offset", F.col("offset") - F.col("size"))
    ).rows

    quotas = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), quotas, block_words, blocks_per_shard, seed
    )
    n_partitions = min(max(schedule.shards, 1), spark.sparkContext.defaultParallelism)
    slots_df = map_batches(
        spark.range(schedule.shards, numPartitions=n_partitions),
        schedule.fill,
        _SLOT_SCHEMA,
    )
    return Mixture(
        docs.select("doc_id", doc_hash, "text"),
        layout_df,
        stage(slots_df).rows,
        block_words,
    )


def allocate_budget(
    budget: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a budget by weight, redistributing any excess to sources still below their caps."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight that is not negative")
    active_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    remaining_weight = sum(active_weights.values())
    targets = [Fraction(0)] * len(caps)
    for i in sorted(active_weights, key=lambda i: caps[i] / active_weights[i]):
        targets[i] = min(
            Fraction(caps[i]), budget * active_weights[i] / remaining_weight
        )
        budget -= targets[i]
        remaining_weight -= active_weights[i]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a permutation of ``range(size)`` determined by its unsigned key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in
    range (Black and Rogaway, 2002). The permutation is never materialized in memory.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                hash_integers(right ^ hash_integers(keys[pending] + round_index)) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


class Schedule:
    """Assigns a block to each output slot, given each source's size and quota in words."""

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        width: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = sizes
        self.quotas = quotas
        self.width = width
        self.shard_blocks, self.seed = shard_blocks, seed
        self.blocks = -(-sizes // width)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self.draws = epochs * self.blocks - (-remainder // width)
        self.shards = -(-int(self.draws.sum()) // shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all preceding shards and for this shard.

        Bisects the shard range down to this shard. At each step, the first half's counts are
        sampled from a multinomial distribution over the range's counts, resampling draws from
        exhausted sources. Counts therefore sum to each target with no coordination between shards.
        """
        preceding = np.zeros_like(self.draws)
        available = self.draws
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            sampled = np.zeros_like(available)
            while n_unfilled := (middle - low) * self.shard_blocks - sampled.sum():
                remaining = available - sampled
                sampled += np.minimum(
                    rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                high, available = middle, sampled
            else:
                low = middle
                preceding = preceding + sampled
                available = available - sampled
        return preceding, available

    def fill(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for each shard in the ``id`` column."""
        for batch in batches:
            yield from map(self._slots, batch["id"].to_pylist())

    def _slots(self, shard: int) -> pa.RecordBatch:
        preceding, counts = self.counts(shard)
        bounds = lengths_to_bounds(counts)
        sources = bounds_to_row_indices(bounds)
        draw_indices = preceding[sources] + np.arange(len(sources)) - bounds[sources]
        epochs, positions = np.divmod(draw_indices, self.blocks[sources])

        # A source's partial block stays last in each epoch, so every draw's word offset is known.
        sizes = self.sizes[sources]
        full_blocks = sizes // self.width
        keys = hash_integers(
            hash_integers(hash_integers(sources) + self.seed) + epochs.astype(np.uint64)
        )
        blocks = positions.copy()
        is_full = positions < full_blocks
        blocks[is_full] = permute(
            positions[is_full], full_blocks[is_full], keys[is_full]
        )
        epoch_words = np.minimum(sizes, self.quotas[sources] - epochs * sizes)
        return pa.record_batch(
            {
                "shard": np.full(len(sources), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(sources)
                ),
                "source_no": sources,
                "epoch": epochs,
                "block": blocks,
                "n_words": np.minimum(self.width, epoch_words - positions * self.width),
            }
        )
