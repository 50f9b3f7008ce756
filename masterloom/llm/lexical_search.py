"""BM25 document ranking using pipelined, term-partitioned evaluation (Moffat et al., 2007).

Terms are partitioned into pipeline stages (the ``owner`` column) by ascending document frequency.
Queries (items) are grouped into bundles that pass through the stages in order. Each stage adds its
terms' scores to sparse per-query accumulators, which only hold documents matched so far. The most
frequent terms match nearly every document, but their stage runs last and emits only the top k, so
dense accumulators are never shuffled.

Each stage is also partitioned by document shard. This avoids skew: a term found in every document
is spread over as many tasks as any other, and a task holds one bundle and one shard's postings.
Scores are integer sums, so results do not depend on the number of stages or on shard boundaries.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from masterloom.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    find_run_bounds,
)
from masterloom.llm.tasks import BATCH_BYTES, Batches, map_batches
from masterloom.llm.words import ALPHANUMERIC, split_words, slice_text_batches
from masterloom.operators.dedupe import keep_top_n
from masterloom.operators.joins import attach, fits_broadcast
from masterloom.workspace import Measured, checkpoint, stage

# A term is a run of letters, digits and non-ASCII characters, matching `words.ALPHANUMERIC`.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A shard holds at most one text batch and this many documents, so local indices fit in int16.
SHARD_DOCUMENTS = 2**15

# Document frequency ratios above which a term is assigned to the second stage, the third, etc.
OWNER_SHARES = (1 / 256, 1 / 32)

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n_docs": pa.int64(),
        "docs": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_SHARD_BUNDLE_KEYS = ["shard", "bundle"]


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization factor, in percent (100 at mean length)."""
        # Use Python ints: the product overflows int64 on a large corpus, though the quotient fits.
        scaled = (
            self.b_percent * length * n_docs // n_terms for length in lengths.tolist()
        )
        return 100 - self.b_percent + np.fromiter(scaled, np.int64, len(lengths))

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency component of BM25, in millionths of the term's weight."""
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class TermIndex:
    """An inverted index, sharded by document.

    A postings row has a ``term``, the shard-local indices of the ``docs`` containing it, and their
    term frequencies in ``counts``. Each shard also has one metadata row with a null term, which
    lists the ``doc_ids`` in order and stores the document lengths in ``counts``.
    """

    rows: DataFrame

    @property
    def shards(self) -> DataFrame:
        """The metadata rows, one per shard."""
        return self.rows.where("part = 'shards'").drop("part")

    @property
    def postings(self) -> DataFrame:
        """The posting lists, one row per shard and term."""
        return self.rows.where("part = 'postings'").drop("part")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Run a one-off `search`, indexing only the query terms if their list can be broadcast."""
    vocabulary = checkpoint(_count_item_terms(items).select("term").distinct())
    terms = vocabulary.rows.toArrow()["term"] if fits_broadcast(vocabulary) else None
    return search(build_term_index(docs, terms=terms), items, k, bm25)


def build_term_index(
    docs: DataFrame, path: str | None = None, terms: pa.ChunkedArray | None = None
) -> TermIndex:
    """Build an inverted index over the full ``text`` of each row, in one pass with no shuffle.

    Each row is a document, even if its ``doc_id`` is null or duplicated. Null text has no terms.
    The index is written to a new directory at ``path``, by default under ``spark.checkpoint.dir``.
    An index restricted to ``terms`` is only valid for queries that use no other terms.
    """
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    index_df = map_batches(
        texts_df, partial(_build_postings, terms), from_arrow_schema(_INDEX_SCHEMA)
    )
    tagged_df = index_df.withColumn(
        "part", F.expr("IF(term IS NULL, 'shards', 'postings')")
    )
    return TermIndex(stage(tagged_df, ["part"], path).rows)


def open_term_index(spark: SparkSession, path: str, *extra_paths: str) -> TermIndex:
    """Load one or more directories written by `build_term_index` as a single index.

    Postings store raw counts rather than weights, so a corpus can be indexed incrementally and
    still rank the same as after a full rebuild.
    """
    schema = from_arrow_schema(_INDEX_SCHEMA).add("part", "string")
    paths = (path, *extra_paths)
    # Shard IDs start at zero in each directory, so interleave them to avoid collisions.
    shard_base = F.col("shard") * len(paths)
    index_dfs = (
        spark.read.schema(schema)
        .parquet(index_path)
        .withColumn("shard", shard_base + i)
        for i, index_path in enumerate(paths)
    )
    return TermIndex(reduce(lambda acc, df: acc.union(df), index_dfs))


def search(
    index: TermIndex,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    stage_thresholds: tuple[float, ...] = OWNER_SHARES,
    terms_per_bundle: int = 10_000,
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term's IDF weight is floor(1000 ln((2N + 2) / (2df + 1))), where N is the number of documents
    with at least one term and df is the term's document frequency. The score is the sum of weight
    times `Bm25.impacts` over the ASCII-lowercased terms of the item's ``text``, including repeats.
    Ranks start at 1, with ties broken by ascending ``doc_id``, nulls last. Only positive scores are
    returned, so an item may have fewer than ``k`` rows. Empty input produces no rows.

    Rows with the same ``item_id``, including null, form one query made of their distinct texts.
    """
    shard_length = F.expr("aggregate(counts, 0L, (total, n) -> total + n)")
    n_docs, n_terms = index.shards.agg(
        F.zeroifnull(F.sum("n_docs")), F.sum(shard_length)
    ).first()
    query_terms = checkpoint(_count_item_terms(items))
    n_bundles = max(ceil(query_terms.count / terms_per_bundle), 1)
    bundled_df = query_terms.rows.withColumn(
        "bundle", F.pmod(F.hash("item_id"), n_bundles)
    )
    terms = _compute_term_weights(index, bundled_df, n_docs, stage_thresholds)

    routing_df = terms.rows.drop("weight")
    routed_df = attach(index.postings, routing_df, ["term"], "inner")
    postings_df = stage(routed_df, ["owner"]).rows.withColumn(
        "bundle", F.explode("bundles")
    )
    shard_bundles_df = index.shards.withColumn(
        "bundle", F.expr(f"explode(sequence(0, {n_bundles - 1}))")
    )
    accumulators_df = attach(
        shard_bundles_df.select(*_SHARD_BUNDLE_KEYS),
        _build_query_bundles(bundled_df, terms),
        ["bundle"],
        "inner",
    )
    accumulators_df = accumulators_df.selectExpr(
        *_SHARD_BUNDLE_KEYS,
        "inline(items)",
        "CAST(array() AS array<smallint>) AS docs",
        "CAST(array() AS array<bigint>) AS scores",
    )
    result_schema = accumulators_df.selectExpr(
        "item_id", "0L AS doc_id", "0L AS score"
    ).schema.toNullable()

    for stage_id in range(len(stage_thresholds) + 1):
        stage_df = (
            postings_df.where(F.col("owner") == stage_id)
            .select(shard_bundles_df.columns)
            .union(shard_bundles_df)
        )
        cogrouped = accumulators_df.groupBy(*_SHARD_BUNDLE_KEYS).cogroup(
            stage_df.groupBy(*_SHARD_BUNDLE_KEYS)
        )
        scorer = _ShardScorer(stage_id, bm25, n_docs, n_terms or 1, k)
        if stage_id < len(stage_thresholds):
            accumulators_df = cogrouped.applyInArrow(
                partial(_ShardScorer.pass_on, scorer), accumulators_df.schema
            )
    candidates_df = cogrouped.applyInArrow(
        partial(_ShardScorer.select, scorer), result_schema
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    top_k_df = keep_top_n(candidates_df, ["item_id"], order, k, "rank")
    return top_k_df.select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class _ShardScorer:
    """Scores a query bundle against one shard, for a single pipeline stage."""

    number: int
    bm25: Bm25
    n_docs: int
    n_terms: int
    k: int

    def pass_on(self, bundle: pa.Table, shard: pa.Table) -> pa.Table:
        """Return the bundle with this stage's scores added to its accumulators."""
        if not len(bundle):
            return bundle
        docs, scores = zip(*self._accumulate(bundle, shard))
        bounds = lengths_to_bounds([len(matched) for matched in docs])
        return (
            bundle.drop_columns(["docs", "scores"])
            .append_column(
                "docs", _to_list_array(bounds, np.concatenate(docs).astype(np.int16))
            )
            .append_column("scores", _to_list_array(bounds, np.concatenate(scores)))
        )

    def select(self, bundle: pa.Table, shard: pa.Table) -> pa.Table:
        """Add the final stage's scores and return the shard's top k documents for each item."""
        results = [np.zeros((3, 0), np.int64)]
        for item, (docs, scores) in enumerate(self._accumulate(bundle, shard)):
            min_score = (
                np.partition(scores, -self.k)[-self.k] if len(scores) > self.k else 0
            )
            candidates = np.flatnonzero(scores >= min_score)
            top_k = candidates[np.argsort(-scores[candidates], kind="stable")[: self.k]]
            results.append(
                np.stack([np.full(len(top_k), item), docs[top_k], scores[top_k]])
            )
        items, docs, scores = np.concatenate(results, axis=1)
        columns = (
            bundle["item_id"].take(items),
            pc.list_flatten(shard["doc_ids"]).take(docs),
            scores,
        )
        return pa.table(list(columns), ["item_id", "doc_id", "score"])

    def _accumulate(
        self, bundle: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        lengths = _flatten_to_numpy(shard.filter(pc.is_null(shard["term"]))["counts"])
        postings = shard.filter(pc.is_valid(shard["term"]))
        docs = _flatten_to_numpy(postings["docs"])
        bounds = lengths_to_bounds(postings["n_docs"].to_numpy())
        norms = self.bm25.norms(lengths, self.n_docs, self.n_terms)
        impacts = self.bm25.impacts(_flatten_to_numpy(postings["counts"]), norms[docs])
        term_slices = dict(
            zip(postings["term"].to_pylist(), map(slice, bounds, bounds[1:]))
        )

        for route, matched, scores in zip(
            bundle["route"], bundle["docs"], bundle["scores"]
        ):
            totals = np.zeros(len(lengths), np.int64)
            totals[matched.values.to_numpy()] = scores.values.to_numpy()
            route_fields = (
                field.to_numpy(zero_copy_only=False) for field in route.values.flatten()
            )
            for stage_id, term, weight in zip(*route_fields):
                if stage_id == self.number and (term_slice := term_slices.get(term)):
                    totals[docs[term_slice]] += weight * impacts[term_slice]
            matched = np.flatnonzero(totals)
            yield matched, totals[matched]


def _count_item_terms(items: DataFrame) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM), 0)).alias("term")
    tokens_df = items.select("item_id", "text").distinct().select("item_id", term)
    return tokens_df.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def _compute_term_weights(
    index: TermIndex,
    bundled_df: DataFrame,
    n_docs: int,
    stage_thresholds: tuple[float, ...],
) -> Measured:
    """Return ``weight``, ``owner`` and ``bundles`` for indexed query terms with a positive IDF."""
    doc_freq = F.col("df")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * doc_freq + 1)))
    stage_id = sum(
        ((doc_freq > threshold * n_docs).cast("int") for threshold in stage_thresholds),
        F.lit(0),
    )
    term_bundles_df = bundled_df.groupBy("term").agg(
        F.collect_set("bundle").alias("bundles")
    )
    term_stats_df = (
        index.postings.groupBy("term")
        .agg(F.sum("n_docs").alias("df"))
        .join(term_bundles_df, "term")
    )
    weights_df = term_stats_df.select(
        "term", weight.alias("weight"), stage_id.alias("owner"), "bundles"
    )
    return checkpoint(weights_df.where("weight > 0"))


def _build_query_bundles(bundled_df: DataFrame, terms: Measured) -> DataFrame:
    """Group ``items`` by bundle, each with a ``route`` array of (owner, term, weight) structs."""
    route_entry = F.struct(
        "owner", "term", (F.col("weight") * F.col("repeats")).alias("weight")
    )
    return (
        attach(bundled_df, terms, ["term"], "inner")
        .groupBy("bundle", "item_id")
        .agg(F.collect_list(route_entry).alias("route"))
        .groupBy("bundle")
        .agg(F.collect_list(F.struct("item_id", "route")).alias("items"))
    )


def _build_postings(
    terms: pa.ChunkedArray | None, batches: Batches
) -> Iterator[pa.RecordBatch]:
    shards = (
        batch.slice(start, SHARD_DOCUMENTS).sort_by("doc_id")
        for batch in slice_text_batches(batches, BATCH_BYTES)
        for start in range(0, len(batch), SHARD_DOCUMENTS)
    )
    for shard, batch in enumerate(shards, TaskContext.get().partitionId() << 32):
        tokens, bounds, *_ = split_words(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
        encoded = tokens.dictionary_encode()
        lengths = np.diff(bounds)
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        pairs = term_ids * SHARD_DOCUMENTS + bounds_to_row_indices(bounds)
        if terms is not None:
            in_vocabulary = pc.is_in(encoded.dictionary, terms.cast(tokens.type))
            pairs = pairs[in_vocabulary.to_numpy(zero_copy_only=False)[term_ids]]
        pairs, counts = np.unique(pairs, return_counts=True)
        term_ids, docs = np.divmod(pairs, SHARD_DOCUMENTS)
        term_bounds = find_run_bounds(term_ids)

        metadata = (
            [np.count_nonzero(lengths)],
            [None],
            [lengths],
            [batch["doc_id"].to_pylist()],
        )
        yield pa.record_batch([[shard], [None], *metadata], schema=_INDEX_SCHEMA)
        shard_terms = encoded.dictionary.take(term_ids[term_bounds[:-1]])
        columns = (
            shard_terms,
            np.diff(term_bounds),
            _to_list_array(term_bounds, docs),
            _to_list_array(term_bounds, counts),
            pa.nulls(len(shard_terms)),
        )
        yield pa.record_batch(
            [np.full(len(shard_terms), shard), *columns], _INDEX_SCHEMA.names
        ).cast(_INDEX_SCHEMA)


def _to_list_array(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.int64)
