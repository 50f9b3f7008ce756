"""An interpolated modified Kneser-Ney language model with sharded n-gram counts.

Estimation follows Chen and Goodman (1998). N-grams of order three or higher are sharded by their
two most recent context words, which co-locates everything needed to score them. Bigram and unigram
counts are replicated to the few shards that their first word spans.

A token's probability is factored into its unigram probability and a context-dependent lift. The
lift needs the word's unigram count only for observed bigrams, so that count is stored with each
bigram. The unigram probability is applied one token later, in the shard where the word is the
context. Scoring a corpus therefore takes a single join. The counts are bucketed by route, so the
join shuffles only the corpus, and no task loads the whole model.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from masterloom import storage
from masterloom.llm import parcels
from masterloom.llm.arrays import (
    HashIndex,
    lengths_to_bounds,
    hash_rows,
    bounds_to_row_indices,
    find_run_bounds,
    hash_integers,
    argsort_columns,
    sum_by_keys,
)
from masterloom.llm.ngram_symbols import (
    EDGE,
    FIRST_WORD,
    SymbolTable,
    build_symbol_table,
)
from masterloom.llm.parcels import PARCEL_SCHEMA, Columns, Exchange
from masterloom.llm.tasks import Batches, map_batches, to_record_batches, release_memory
from masterloom.llm.words import slice_text_batches
from masterloom.workspace import new_scratch_path

# Assumed number of unseen words. They share the discounted unigram mass with the observed words.
POSSIBLE_WORDS = 10_000_000

# Count parcels use their n-gram order as the kind. All other parcels use this value.
SCORING_KIND = 0

# Costs are fixed-point integers, so that totals don't depend on summation order.
UNITS_PER_BIT = 2**16

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Fraction of the corpus sampled to estimate the load on each shard. Does not affect results.
LOAD_SAMPLE_FRACTION = 0.02

# Bytes of text that a task encodes at a time. Each token expands to several 64-bit integers.
SLICE_BYTES = 2 * 1024 * 1024

# Occurrences per scoring batch: enough to span many parcels, but few enough to fit the CPU cache.
SCORE_BATCH_SIZE = 16_000

# Routes are hashed into buckets, and extra buckets reduce collisions. The maximum is Spark's limit.
BUCKETS_PER_ROUTE, MAX_BUCKETS = 3, 100_000

# Count table statistics: the number of keys seen 1 to 4 times, the key count, and the total count.
_COUNT_COLUMNS = ("n1", "n2", "n3", "n4", "n_keys", "total")
_STORAGE_SCHEMA = pa.schema(
    [*parcels.ARROW_SCHEMA, *((name, pa.int64()) for name in ("copy", *_COUNT_COLUMNS))]
)


@dataclass(frozen=True)
class Estimates:
    """Model parameters sent to every task. Their size is bounded by the number of short symbols.

    ``short_counts`` holds the unigram counts of the short symbols. ``unigram_total`` is the sum of
    all unigram counts, and ``unseen_probability`` is each word's share of the discounted mass.
    """

    symbols: SymbolTable
    discounts: dict[int, tuple[float, ...]]
    short_counts: np.ndarray
    unigram_total: int
    unseen_probability: float

    def unigram_probability(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities. ``counts`` is used only for rare words."""
        is_short = words < len(self.short_counts)
        counts = np.where(is_short, self.short_counts.take(words, mode="clip"), counts)
        discounted_counts = counts - _get_discounts(counts, self.discounts[1])
        return discounted_counts / max(self.unigram_total, 1) + self.unseen_probability


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``counts`` holds one replica of a shard for each of its routes.

    Shard ``i`` owns the routes in ``range(first_route[i], first_route[i + 1])``.
    """

    estimates: Estimates
    counts: DataFrame
    first_route: np.ndarray


def train_ngram_model(
    train_df: DataFrame,
    order: int = 3,
    n_symbols: int = 32_768,
    tokens_per_shard: int = 400_000,
    corpus: DataFrame | None = None,
    ngrams_per_task: int = 2_000_000,
) -> NgramModel:
    """Train a model by counting all words and n-grams in the ``text`` column of ``train_df``.

    Tokens are runs of alphanumeric characters or of punctuation, with ASCII letters lowercased.
    The ``n_symbols`` most frequent get short symbols, which saves space without affecting results.
    Null text is treated as empty, and an empty DataFrame gives a uniform model. The counts are
    written to the shared scratch directory.

    To mitigate skew, pass a ``corpus`` that is representative of a single scoring run. Any shard
    that would receive more than ``ngrams_per_task`` of its n-grams is replicated, and documents are
    hash-partitioned across the replicas, so that a very common phrase is scored by many tasks.
    This does not affect results either.
    """
    if order < 2 or n_symbols < FIRST_WORD:
        raise ValueError(
            f"order must be at least 2, and n_symbols at least {FIRST_WORD}"
        )
    texts = train_df.select("text")
    symbols = build_symbol_table(texts, order, n_symbols, tokens_per_shard)
    first_route = lengths_to_bounds(
        _estimate_shard_replicas(corpus, symbols, ngrams_per_task)
    )
    shuffle = Exchange(symbols.shards).deliver
    finalize = partial(_finalize_shards, symbols, first_route)

    parcels_df = map_batches(texts, partial(_count_texts, symbols), PARCEL_SCHEMA)
    with _open_bucketed_writer(texts.sparkSession, int(first_route[-1])) as append_rows:
        for n in range(order, 2, -1):
            counts_df = append_rows(
                map_batches(
                    shuffle(parcels_df), finalize, from_arrow_schema(_STORAGE_SCHEMA)
                )
            )
            ngrams_df = counts_df.where(f"kind = {n} AND copy = 0")
            parcels_df = map_batches(
                ngrams_df, partial(_count_continuations, symbols), PARCEL_SCHEMA
            )
        parcels_df = map_batches(
            shuffle(parcels_df), partial(_count_unigrams, symbols), PARCEL_SCHEMA
        )
        counts_df = append_rows(
            map_batches(
                shuffle(parcels_df), finalize, from_arrow_schema(_STORAGE_SCHEMA)
            )
        )
    estimates = _estimate_parameters(symbols, counts_df.where("copy = 0"))
    return NgramModel(
        estimates, counts_df.select(parcels.ARROW_SCHEMA.names), first_route
    )


def perplexities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score each full ``text``, returning ``n_tokens``, ``perplexity`` and ``repetition`` per ``key``.

    ``key`` must be a non-null integer; rows with the same key are scored together. The end of each
    text is also predicted and counts as a token. An out-of-vocabulary word gets only its own share
    of the mass reserved for unseen words, so gibberish does not make a text more likely.

    Repeating a common word does make a text more likely. ``repetition`` detects this: it is the
    fraction of tokens that equal every word in their context.
    """
    exchange = Exchange(int(model.first_route[-1]))
    pack = partial(_pack_occurrences, model.estimates.symbols, model.first_route)
    occurrences = exchange.carry(
        map_batches(docs.select("key", "text"), pack, PARCEL_SCHEMA)
    )
    cogrouped = model.counts.groupBy("route").cogroup(occurrences.groupBy("route"))
    costs = cogrouped.applyInArrow(
        partial(_join_counts, model.estimates, exchange), PARCEL_SCHEMA
    )
    schema = "key bigint, n_tokens bigint, perplexity double, repetition double"
    return map_batches(exchange.deliver(costs), _aggregate_costs, schema)


def estimate_discounts(*count_of_counts: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams seen 1 to 4 times."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * base * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _HashLookup:
    """A vectorized hash-to-value lookup that returns a default for missing hashes."""

    def __init__(self, index: HashIndex, values: np.ndarray, default: float):
        self.index = index
        self.values = np.append(values, default)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values.take(self.index.find(hashes))


class _NgramTable:
    """A shard's n-grams of one order. Each context's n-grams must be complete and contiguous."""

    def __init__(
        self,
        ngrams: Columns,
        counts: np.ndarray,
        priors: np.ndarray,
        discounts: tuple[float, ...],
    ):
        bounds = find_run_bounds(*ngrams[:-1])
        context_hashes = hash_rows(*(words[bounds[:-1]] for words in ngrams[:-1]))
        context_ids = bounds_to_row_indices(bounds)
        ngram_discounts = _get_discounts(counts, discounts)
        context_totals = np.bincount(context_ids, counts)
        discounted_probs = (counts - ngram_discounts) / context_totals[context_ids]
        ngram_hashes = _extend(context_hashes[context_ids], ngrams[-1])
        self.lifts = _HashLookup(
            HashIndex(ngram_hashes), discounted_probs / priors, 0.0
        )
        backoff_weights = np.bincount(context_ids, ngram_discounts) / context_totals
        self.lower_weights = _HashLookup(
            HashIndex(context_hashes), backoff_weights, 1.0
        )

    def interpolate(
        self,
        context_hashes: np.ndarray,
        predicted: np.ndarray,
        lower_lift: np.ndarray | float,
    ) -> np.ndarray:
        return (
            self.lifts[_extend(context_hashes, predicted)]
            + self.lower_weights[context_hashes] * lower_lift
        )


class _Shard:
    """The count tables of one shard, loaded in memory to score n-gram occurrences."""

    def __init__(self, estimates: Estimates, stored: pa.Table):
        self.estimates = estimates
        empty = np.zeros(0, np.int64)
        self.unigram_counts = self.of_predicted = _HashLookup(
            HashIndex(hash_rows(empty)), empty, 0
        )
        self.levels: dict[int, _NgramTable] = {}
        for order, payload in sorted(
            zip(stored["kind"].to_pylist(), stored["payload"])
        ):
            self._hold(order, parcels.unpack(payload.as_py()))

    def score(self, occurrences: Columns) -> Columns:
        """Return the document keys, costs, token counts and repeat counts of the occurrences.

        The end-of-text unigram cost is applied at the start of the text, as both share a symbol.
        """
        *context, predicted, keys, counts = occurrences
        hashes = list(accumulate(context[1:], _extend, initial=hash_rows(context[0])))
        lift = 1.0
        for order, table in self.levels.items():
            lift = table.interpolate(hashes[order - 2], predicted, lift)
        prior = self.estimates.unigram_probability(
            context[0], self.unigram_counts[hashes[0]]
        )
        is_repeat = np.all([word == predicted for word in context], axis=0) & (
            predicted != EDGE
        )
        return keys, counts * _to_log_cost(lift * prior), counts, counts * is_repeat

    def _hold(self, order: int, table: Columns) -> None:
        ngrams, counts = table[:order], table[order]
        if order == 1:
            self.unigram_counts = _HashLookup(HashIndex(hash_rows(*ngrams)), counts, 0)
            return
        if order == 2:
            priors = self.estimates.unigram_probability(ngrams[-1], table[-1])
        else:
            priors = self.of_predicted[hash_rows(ngrams[0], ngrams[-1])]
        self.levels[order] = _NgramTable(
            ngrams, counts, priors, self.estimates.discounts[order]
        )
        if order == 2:
            self.of_predicted = _HashLookup(self.levels[order].lifts.index, priors, 1.0)


def _extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend hashes from `hash_rows` with one more column."""
    return hash_integers(hashes ^ words.view(np.uint64))


def _get_discounts(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.array([0, *discounts])[np.minimum(counts, 3)]


def _to_log_cost(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log2(probabilities) * UNITS_PER_BIT).astype(np.int64)


@contextmanager
def _open_bucketed_writer(spark: SparkSession, routes: int) -> Iterator[Callable]:
    """Yield a function that appends to a new bucketed scratch table and returns the full table.

    Spark only supports bucketed writes through the catalog. The catalog entry is dropped on exit,
    but the data files are kept.
    """
    table_name = f"ngram_counts_{uuid.uuid4().hex}"
    table_path = new_scratch_path(spark, "ngram_counts")

    def append_rows(df: DataFrame) -> DataFrame:
        writer = df.write.bucketBy(
            min(BUCKETS_PER_ROUTE * routes, MAX_BUCKETS), "route"
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            "append",
            path=storage.qualify_path(spark, table_path),
        )
        return spark.table(table_name)

    try:
        yield append_rows
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _estimate_parameters(symbols: SymbolTable, counts_df: DataFrame) -> Estimates:
    summaries = counts_df.groupBy("kind").agg(*map(F.sum, _COUNT_COLUMNS)).collect()
    stats_by_order = dict.fromkeys(
        range(1, symbols.order + 1), [0] * len(_COUNT_COLUMNS)
    )
    stats_by_order.update({order: stats for order, *stats in summaries})
    discounts = {
        order: estimate_discounts(*stats[:4]) for order, stats in stats_by_order.items()
    }

    n1, n2, _, _, n_words, total = stats_by_order[1]
    total_discount = np.dot(discounts[1], (n1, n2, n_words - n1 - n2))
    unseen_prob = (total_discount / total if total else 1.0) / (
        n_words + POSSIBLE_WORDS
    )
    return Estimates(
        symbols,
        discounts,
        _get_short_symbol_counts(symbols.first_hash, counts_df),
        total,
        unseen_prob,
    )


def _get_short_symbol_counts(n_short: int, counts_df: DataFrame) -> np.ndarray:
    def filter_short_symbols(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, shard_parcels in parcels.group_by_route(batches):
            for _, unigrams in shard_parcels:
                yield pa.record_batch(
                    list(unigrams[:, unigrams[0] < n_short]), ["word", "n"]
                )

    short_unigrams = map_batches(
        counts_df.where("kind = 1"), filter_short_symbols, "word bigint, n bigint"
    ).toArrow()
    counts = np.zeros(n_short, np.int64)
    counts[short_unigrams["word"].to_numpy()] = short_unigrams["n"].to_numpy()
    return counts


def _count_texts(symbols: SymbolTable, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        yield _pack_counts(symbols, symbols.encode(batch["text"])[0])


def _count_continuations(
    symbols: SymbolTable, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Emit continuation counts: each lower-order n-gram counts once per distinct preceding word."""
    for _, shard_parcels in parcels.group_by_route(batches):
        for _, (*context, predicted, _) in shard_parcels:
            yield _pack_counts(symbols, [*context[:-1], predicted])


def _pack_counts(symbols: SymbolTable, occurrences: Columns) -> pa.RecordBatch:
    *ngrams, counts = sum_by_keys(occurrences, np.ones_like(occurrences[0]))
    return Exchange(symbols.shards).pack(
        symbols.home(ngrams), len(ngrams), *ngrams, counts
    )


def _count_unigrams(symbols: SymbolTable, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute unigram continuation counts, and route unigrams and bigrams to their scoring shards.

    A frequent word's count is only partial at this stage, so its bigrams store zero instead.
    """
    exchange = Exchange(symbols.shards)
    for _, shard_parcels in parcels.group_by_route(batches):
        context, predicted, counts = parcels.total(
            (table for _, table in shard_parcels), n_keys=2
        )
        words, inverse, unigram_counts = np.unique(
            predicted, return_inverse=True, return_counts=True
        )
        yield exchange.pack(symbols.first_shard(words), 1, words, unigram_counts)
        rare_word_counts = np.where(
            predicted < symbols.first_hash, 0, unigram_counts[inverse]
        )
        positions, shards = symbols.copies_for_scoring(context)
        bigrams = (
            column[positions]
            for column in (context, predicted, counts, rare_word_counts)
        )
        yield exchange.pack(shards, 2, *bigrams)


def _finalize_shards(
    symbols: SymbolTable, first_route: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Emit one parcel per order and route, with statistics that skip n-grams held by earlier shards."""
    for shard, shard_parcels in parcels.group_by_route(batches):
        for order, tables in groupby(shard_parcels, key=itemgetter(0)):
            if order == 2:
                table = np.concatenate([table for _, table in tables], axis=1)
                table = table.take(argsort_columns(table[0]), axis=1)
                counts = table[order][symbols.first_shard(table[0]) == shard]
            else:
                *_, counts = table = parcels.total(
                    (table for _, table in tables), order
                )
            payload = parcels.pack(np.zeros_like(table[0]), order, *table)["payload"][
                0
            ].as_py()
            count_of_counts = [np.count_nonzero(counts == k) for k in (1, 2, 3, 4)]
            stats = *count_of_counts, len(counts), counts.sum()
            routes = enumerate(range(first_route[shard], first_route[shard + 1]))
            rows = (
                (route, order, payload, replica, *stats) for replica, route in routes
            )
            yield from to_record_batches(rows, _STORAGE_SCHEMA, rows_at_once=1)


def _estimate_shard_replicas(
    corpus: DataFrame | None, symbols: SymbolTable, ngrams_per_task: int
) -> np.ndarray:
    def count_loads(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            *ngrams, _, _ = _count_occurrences(symbols, batch["text"])
            loads = np.unique(symbols.shard(ngrams), return_counts=True)
            yield pa.record_batch(list(loads), ["shard", "load"])

    replica_counts = np.ones(symbols.shards, np.int64)
    if corpus is not None:
        sample = corpus.select("text").sample(LOAD_SAMPLE_FRACTION, seed=0)
        loads = map_batches(sample, count_loads, "shard bigint, load bigint").groupBy(
            "shard"
        )
        required_replicas = F.ceil(
            F.sum("load") / LOAD_SAMPLE_FRACTION / ngrams_per_task
        ).alias("copies")
        hot_shards = loads.agg(required_replicas).where("copies > 1").toArrow()
        replica_counts[hot_shards["shard"].to_numpy()] = hot_shards["copies"].to_numpy()
    return replica_counts


def _count_occurrences(symbols: SymbolTable, texts: pa.Array) -> Columns:
    """Return n-grams sorted by most recent context word, with row indices and per-row counts."""
    ngrams, rows = symbols.encode(texts)
    # Fill the sort key's spare low bits with a hash to make duplicates adjacent. Duplicates split
    # by a hash collision are harmless: they are emitted as separate entries.
    word_bits = int(ngrams[0].max(initial=1)).bit_length()
    sort_prefix = ngrams[0].astype(np.uint64) << (64 - word_bits)
    sort_indices = np.argsort(sort_prefix | hash_rows(rows, *ngrams[1:]) >> word_bits)
    columns = [column[sort_indices] for column in (*ngrams, rows)]
    bounds = find_run_bounds(*columns)
    *ngrams, rows = (column[bounds[:-1]] for column in columns)
    return *ngrams, rows, np.diff(bounds)


def _pack_occurrences(
    symbols: SymbolTable, first_route: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    exchange = Exchange(int(first_route[-1]))
    replica_counts = np.diff(first_route)
    for batch in slice_text_batches(batches, SLICE_BYTES):
        *ngrams, rows, counts = _count_occurrences(symbols, batch["text"])
        keys = batch["key"].to_numpy()[rows]
        shards = symbols.shard(ngrams)
        routes = first_route[shards] + _hash_partition(keys, replica_counts[shards])
        yield exchange.pack(routes, SCORING_KIND, *ngrams, keys, counts)


def _join_counts(
    estimates: Estimates, exchange: Exchange, stored: pa.Table, occurrences: pa.Table
) -> pa.Table:
    """Load a shard's counts, score its occurrences in batches, and pack per-document partial sums."""

    def iter_partial_sums() -> Iterator[Columns]:
        for _, route_parcels in parcels.group_by_route(occurrences.to_batches()):
            shard = _Shard(estimates, stored)
            chunks = parcels.coalesce_tables(
                (table for _, table in route_parcels), SCORE_BATCH_SIZE
            )
            yield from parcels.partial_sums(map(shard.score, chunks))

    packed = [
        exchange.pack(_hash_partition(s[0], exchange.routes), SCORING_KIND, *s)
        for s in iter_partial_sums()
    ]
    release_memory()
    return pa.Table.from_batches(packed, parcels.ARROW_SCHEMA)


def _aggregate_costs(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, route_parcels in parcels.group_by_route(batches):
        keys, costs, n_tokens, n_repeats = parcels.total(
            table for _, table in route_parcels
        )
        columns = [
            keys,
            n_tokens,
            np.exp2(costs / UNITS_PER_BIT / n_tokens),
            n_repeats / n_tokens,
        ]
        yield pa.record_batch(columns, ["key", "n_tokens", "perplexity", "repetition"])


def _hash_partition(keys: np.ndarray, n_partitions: np.ndarray | int) -> np.ndarray:
    """Hash each key to a partition ID below ``n_partitions``. Deterministic across task retries."""
    return (hash_integers(keys) >> 33).astype(np.int64) * n_partitions >> 31
