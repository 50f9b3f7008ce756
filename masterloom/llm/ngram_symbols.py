"""Integer encoding of text for the n-gram model, and assignment of n-grams to shards.

Each word maps to an integer symbol: its frequency rank if it is frequent, and its hash otherwise,
so the vocabulary size is unbounded. N-grams are stored as columns of symbols: the context, most
recent word first, followed by the predicted word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from masterloom.llm.arrays import lengths_to_bounds, hash_rows, bounds_to_row_indices
from masterloom.llm.parcels import Columns
from masterloom.llm.tasks import Batches, map_batches
from masterloom.llm.words import (
    WORDS_AND_PUNCTUATION,
    Words,
    hash_words,
    split_words,
    slice_text_batches,
)
from masterloom.workspace import checkpoint

# ``EDGE`` means start of text (BOS) in a context, and end of text (EOS) as the predicted word.
EDGE, FIRST_WORD = range(2)

# Extra bits in a rare word's hash, beyond those needed to index the vocabulary. This keeps the
# collision rate below one word in a million for any vocabulary size.
SPARE_BITS = 20

# Every task holds one integer per shard, so the shard count is capped. Past it, shards get larger.
MAX_SHARDS = 2**22


@dataclass(frozen=True)
class SymbolTable:
    """Maps words to symbols and n-grams to shards. The frequent ``words`` get short symbols.

    Sharding range-partitions the unit interval. Each short symbol owns the range between two
    ``borders``, sized by its share of the training text. Shards split the interval evenly, so a
    frequent word spans many shards, and the n-gram's next symbol selects one of them. Every other
    word maps to a single point in the last range.
    """

    order: int
    words: pa.Array
    borders: np.ndarray
    shards: int
    hash_bits: int

    @property
    def first_hash(self) -> int:
        """The lowest hash-based symbol. All symbols below it are short symbols."""
        return FIRST_WORD + len(self.words)

    def encode(self, texts: pa.Array) -> tuple[Columns, np.ndarray]:
        """Return one n-gram per token and per end of text, along with their source row indices."""
        tokens, bounds, *_ = _tokens(texts)
        encoded = tokens.dictionary_encode()
        rows = bounds_to_row_indices(bounds)
        dictionary = encoded.dictionary
        indices = encoded.indices.to_numpy()

        ranks = (
            pc.fill_null(pc.index_in(dictionary, self.words), -1)
            .to_numpy()
            .astype(np.int64)
        )
        rare_indices = np.flatnonzero(ranks < 0)
        ranks[rare_indices] = len(self.words) + (
            hash_words(dictionary.take(rare_indices)) >> (64 - self.hash_bits)
        )
        symbols = ranks[indices] + FIRST_WORD

        pad_width = self.order - 1
        padded = np.full(len(symbols) + pad_width * len(bounds), EDGE, np.int64)
        padded[np.arange(len(symbols)) + pad_width * (rows + 1)] = symbols
        rows = bounds_to_row_indices(bounds + np.arange(len(bounds)))
        positions = np.arange(len(rows)) - rows + pad_width * (rows + 1)
        return [padded[positions - lag] for lag in (*range(1, self.order), 0)], rows

    def shard(self, ngrams: Columns) -> np.ndarray:
        """Return the shard that scores each n-gram."""
        low, high = self._stretch(ngrams[0])
        fraction = (hash_rows(*ngrams[:2]) >> 40) / 2**24
        return self._shard_at(np.minimum(low + fraction * (high - low), high))

    def home(self, ngrams: Columns) -> np.ndarray:
        """Return the shard that counts each n-gram. Bigrams are partitioned by predicted word.

        This co-locates a rare word's bigrams and spreads a frequent word's across its shards.
        """
        return self.shard(ngrams if len(ngrams) > 2 else ngrams[::-1])

    def first_shard(self, symbols: np.ndarray) -> np.ndarray:
        """Return the first shard that each word spans."""
        return self._shard_at(self._stretch(symbols)[0])

    def copies_for_scoring(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode ``symbols`` into positions and shards, with one entry per shard a word spans."""
        first, last = map(self._shard_at, self._stretch(symbols))
        bounds = lengths_to_bounds(last - first + 1)
        positions = bounds_to_row_indices(bounds)
        return (
            positions,
            first[positions] + np.arange(len(positions)) - bounds[positions],
        )

    def _stretch(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        range_ids = np.minimum(symbols, self.first_hash)
        low = self.borders[range_ids]
        high = self.borders[range_ids + 1]
        low += (symbols - range_ids) / 2**self.hash_bits * (high - low)
        return low, np.where(range_ids == self.first_hash, low, high)

    def _shard_at(self, points: np.ndarray) -> np.ndarray:
        return np.minimum((points * self.shards).astype(np.int64), self.shards - 1)


def build_symbol_table(
    texts: DataFrame, order: int, n_symbols: int, tokens_per_shard: int
) -> SymbolTable:
    """Assign at most ``n_symbols`` short symbols to the most frequent words in the ``text`` column."""
    partial_counts = map_batches(texts, _count_words, "word string, n bigint")
    observation = Observation()
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.observe(
        observation, F.sum("n").alias("tokens"), F.count("*").alias("words")
    )
    sort_keys = F.col("word").isNotNull(), F.desc("n"), "word"
    top_words_df = checkpoint(
        counts.orderBy(*sort_keys).limit(1 + n_symbols - FIRST_WORD)
    ).rows
    (_, n_texts), *top_words = top_words_df.coalesce(1).orderBy(
        *sort_keys
    ).collect() or [(None, 0)]
    n_tokens, n_words = (
        itemgetter("tokens", "words")(observation.get) if n_texts else (0, 0)
    )

    top_counts = [n for _, n in top_words]
    context_counts = np.array(
        [max(n_texts, 1), *top_counts, n_tokens - n_texts - sum(top_counts)]
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return SymbolTable(
        order=order,
        words=pa.array([word for word, _ in top_words], pa.large_string()),
        borders=lengths_to_bounds(context_counts) / context_counts.sum(),
        shards=min(max(parallelism, ceil(n_tokens / tokens_per_shard)), MAX_SHARDS),
        hash_bits=n_words.bit_length() + SPARE_BITS,
    )


def _tokens(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), WORDS_AND_PUNCTUATION)


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts. Rows with a null word hold the number of texts."""
    for batch in slice_text_batches(batches):
        words, counts = pc.value_counts(_tokens(batch["text"]).tokens).flatten()
        yield pa.record_batch({"word": words.cast(pa.string()), "n": counts})
        yield pa.record_batch({"word": pa.nulls(1, pa.string()), "n": [len(batch)]})
