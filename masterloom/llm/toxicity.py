"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a short vector of latent factors, and every pair of terms in a
text contributes the dot product of their vectors. The model can therefore learn that an insult and
a group mention are toxic together even if neither is alone, in time linear in the number of terms.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.llm.arrays import (
    lengths_to_bounds,
    look_up,
    bounds_to_row_indices,
    row_sums,
    find_run_bounds,
    sum_by_key,
)
from masterloom.llm.tasks import Batches, map_batches
from masterloom.llm.words import ALPHANUMERIC, split_words, slice_text_batches
from masterloom.operators.dedupe import keep_first
from masterloom.workspace import stage

# Odd multipliers that map a term's 32-bit hash to buckets in the model's table.
HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

# Terms are words and their prefixes, which act as stems to match inflected forms. Several prefix
# lengths are used because stem length varies widely between languages.
STEM_LENGTHS = (4, 6, 8)

# Feature value of a term that, with full confidence, occurs only in toxic texts.
MAX_TERM_BOOST = 5

# Minimum fraction of a text's sum of squared feature values that dropout keeps in a training step.
MIN_KEEP_FRACTION = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training.

    Training runs on the driver, on a pseudorandom sample of at most ``max_examples`` labelled
    documents with at most ``max_example_terms`` terms in total. The parameter table has
    ``2 ** table_bits`` rows regardless of vocabulary size; colliding terms share a row.
    """

    max_examples: int = 20_000
    max_example_terms: int = 10_000_000
    table_bits: int = 18
    factors: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 64
    learning_rate: float = 0.5
    factor_rate: float = 0.1
    factor_decay: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size parameter table, indexed by term hash, of weights followed by latent factors.

    A term's default feature value is 1 / sqrt(terms in the text), which normalises for length.
    A term associated with toxic labels uses its boost (``emphasis``) if that is larger, so that a
    long text does not dilute it. Boosts are written to several buckets and read as their minimum,
    so that a harmless word that collides with an insult in one bucket does not inherit its boost.
    """

    emphasis: np.ndarray
    parameters: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.forward(*self.features(*hash_terms(texts)))[0]

    def features(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return sparse features as parameter table indices, values and per-text bounds."""
        buckets = _bucket_indices(hashes, len(self.parameters))
        defaults = (1 / np.sqrt(np.maximum(np.diff(bounds), 1))).astype(np.float32)
        values = np.maximum(
            _lookup_min(self.emphasis, buckets), np.repeat(defaults, np.diff(bounds))
        )
        return buckets[0], values, bounds

    def forward(
        self, indices: np.ndarray, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probabilities, parameters scaled by feature value, and their per-text sums."""
        scaled = self.parameters.take(indices, axis=0) * values[:, None]
        sums = row_sums(scaled, bounds)
        self_interactions = row_sums(
            np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:]), bounds
        )
        interactions = (np.square(sums[:, 1:]).sum(axis=1) - self_interactions) / 2
        return _sigmoid(self.bias + sums[:, 0] + interactions), scaled, sums


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's lowercased words and stems as a ragged array."""
    tokens, bounds, *_ = split_words(texts, ALPHANUMERIC)
    encoded = tokens.dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary)
    stems = (
        pc.utf8_slice_codeunits(words, 0, n).dictionary_encode() for n in STEM_LENGTHS
    )
    hashes = np.stack(
        [_hash(words), *(_hash(s.dictionary)[s.indices.to_numpy()] for s in stems)]
    )
    pairs = _sorted_distinct(
        bounds_to_row_indices(bounds) << 32 | encoded.indices.to_numpy()
    )
    keys = _sorted_distinct(hashes.take(pairs & 0xFFFFFFFF, axis=1) | pairs >> 32 << 32)
    return keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(bounds)) << 32)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label (1 or 0).

    Labels with a null id or value are ignored, and conflicting labels resolve to 1. Examples are
    deduplicated by ``doc_id`` and by text. The result is deterministic regardless of row order.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    text_hash = F.xxhash64(F.lit(config.seed), "text").alias("lot")
    input_df = labelled_docs.select(
        F.col("doc_id").cast("bigint"), text_hash, "toxic", "text"
    )
    examples = map_batches(
        input_df,
        _featurize_batches,
        "doc_id bigint, lot bigint, toxic boolean, n_terms bigint, terms binary",
    )
    examples = stage(keep_first(examples, ["doc_id"], ["lot"])).rows

    # At most one row per sampled id remains, so sizes are safe to collect before the terms.
    sizes = (
        examples.select("lot", "doc_id", "n_terms")
        .toPandas()
        .sort_values(["lot", "doc_id"])
    )
    over_limit_hashes = sizes["lot"][
        sizes["n_terms"].cumsum() > config.max_example_terms
    ]
    if len(over_limit_hashes):
        examples = examples.where(F.col("lot") < int(over_limit_hashes.iloc[0]))
    rows_by_hash = {
        row.lot: row
        for row in sorted(examples.select("lot", "toxic", "terms").collect())
    }
    texts = [np.frombuffer(row.terms, np.uint32) for row in rows_by_hash.values()]
    return fit(
        texts, np.array([row.toxic for row in rows_by_hash.values()], bool), config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold, else 0).

    The score depends only on the row's full ``text``. Null or empty text is scored from the bias
    alone. A model trained on no examples always scores 0.5. Empty input returns an empty DataFrame.
    """

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}
            )

    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    scored_df = map_batches(input_df, score_partition, "doc_id bigint, score double")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit(
    texts: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimise log loss with mini-batch AdaGrad on texts given as distinct term hashes.

    To offset class imbalance, toxic examples are weighted by the square root of the clean-to-toxic
    ratio, with a minimum weight of 1.
    """
    rng = np.random.default_rng(config.seed)
    parameters = np.zeros((2**config.table_bits, 1 + config.factors), np.float32)
    bias = np.log([(labels.sum() + 1) / ((~labels).sum() + 1)])
    model = ToxicityModel(
        _build_boost_table(texts, labels, len(parameters)), parameters, bias
    )

    batches = []
    for start in range(0, len(texts), config.batch_size):
        batch = texts[start : start + config.batch_size]
        features = model.features(
            np.concatenate(batch), lengths_to_bounds(list(map(len, batch)))
        )
        batches.append((*features, labels[start : start + config.batch_size]))
    # Factors need random initialisation to get a gradient, but unused rows must stay at zero.
    is_used = np.zeros(len(parameters), bool)
    for indices, *_ in batches:
        is_used[indices] = True
    parameters[is_used, 1:] = rng.normal(0, 0.01, (is_used.sum(), config.factors))
    toxic_weight = max(np.exp(-bias.item() / 2), 1)
    epochs = max(config.epochs, ceil(config.min_steps / max(len(batches), 1)))

    rates = np.float32([config.learning_rate, *[config.factor_rate] * config.factors])
    grad_sq_sums = np.ones_like(parameters)
    bias_grad_sq_sum = 1.0
    for _ in range(epochs):
        for batch_index in rng.permutation(len(batches)):
            indices, values, bounds, targets = batches[batch_index]
            values = _apply_dropout(values, bounds, rng)
            probs, scaled, sums = model.forward(indices, values, bounds)
            errors = ((probs - targets) * np.where(targets, toxic_weight, 1)).astype(
                np.float32
            )

            # Partial derivatives: the sum of the other terms' factors for a factor, 1 for a weight.
            rows = bounds_to_row_indices(bounds)
            partials = sums.take(rows, axis=0) - scaled
            partials[:, 0] = 1
            active, gradient = sum_by_key(
                indices, partials * (errors[rows] * values)[:, None]
            )
            gradient[:, 1:] += config.factor_decay * parameters[active, 1:]
            grad_sq_sums[active] += np.square(gradient)
            parameters[active] -= rates * gradient / np.sqrt(grad_sq_sums[active])
            bias_grad_sq_sum += errors.sum() ** 2
            bias -= config.learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return model


def _apply_dropout(
    values: np.ndarray, bounds: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Drop each term with probability 0.5 and scale the rest by up to 2 to compensate.

    This makes frequently co-occurring insults predictive individually. A text never loses its only
    insult: if the kept fraction is below ``MIN_KEEP_FRACTION``, the text's mask is inverted.
    """
    squares = np.square(values)
    rows = bounds_to_row_indices(bounds)
    keep_mask = rng.random(len(values), np.float32) < 0.5
    fraction = (
        row_sums(squares * keep_mask, bounds)[rows] / row_sums(squares, bounds)[rows]
    )
    invert = fraction < MIN_KEEP_FRACTION
    return (
        values
        * (keep_mask != invert)
        / np.maximum(np.where(invert, 1 - fraction, fraction), 0.5)
    )


def _build_boost_table(
    texts: Sequence[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """Build a table holding the maximum boost of the terms in each bucket.

    Insults in low-resource languages are too rare to stand out among all toxic texts, so a second
    pass compares only the toxic texts without a strongly boosted term against the clean texts.
    """
    table = _likelihood_ratio_boosts(texts, labels, size)
    max_boosts = [
        _lookup_min(table, _bucket_indices(text, size)).max(initial=0) for text in texts
    ]
    remaining = np.flatnonzero(~labels | (np.array(max_boosts) < MAX_TERM_BOOST / 2))
    return np.maximum(
        table,
        _likelihood_ratio_boosts(
            [texts[i] for i in remaining], labels[remaining], size
        ),
    )


def _likelihood_ratio_boosts(
    texts: Sequence[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """Compute boosts that are quadratic in the excess of a term's toxic rate over the base rate.

    The excess is weighted by a confidence derived from the likelihood ratio against the base rate,
    with a multiple-testing correction for the number of recurring terms.
    """

    def count_terms(term_arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            np.concatenate([np.zeros(0, np.uint32), *term_arrays]), return_counts=True
        )

    all_terms, counts = count_terms(texts)
    terms, n_toxic = count_terms(
        text for text, is_toxic in zip(texts, labels) if is_toxic
    )
    base_rate = (n_toxic.sum() + 1) / (counts.sum() + 2)
    n_total = look_up(all_terms, counts, terms, 0)

    toxic_rate = np.clip(n_toxic / n_total, 1e-6, 1 - 1e-6)
    n_clean = n_total - n_toxic
    llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    confidence = _sigmoid(llr - np.log(np.count_nonzero(counts > 1) + 1))
    excess = confidence * np.maximum(toxic_rate - base_rate, 0) / (1 - base_rate)
    table = np.zeros(size, np.float32)
    for buckets in _bucket_indices(terms, size):
        np.maximum.at(
            table, buckets, (MAX_TERM_BOOST * np.square(excess)).astype(np.float32)
        )
    return table


def _lookup_min(table: np.ndarray, buckets: list[np.ndarray]) -> np.ndarray:
    return reduce(np.minimum, map(table.take, buckets))


def _bucket_indices(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """Return several independent bucket indices per hash. ``size`` must be a power of two."""
    return [
        hashes * np.uint32(multiplier) >> (33 - size.bit_length())
        for multiplier in HASH_MULTIPLIERS
    ]


def _featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        hashes, bounds = hash_terms(batch["text"])
        terms = pa.array(
            [text.tobytes() for text in np.split(hashes, bounds[1:-1])], pa.binary()
        )
        with_counts = batch.drop_columns("text").append_column(
            "n_terms", np.diff(bounds)
        )
        yield with_counts.append_column("terms", terms)


def _sorted_distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys, axis=None)
    return keys[find_run_bounds(keys)[:-1]]


def _hash(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(crc32, encoded), np.int64, len(words))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
