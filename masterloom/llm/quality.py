"""Document quality filtering by perplexity under a language model trained on trusted text."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterloom.llm.ngram_model import NgramModel, perplexities, train_ngram_model
from masterloom.llm.tasks import frugally
from masterloom.operators.joins import attach, fits_broadcast
from masterloom.workspace import checkpoint, stage

# Quantiles are exact over log-scale perplexity buckets spaced about 0.5% apart.
LEVELS_PER_DOUBLING = 128

# Minimum good examples (plus one bad example) required to fit a language's quantile from labels.
MIN_GOOD_EXAMPLES = 4

# Number of candidate values when fitting the quantile pooled across all languages.
POOLED_STEPS = 1000

# Documents are scored in this many sequential splits, so only one split's n-grams use scratch
# disk at a time. This does not affect the results.
SCORING_PARTS = 3


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 3,
    holdout_modulus: int = 4,
    default_quantile: float | None = None,
    max_repetition: float = 0.2,
) -> DataFrame:
    """Train an n-gram model on the documents labelled good, then classify all documents.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``
    (1 or 0) for a subset of them. Perplexity is biased low on training data, so one in
    ``holdout_modulus`` good texts is held out along with its duplicates. The holdout set and the
    documents labelled bad are used to fit each language's cutoff quantile. Languages with too few
    examples use ``default_quantile`` or, if it is unset, a quantile pooled across all languages.

    Perplexity does not penalize a text that repeats one common word, so a separate rule rejects
    documents whose ``repetition`` exceeds ``max_repetition`` and excludes them as examples.

    Returns the columns of `score_documents` and `apply_quantiles`, one row per input row; empty
    input gives empty output. Labels containing nulls are ignored, and a document with conflicting
    labels is treated as bad. Without labels, no document is rejected on perplexity.
    """
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    doc_labels = checkpoint(
        valid_labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    )
    is_holdout = F.pmod(F.xxhash64("text"), holdout_modulus) == 0
    df = docs.select("doc_id", "lang", "text", is_holdout.alias("held_out"))

    train_df = attach(
        df.filter("NOT held_out"), doc_labels, ["doc_id"], "inner"
    ).filter("good")
    if not fits_broadcast(doc_labels):
        # Training reads its input twice; materialize it so the label join only shuffles once.
        train_df = stage(train_df.select("text")).rows
    with frugally(docs.sparkSession):
        model = train_ngram_model(train_df, order, corpus=_parts(df)[0])
        scored = score_documents(df, model, carry=("lang", "held_out"))

    has_low_repetition = F.col("repetition") <= max_repetition
    label = F.when(
        has_low_repetition & (F.col("held_out") | ~F.col("good")), F.col("good")
    )
    examples = (
        attach(scored, doc_labels, ["doc_id"])
        .withColumn("good", label)
        .drop("held_out")
    )
    classified = apply_quantiles(
        examples, default_quantile, good_weight=holdout_modulus
    )
    return classified.withColumn("kept", F.col("kept") & has_low_repetition)


def filter_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows that pass `classify_quality`, preserving all input columns."""
    rejected = classify_quality(docs, labels).filter(
        "NOT kept AND perplexity IS NOT NULL"
    )
    keyed_docs = docs.filter(_has_words()).select(
        _document_key(), F.struct("*").alias("row")
    )
    return attach(
        keyed_docs, rejected.select("key").distinct(), ["key"], "anti"
    ).select("row.*")


def score_documents(
    docs: DataFrame, model: NgramModel, carry: tuple[str, ...] = ("lang",)
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``perplexity``, ``repetition`` and the ``carry`` columns per row.

    The key is the document ID, or a hash of the text if the ID is null. Rows with the same ID get
    the same score. Null or whitespace-only texts get null scores.
    """
    split_scores = (stage(perplexities(split, model)).rows for split in _parts(docs))
    scores = stage(reduce(DataFrame.union, split_scores))
    keyed_docs = docs.select(
        "doc_id", _document_key(), *carry, _has_words().alias("has_words")
    )
    keyed_docs = keyed_docs if fits_broadcast(scores) else stage(keyed_docs).rows
    metrics = (
        f"IF(has_words, {name}, NULL) AS {name}"
        for name in ("perplexity", "repetition")
    )
    return attach(keyed_docs, scores, ["key"]).selectExpr(
        "doc_id", "key", *carry, *metrics
    )


def apply_quantiles(
    scored: DataFrame, default_quantile: float | None = None, good_weight: int = 1
) -> DataFrame:
    """Mark documents as kept if their perplexity is within the cutoff quantile for their ``lang``.

    If the optional ``good`` column has enough true and false examples for a language, its quantile
    minimizes misclassifications, with good examples weighted by ``good_weight``. Ties resolve to
    the midpoint. Other languages use ``default_quantile``. If that is unset, they use a quantile
    fitted on the within-language ranks of all examples, raised as needed to keep all of the
    language's own good examples. If the pooled data also has too few good examples, no cutoff is
    applied. A null ``lang`` is treated as a separate language. Equal perplexities get the same
    result, and rows with a null perplexity are rejected.

    Adds the row's ``quantile``, its language's ``keep_quantile`` and ``max_perplexity``, and
    ``kept``. Window functions run only on per-language histograms, bounded by the bucket count.
    """
    if "good" not in scored.columns:
        scored = scored.withColumn("good", F.lit(None).cast("boolean"))
    bucketed = stage(
        scored.withColumn("level", F.ceil(F.log2("perplexity") * LEVELS_PER_DOUBLING))
    )
    histogram = (
        bucketed.rows.dropna(subset="level")
        .groupBy("lang", "level")
        .agg(
            F.count("*").alias("n"),
            F.count_if("good").alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
        )
    )
    cutoffs = _cut(checkpoint(histogram).rows, default_quantile, good_weight)
    classified = attach(bucketed.rows, cutoffs, ["lang", "level"])
    return classified.fillna({"kept": False}).drop("good", "level")


def _cut(
    histogram: DataFrame, default_quantile: float | None, good_weight: int
) -> DataFrame:
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy("level")

    def running_sum(column: str) -> Column:
        return F.sum(column).over(cumulative_window)

    def lang_agg(agg_expr: str) -> Column:
        return F.expr(agg_expr).over(lang_window)

    fallback = default_quantile
    if fallback is None:
        fraction_below = (running_sum("n") - F.col("n")) / lang_agg("sum(n)")
        pooled = _fit_pooled_quantile(
            histogram.withColumn("below", fraction_below), good_weight
        )
        fallback = F.greatest(
            F.lit(pooled), lang_agg("max(IF(n_good > 0, quantile, NULL))")
        )

    errors = running_sum("n_bad") + good_weight * (
        lang_agg("sum(n_good)") - running_sum("n_good")
    )
    # Any cutoff between a bucket and the next non-empty bucket produces the same errors.
    midpoint = (
        lang_agg("min(IF(best, level, NULL))") + lang_agg("max(IF(best, next, NULL))")
    ) / 2
    keep_quantile = F.when(
        (lang_agg("sum(n_good)") >= MIN_GOOD_EXAMPLES) & (lang_agg("sum(n_bad)") > 0),
        lang_agg("max(IF(level <= middle, quantile, NULL))"),
    ).otherwise(fallback)
    return (
        histogram.withColumn("quantile", running_sum("n") / lang_agg("sum(n)"))
        .withColumn("errors", errors)
        .withColumn(
            "next", F.coalesce(F.lead("level").over(cumulative_window), "level")
        )
        .withColumn("best", F.col("errors") == lang_agg("min(errors)"))
        .withColumn("middle", midpoint)
        .withColumn("keep_quantile", keep_quantile)
        .withColumn("cut", lang_agg("min(IF(quantile >= keep_quantile, level, NULL))"))
        .withColumn("max_perplexity", F.pow(2.0, F.col("cut") / LEVELS_PER_DOUBLING))
        .withColumn("kept", F.col("level") <= F.col("cut"))
        .select("lang", "level", "quantile", "keep_quantile", "max_perplexity", "kept")
    )


def _fit_pooled_quantile(histogram: DataFrame, good_weight: int) -> float:
    """Return the single cutoff quantile that minimizes misclassifications across all languages.

    Pools ranks rather than perplexities: a language with little training data has uniformly high
    perplexities and would be rejected entirely under the other languages' thresholds.
    """
    bucket = F.floor(F.col("below") * POOLED_STEPS)
    good_counts, bad_counts = np.zeros((2, POOLED_STEPS), np.int64)
    for idx, n_good, n_bad in (
        histogram.groupBy(bucket).sum("n_good", "n_bad").collect()
    ):
        good_counts[idx], bad_counts[idx] = n_good, n_bad
    if good_counts.sum() < MIN_GOOD_EXAMPLES:
        return 1.0
    errors = bad_counts.cumsum() + good_weight * (
        good_counts.sum() - good_counts.cumsum()
    )
    best_buckets = np.flatnonzero(errors == errors.min())
    return (int(best_buckets[len(best_buckets) // 2]) + 1) / POOLED_STEPS


def _parts(docs: DataFrame) -> list[DataFrame]:
    texts = docs.filter(_has_words()).select(_document_key(), "text")
    split_id = F.pmod(F.xxhash64("key"), SCORING_PARTS)
    return [texts.filter(split_id == i) for i in range(SCORING_PARTS)]


def _document_key() -> Column:
    return F.coalesce("doc_id", F.xxhash64("text")).alias("key")


def _has_words() -> Column:
    return F.col("text").rlike(r"[^\x20\x09-\x0D]")
