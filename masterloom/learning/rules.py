"""Decision list classifier that predicts with the highest-confidence rule matching an article.

Based on Yarowsky (ACL 1994). Each rule maps a feature to its most frequent label. Training is an
aggregation and inference is a join, so the model is itself a distributed table: it puts no limit
on vocabulary size or label cardinality, and does not depend on how the data is partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.functions.text import strip_title_markup
from masterloom.operators.imputation import mode_from_counts
from masterloom.operators.joins import attach, join_by_key_frequency
from masterloom.workspace import Measured, stage

WORD = r"[\p{L}\p{M}]{2,}"

# Added to every article so that there is always a fallback rule.
BIAS_FEATURE = 0

# Controls how strongly a feature is down-weighted when its articles have conflicting labels.
AGREEMENT_POWER = 8

RANK = "_rank"


def with_features(articles: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add ``features``: hashes of the category path and title unigrams, bigrams and skip-grams.

    Each word is hashed both alone and with the category. Feature count is linear in title length.
    """
    title = F.lower(strip_title_markup(F.coalesce("ptitle", F.lit(""))))
    paths = [
        f"xxhash64({n}, {', '.join(levels[:n])})" for n in range(1, len(levels) + 1)
    ]
    features_expr = f"""array_distinct(concat(
        array({BIAS_FEATURE}L, {", ".join(paths)}),
        transform(_words, word -> xxhash64(word)),
        transform(_words, word -> xxhash64({paths[-1]}, word)),
        transform(_words, (word, i) -> xxhash64(word, get(_words, i + 1))),
        transform(_words, (word, i) -> xxhash64(word, get(_words, i + 2)))
    ))"""
    tokenized = articles.withColumn(
        "_words", F.regexp_extract_all(title, F.lit(WORD), 0)
    )
    return tokenized.withColumn("features", F.expr(features_expr)).drop("_words")


def train_rules(
    examples: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Train one rule per feature: its most frequent label as ``predicted``, with a ``confidence``.

    The confidence is the label's relative frequency with Laplace smoothing. Features ``seen`` only
    once are dropped as uninformative, except the bias feature. ``by`` trains one model per group.
    """
    exploded = examples.select(*by, label_col, F.explode("features").alias("feature"))
    count = F.col("count")
    return (
        exploded.groupBy(*by, "feature", label_col)
        .count()
        .groupBy(*by, "feature")
        .agg(
            mode_from_counts(F.col(label_col), count).alias("predicted"),
            ((F.max(count) + 1) / (F.sum(count) + 2)).alias("confidence"),
            F.sum(count).alias("seen"),
        )
        .filter(f"seen > 1 OR feature = {BIAS_FEATURE}")
    )


def apply_rules(
    df: DataFrame, rules: DataFrame, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``features`` with the best matching rule's ``predicted`` and ``confidence``.

    ``id_col`` uniquely identifies a row. Both columns are null if its model had no training data.
    """
    join_keys = [*by, "feature"]
    ranked = _add_rank(rules, F.desc("confidence"), "predicted", *join_keys).rows
    exploded = df.withColumn("feature", F.explode("features")).drop("features")
    best_ranks = (
        join_by_key_frequency(
            exploded, ranked.select(*join_keys, "seen", RANK), join_keys, "seen"
        )
        .groupBy(id_col, *df.drop(id_col, "features").columns)
        .agg(F.min(RANK).alias(RANK))
    )
    predictions = attach(
        best_ranks, ranked.select(RANK, "predicted", "confidence"), [RANK]
    )
    return predictions.select(*df.drop("features").columns, "predicted", "confidence")


def compute_label_probabilities(
    examples: DataFrame, label_col: str, id_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``features`` with the ``probability`` of each example's own label, and its ``rival``.

    Each feature votes with the label's leave-one-out frequency, so an example does not vote for
    its own label. Rarer features and those with higher label agreement get more weight.
    ``rival`` is the label of the highest-weighted feature that predicts a different one. Examples
    that share no feature with any other are dropped.
    """
    exploded = examples.withColumn("feature", F.explode("features")).drop("features")
    label_counts = stage(exploded.groupBy(*by, "feature", label_col).count()).rows
    count, support = F.col("count"), F.col("seen")
    feature_stats = label_counts.groupBy(*by, "feature").agg(
        mode_from_counts(F.col(label_col), count).alias("favourite"),
        F.max(count).alias("agreeing"),
        F.sum(count).alias("seen"),
    )
    weight = F.pow((F.col("agreeing") + 1) / (support + 2), AGREEMENT_POWER) / support
    weighted = (
        feature_stats.filter(support > 1).withColumn("weight", weight).drop("agreeing")
    )
    ranked = _add_rank(weighted, F.desc("weight"), "favourite", *by, "feature")
    votes = attach(label_counts, ranked, [*by, "feature"], "inner").select(
        *by,
        "feature",
        label_col,
        "count",
        "weight",
        ((count - 1) / (support - 1)).alias("share"),
        F.when(~F.col("favourite").eqNullSafe(F.col(label_col)), F.col(RANK)).alias(
            RANK
        ),
    )
    scored = (
        join_by_key_frequency(
            exploded, stage(votes), [*by, "feature", label_col], "count", "inner"
        )
        .groupBy(id_col, *exploded.drop(id_col, "feature").columns)
        .agg(
            F.expr("round(sum(weight * share) / sum(weight), 9)").alias("probability"),
            F.min(RANK).alias(RANK),
        )
    )
    return attach(
        scored, ranked.rows.selectExpr(RANK, "favourite AS rival"), [RANK]
    ).drop(RANK)


def _add_rank(rules: DataFrame, *order_by: Column | str) -> Measured:
    """Add an increasing, non-consecutive rank following ``order_by``, which must have no ties.

    Spark can aggregate the minimum of a numeric rank without sorting. Aggregating labels directly
    would first require sorting one row per feature per article.
    """
    return stage(
        rules.orderBy(*order_by).withColumn(RANK, F.monotonically_increasing_id())
    )
