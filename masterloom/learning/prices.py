"""Predict an article's expected price from its title and category."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.functions.prices import is_positive_price
from masterloom.functions.text import strip_title_markup
from masterloom.functions.units import pack_quantity
from masterloom.learning.evaluation import (
    HOLDOUT,
    TRAIN,
    PredictionResult,
    assign_subset,
    in_subset,
)
from masterloom.operators.joins import attach
from masterloom.workspace import stage

TOKEN = r"[\p{L}\p{M}]+|[0-9]+"
TOKEN_BUCKETS = 1024
RIDGE_PENALTY = 1e-4

# Smoothing pseudo-count that shrinks each category's mean log price towards the global mean.
PRIOR_ARTICLES = 3
LEVEL_FEATURES = {
    "category_level": ["level2"],
    "subcategory_level": ["level2", "level3"],
}


def predict_expected_prices(articles: DataFrame) -> PredictionResult:
    """Predict an ``expected_price`` for every article; null only if there is no training data.

    Fits a ridge regression of log price on title tokens, pack size and target-encoded
    categories. The normal equation solver needs only one pass over the data, and the size of
    the problem is independent of the data.
    """
    title = strip_title_markup(F.coalesce("ptitle", F.lit("")))
    examples = stage(
        articles.withColumn("title", title).select(
            "partnum",
            assign_subset(is_positive_price(F.col("price"))).alias("subset"),
            "price",
            "level2",
            "level3",
            F.regexp_extract_all(F.lower("title"), F.lit(TOKEN), 0).alias("tokens"),
            F.log(F.greatest(pack_quantity(F.col("title")), F.lit(1))).alias(
                "log_pack"
            ),
        )
    ).rows
    scored_df = _predict(examples).select(
        "partnum", "subset", "price", "expected_price"
    )
    predictions = stage(scored_df).rows
    error = F.abs(F.log("expected_price") - F.log("price"))
    metrics = predictions.filter(in_subset(HOLDOUT)).agg(
        F.count("*").alias("held_out"),
        F.percentile_approx(error, 0.5).alias("median_log_error"),
    )
    return PredictionResult(predictions, metrics)


def _predict(examples: DataFrame) -> DataFrame:
    examples = examples.withColumn("label", F.when(in_subset(TRAIN), F.log("price")))
    stats = examples.selectExpr(
        "avg(label) mean", "min(label) low", "max(label) high"
    ).first()
    if stats.mean is None:
        return examples.withColumn("expected_price", F.lit(None).cast("double"))

    encoding = F.sum(F.col("label") - stats.mean) / (F.count("label") + PRIOR_ARTICLES)
    features_df = examples
    for name, keys in LEVEL_FEATURES.items():
        features_df = attach(
            features_df, examples.groupBy(*keys).agg(encoding.alias(name)), keys
        )
    features_df = features_df.fillna(0.0, list(LEVEL_FEATURES))

    stages = [
        HashingTF(
            inputCol="tokens", outputCol="words", numFeatures=TOKEN_BUCKETS, binary=True
        ),
        VectorAssembler(
            inputCols=["words", "log_pack", *LEVEL_FEATURES], outputCol="features"
        ),
        LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, standardization=False
        ),
    ]
    model = Pipeline(stages=stages).fit(features_df.filter(in_subset(TRAIN)))
    # Clip predictions to the training range so outlier titles can't produce extreme prices.
    clipped = F.greatest(F.lit(stats.low), F.least(F.lit(stats.high), "prediction"))
    return model.transform(features_df).withColumn("expected_price", F.exp(clipped))
