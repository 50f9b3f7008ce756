"""Predict catalog classes and trade codes, and flag existing codes that are likely wrong.

``enriched_df`` is the output of ``operators.enrichment.attach_trade_codes``, without imputation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.functions.identifiers import standard_trade_code
from masterloom.functions.text import empty_to_null
from masterloom.learning import evaluation
from masterloom.learning.evaluation import (
    HOLDOUT,
    TRAIN,
    PredictionResult,
    assign_subset,
    in_subset,
)
from masterloom.learning.rules import (
    apply_rules,
    compute_label_probabilities,
    train_rules,
    with_features,
)
from masterloom.operators.enrichment import TRADE_CODES
from masterloom.operators.ordering import number_rows
from masterloom.workspace import stage

CATALOG_CLASSES = ("level3", "unspsccode", "eclass")
CATEGORY_PATH = ("level2", "level3")
NOT_CONTROLLED = "NCL00"


def predict_labels(
    articles: DataFrame, label_cols: Sequence[str], levels: Sequence[str]
) -> PredictionResult:
    """Predict each of ``label_cols`` from the title and ``levels``, sharing the same stages.

    Predictions cover holdout and unlabelled articles, with one row per article and ``column_name``.
    """
    id_cols = ["partnum", "src_row", "level2", "features"]
    features_df = stage(
        with_features(articles, levels).select(*id_cols, *label_cols)
    ).rows
    examples = features_df.unpivot(
        id_cols, list(label_cols), "column_name", "actual"
    ).withColumn("subset", assign_subset(F.col("actual").isNotNull()))
    by = ["column_name"]
    train_df = examples.filter(in_subset(TRAIN))
    rules = train_rules(train_df, "actual", by)
    predictions = stage(
        apply_rules(examples.filter(~in_subset(TRAIN)), rules, "src_row", by)
    ).rows
    return PredictionResult(predictions, evaluation.accuracy(predictions, train_df, by))


def predict_catalog_classes(articles: DataFrame) -> PredictionResult:
    """Predict subcategory, UNSPSC and ECLASS from the title and the category."""
    return predict_labels(articles, CATALOG_CLASSES, ["level2"])


def predict_commodity_codes(enriched_df: DataFrame) -> PredictionResult:
    """Predict the customs code from the title and both category levels."""
    return predict_labels(enriched_df, ["commodity"], CATEGORY_PATH)


def predict_export_control_risk(enriched_df: DataFrame) -> PredictionResult:
    """Score how likely an article is export-controlled, from 0 to 1, or 0.5 if no rule applies."""
    is_controlled = empty_to_null(F.upper(F.trim("eccn"))) != NOT_CONTROLLED
    labelled = with_features(enriched_df, CATEGORY_PATH).withColumn(
        "controlled", is_controlled
    )
    subset = assign_subset(F.col("controlled").isNotNull()).alias("subset")
    examples = stage(
        labelled.select("partnum", "src_row", subset, "controlled", "features")
    ).rows
    rules = train_rules(examples.filter(in_subset(TRAIN)), "controlled")
    scored_df = apply_rules(
        examples.filter(~in_subset(TRAIN)), rules, "src_row"
    ).selectExpr(
        "partnum",
        "subset",
        "controlled",
        "coalesce(if(predicted, confidence, 1 - confidence), 0.5D) AS risk",
    )
    scored_df = stage(scored_df).rows
    holdout_df = scored_df.filter(in_subset(HOLDOUT))
    return PredictionResult(
        scored_df, evaluation.compute_roc_auc(holdout_df, "controlled", "risk")
    )


def find_suspect_trade_codes(
    enriched_df: DataFrame, max_probability: float = 0.1
) -> DataFrame:
    """Find codes that are rare among similar articles, ranked per ``code_kind`` for review.

    Codes that mark an article as uncontrolled when similar articles are controlled rank first,
    followed by the least probable codes. Codes are normalized before comparison, so formatting
    differences such as an extra dot are not flagged.
    """
    # The text before a title's first comma is the product name; the rest describes the variant.
    product_key = F.xxhash64(
        *CATEGORY_PATH, F.lower(F.substring_index("ptitle", ",", 1)), F.lit(",")
    )
    features_df = with_features(enriched_df, CATEGORY_PATH).select(
        "partnum",
        "src_row",
        F.array_append("features", product_key).alias("features"),
        *TRADE_CODES
    )
    examples = (
        stage(features_df)
        .rows.unpivot(
            ["partnum", "src_row", "features"], None, "code_kind", "given_code"
        )
        .withColumn("code", standard_trade_code("given_code"))
        .filter("code IS NOT NULL")
    )
    suspect_codes = (
        compute_label_probabilities(examples, "code", "src_row", ["code_kind"])
        .filter(F.col("probability") < max_probability)
        .withColumn("can_wait", F.col("code") != NOT_CONTROLLED)
    )
    order_cols = ["can_wait", "probability", "src_row"]
    return number_rows(
        suspect_codes, ["code_kind"], order_cols, "review_rank"
    ).selectExpr(
        "code_kind",
        "review_rank",
        "partnum",
        "given_code",
        "rival AS expected_code",
        "probability",
        "NOT can_wait AS understates_control",
    )
