"""Train/holdout splitting and model evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.operators.imputation import group_modes
from masterloom.operators.joins import attach
from masterloom.operators.ordering import running_total

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"
HOLDOUT_EVERY = 5


@dataclass(frozen=True)
class PredictionResult:
    """A model's ``predictions`` and its ``quality`` metrics on the holdout set."""

    predictions: DataFrame
    quality: DataFrame


def assign_subset(is_labelled: Column) -> Column:
    """Split labelled articles into holdout (every fifth source row) and training sets."""
    is_holdout = F.col("src_row") % HOLDOUT_EVERY == 0
    return (
        F.when(is_labelled & is_holdout, HOLDOUT)
        .when(is_labelled, TRAIN)
        .otherwise(UNLABELLED)
    )


def in_subset(name: str) -> Column:
    """Check whether a row belongs to the named subset."""
    return F.col("subset") == name


def accuracy(
    predictions: DataFrame, train_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute holdout accuracy for the model and for a per-category majority-class baseline."""
    group_cols = [*by, "level2"]
    modes = group_modes(train_df, ["actual"], group_cols).withColumnRenamed(
        "actual", "group_mode"
    )
    return (
        attach(predictions.filter(in_subset(HOLDOUT)), modes, group_cols)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS held_out"),
            F.expr("avg(int(predicted <=> actual)) AS accuracy"),
            F.expr("avg(int(group_mode <=> actual)) AS group_mode_accuracy"),
        )
    )


def compute_roc_auc(scored_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute ROC AUC: the probability that a positive outscores a negative. Ties count half."""
    counts = scored_df.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    cumulative_df = running_total(
        counts, [], [score_col], F.col("negatives"), "negatives_so_far"
    )
    u_stat = F.expr("sum(positives * (negatives_so_far - negatives / 2))")
    return cumulative_df.agg(
        F.expr("zeroifnull(sum(positives + negatives)) AS held_out"),
        F.try_divide(
            F.try_divide(u_stat, F.sum("positives")), F.sum("negatives")
        ).alias("roc_auc"),
    )
