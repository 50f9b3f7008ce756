"""Approximate profiling that shuffles compact sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.workspace import checkpoint

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14

# A group's sketches, one per input task, are pre-merged in this many buckets before the final merge.
NUM_MERGE_BUCKETS = 256
MERGE_BUCKET_COLUMN = "_merger"


def approx_cardinalities(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts, per group and in total.

    Distinct counts exclude nulls. The total (``is_total``) is the union of the group sketches,
    so it needs no second scan.
    """
    # Hash the values first, because HLL sketches skip empty strings and those must be counted.
    hash_exprs = {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns
    }
    partial_df = (
        _with_merge_bucket(df.withColumns(hash_exprs))
        .groupBy(by, MERGE_BUCKET_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            *(F.hll_sketch_agg(name, HLL_BITS).alias(name) for name in columns),
        )
    )
    merge_exprs = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    ]
    groups_df = checkpoint(partial_df.groupBy(by).agg(*merge_exprs)).rows
    total_df = groups_df.agg(*merge_exprs)
    sketches_df = groups_df.withColumn("is_total", F.lit(False)).unionByName(
        total_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in columns]
    return sketches_df.select("is_total", by, "row_count", *estimates)


def approx_frequent(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the strings that make up at least ``min_support`` of a column's non-null values.

    Uses a single scan. The sketch error is below 25% of ``min_support``, so a cutoff at 75% of it
    returns every qualifying value and none with less than half the required support.
    """
    max_tracked = math.ceil(15 / min_support)
    top_k = math.ceil(2 / min_support)
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )
    partial_df = (
        _with_merge_bucket(unpivoted_df)
        .groupBy("column_name", MERGE_BUCKET_COLUMN)
        .agg(
            F.expr("count(*) AS cells"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
        )
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.expr("sum(cells) AS non_null_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    return (
        merged_df.selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= F.col("non_null_rows") * (0.75 * min_support))
        .selectExpr(
            "column_name",
            "item AS frequent_value",
            "count AS estimated_rows",
            "non_null_rows",
        )
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an observed value per group and ``pct`` (0.1% rank error) and the exact ``size``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        df.dropna(subset=value_col)
        .groupBy(*by)
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx(value_col, probabilities, 1000).alias(value_col),
        )
        .withColumn("pct", F.lit(list(percentiles)))
    )
    return quantiles_df.select(*by, "size", F.inline(F.arrays_zip("pct", value_col)))


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        MERGE_BUCKET_COLUMN, F.spark_partition_id() % NUM_MERGE_BUCKETS
    )
