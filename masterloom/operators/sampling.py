"""Reproducible random samples of an exact size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterloom.operators.joins import attach
from masterloom.operators.ordering import running_total
from masterloom.workspace import stage

ROWS_PER_BUCKET = 65_536


def draw_sample(
    df: DataFrame,
    key: str,
    size_fn: Callable[[Column], Column],
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample ``size_fn(population)`` rows from each group without replacement.

    Rows are ranked by the MD5 hash of ``seed`` and ``key``, which must be unique. The result adds
    each row's rank as ``draw`` and the group size as ``population``. A hash prefix splits each
    group into evenly sized buckets. Their row counts identify the buckets that contain the sample
    and their offsets, so only those buckets are sorted, each independently.
    """
    population = stage(df)
    prefix_length = len(f"{population.count // ROWS_PER_BUCKET:x}")
    key_hash = F.md5(F.concat_ws(":", F.lit(str(seed)), key))
    hashed_df = population.rows.withColumn("_ticket", key_hash)
    hashed_df = hashed_df.withColumn(
        "_bucket", F.substring("_ticket", 1, prefix_length)
    )

    sample_size = size_fn(F.col("population"))
    counts_df = hashed_df.groupBy(*by, "_bucket").count()
    buckets_df = (
        running_total(
            counts_df, by, ["_bucket"], F.col("count"), "_through", "population"
        )
        .selectExpr(*by, "_bucket", "population", "_through - count AS _before")
        .filter(F.col("_before") < sample_size)
    )
    bucket_window = Window.partitionBy(*by, "_bucket").orderBy("_ticket", key)
    return (
        attach(hashed_df, buckets_df, [*by, "_bucket"], "inner")
        .withColumn("draw", F.col("_before") + F.row_number().over(bucket_window))
        .filter(F.col("draw") <= sample_size)
        .drop("_ticket", "_bucket", "_before")
    )
