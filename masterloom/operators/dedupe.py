"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows per key, ranked from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle. Each input task emits
    at most ``n`` rows per key, so a heavily skewed key costs no more than any other.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key, preserving its nulls. Null keys form one group."""
    return keep_top_n(df, keys, order_by, 1, "_rank").drop("_rank")
