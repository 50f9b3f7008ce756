"""Null count and currency profiling for raw tables. Each profile aggregates in a single scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from masterloom.functions.versions import (
    CURRENCY_PRIORITY,
    DEFAULT_CURRENCY,
    file_currency,
)
from masterloom.operators.enrichment import TRADE_CODES


class NullCountObserver:
    """Collects a :func:`null_profile` during a write, avoiding an extra scan."""

    def __init__(self, spark: SparkSession, columns: Iterable[str]):
        self._spark = spark
        self._columns = list(columns)
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Register null count metrics on ``df``, leaving its rows unchanged."""
        return df.observe(self._observation, *_null_counts(df, self._columns))

    def profile(self) -> DataFrame:
        """Return the null counts. Call this after the observed DataFrame has been written."""
        count_exprs = [
            F.lit(n).cast("bigint").alias(name)
            for name, n in self._observation.get.items()
        ]
        return _as_profile(self._spark.range(1, numPartitions=1).select(*count_exprs))


def null_profile(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Return one row per column with its ``null_count``. Counts NaN but not empty strings."""
    return _as_profile(
        df.agg(*_null_counts(df, df.columns if columns is None else columns))
    )


def count_missing_codes(
    articles: DataFrame, columns: Sequence[str] = TRADE_CODES
) -> DataFrame:
    """Count the articles that need each trade code imputed, whether unmatched or blank."""
    return null_profile(articles, columns)


def distinct_currencies(
    df: DataFrame, currency_col: str = "curr", by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct currency label, including null, with its ``row_count``."""
    return df.groupBy(*by, currency_col).agg(F.count("*").alias("row_count"))


def detect_currency(
    df: DataFrame,
    currency_col: str = "curr",
    priority: Mapping[str, str] = CURRENCY_PRIORITY,
    default: str = DEFAULT_CURRENCY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the single ``currency`` that a catalog, or each catalog in ``by``, is published in."""
    return df.groupBy(*by).agg(
        file_currency(F.col(currency_col), priority, default).alias("currency")
    )


def _null_counts(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    float_cols = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    null_checks = {
        c: F.isnull(c) | F.isnan(c) if c in float_cols else F.isnull(c) for c in columns
    }
    return [
        F.count_if(is_missing).alias(name) for name, is_missing in null_checks.items()
    ]


def _as_profile(counts_df: DataFrame) -> DataFrame:
    return counts_df.unpivot([], None, "column_name", "null_count")
