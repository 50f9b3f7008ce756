"""Mode imputation. The mode ignores nulls, and ties resolve to the smallest value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.operators.joins import attach
from masterloom.workspace import Measured, ensure_measured


def mode_from_counts(value: Column, frequency: Column) -> Column:
    """Aggregate precomputed value counts to the most frequent non-null value."""
    sort_key = F.struct((-frequency).alias("votes"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def group_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with the mode of each column, using a single scan.

    Counts are pre-aggregated by group and value, so unlike with Spark's ``mode``, no task ever
    holds all values of a group in memory.
    """
    counts_df = df.groupingSets(
        [[*by, column] for column in columns], *by, *columns
    ).count()
    return group_modes_from_counts(counts_df, columns, by)


def group_modes_from_counts(
    counts_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`group_modes` from rows that each hold the ``count`` of one column's value."""
    return counts_df.groupBy(*by).agg(
        *(mode_from_counts(F.col(c), F.col("count")).alias(c) for c in columns)
    )


def impute_global_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's mode over the whole table."""
    return fill_from(df, group_modes(df, columns), by=())


def impute_group_mode(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill nulls with the mode of the row's group, if the group has any non-null values.

    Null keys form their own group. If ``by`` is empty, the whole table is one group.
    """
    return fill_from(df, group_modes(df, columns, by), by)


def fill_from(
    df: DataFrame, defaults: DataFrame | Measured, by: Sequence[str]
) -> DataFrame:
    """Fill nulls from the same-named columns of ``defaults``, which has one row per group."""
    if not by:
        defaults_df = defaults.rows if isinstance(defaults, Measured) else defaults
        defaults_row = defaults_df.select(F.struct("*")).scalar()
        return df.withColumns(
            {name: F.coalesce(name, defaults_row[name]) for name in defaults_df.columns}
        )
    defaults = ensure_measured(defaults)
    aliases = {
        name: f"_default_{name}" for name in defaults.rows.columns if name not in by
    }
    joined_df = attach(df, defaults.renamed(aliases), by)
    fill_exprs = {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    return joined_df.withColumns(fill_exprs).drop(*aliases.values())
