"""Change detection between versions of a table.

Both pairing functions return the struct columns ``old`` and ``new``. Each is null when the row
is missing from that side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterloom.functions.text import join_matching_names


def pair_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two tables on a unique, non-null key."""
    return old_df.selectExpr(key, "struct(*) AS old").join(
        new_df.selectExpr(key, "struct(*) AS new"), key, "full"
    )


def pair_consecutive_versions(
    df: DataFrame, keys: Sequence[str], version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Pair each row with its previous version, using a single shuffle.

    ``version_col`` must number the versions consecutively, with at most one row per key and
    version. A row missing from the next version is reported at that version, so callers must
    join the result to the versions that actually exist.
    """
    window = Window.partitionBy(*keys).orderBy(version_col)
    version = F.col(version_col)
    row = F.struct(*columns)
    null_row = F.lit(None)
    lagged_df = df.withColumns(
        {
            "_old": F.when(
                F.lag(version_col).over(window) == version - 1, F.lag(row).over(window)
            ),
            "_stays": F.lead(version_col).over(window).eqNullSafe(version + 1),
        }
    )
    current_pair = F.struct(
        version.alias(version_col), F.col("_old").alias("old"), row.alias("new")
    )
    removal_pair = F.struct(
        (version + 1).alias(version_col), row.alias("old"), null_row.alias("new")
    )
    pairs = F.when(F.col("_stays"), F.array(current_pair)).otherwise(
        F.array(current_pair, removal_pair)
    )
    return lagged_df.select(*keys, F.inline(pairs))


def describe_changes(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to the pairs that differ, and add ``change_type`` and ``changed_columns``."""
    old, new = F.col("old"), F.col("new")
    changed_columns = join_matching_names(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in columns}
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return pairs_df.filter(~old.eqNullSafe(new)).withColumns(
        {
            "change_type": change_type,
            "changed_columns": F.when(change_type == "changed", changed_columns),
        }
    )
