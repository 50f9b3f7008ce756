"""Skew-tolerant window computations over ordered groups.

A plain window processes each group in a single task. Here the rows are range partitioned into
slices of roughly equal size, so a large group spans many slices. Windows run within each slice,
and the context they need from other slices takes at most two rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterloom.operators.joins import attach, join_null_safe
from masterloom.workspace import checkpoint

SLICE_COLUMN = "_slice"


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    group_total: str | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, and optionally the group total.

    ``order_by`` must be unique within a group, and ``value`` must not be null.
    """
    cross_slice_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    partitioned_df = _with_cross_slice_context(
        _range_partition(df, by, order_by),
        by,
        summary={"_sum": F.sum(value)},
        context={
            "_before": F.sum("_sum").over(
                cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_others": F.sum("_sum").over(Window.partitionBy(*by)) - F.col("_sum"),
        },
    )
    slice_window = Window.partitionBy(*by, SLICE_COLUMN)
    running_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {output_col: F.sum(value).over(running_window) + F.zeroifnull("_before")}
    if group_total:
        totals[group_total] = F.sum(value).over(slice_window) + F.zeroifnull("_others")
    return partitioned_df.withColumns(totals).drop(SLICE_COLUMN, "_before", "_others")


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers within each group, beginning at ``start``."""
    numbered_df = running_total(df, by, order_by, F.lit(1), output_col)
    return numbered_df.withColumn(output_col, F.col(output_col) + (start - 1))


def renumber_contiguously(
    df: DataFrame, group_col: str, index_col: str, output_col: str
) -> DataFrame:
    """Number all rows from 1 by ``group_col`` and ``index_col``, without sorting them.

    ``index_col`` must be a mostly dense integer that is unique within its group, such as a line
    number. A bitmap records the indexes in use, and a row's number is the count of set bits up to
    and including its own. Scans ``df`` twice.
    """
    word_index = F.shiftright(index_col, 6)
    page_index = F.shiftright(index_col, 12)
    bit_offset = f"int(`{index_col}` & 63)"
    indexed_df = df.withColumns(
        {"_page": page_index, "_word": word_index.bitwiseAND(63)}
    )
    bitmap_df = indexed_df.groupBy(group_col, "_page", "_word").agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_offset})) AS _taken")
    )
    cumulative_df = running_total(
        bitmap_df, [], [group_col, "_page", "_word"], F.bit_count("_taken"), "_last"
    )
    pages_df = cumulative_df.groupBy(group_col, "_page").agg(
        F.expr(
            "map_from_entries(collect_list(struct(_word, struct(_taken, _last)))) AS _words"
        )
    )
    remaining_bits = (
        f"bit_count(shiftrightunsigned(_words[_word]._taken, {bit_offset}))"
    )
    row_number = F.expr(f"_words[_word]._last - {remaining_bits} + 1")
    return attach(indexed_df, pages_df, [group_col, "_page"]).select(
        *df.columns, row_number.alias(output_col)
    )


def with_neighbours(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the group's ``first`` row and each row's ``previous`` and ``next`` rows.

    Each is a struct of ``order_by`` and ``columns``, or null beyond a group boundary.
    """
    row = F.struct(*order_by, *columns)
    cross_slice_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    partitioned_df = _with_cross_slice_context(
        _range_partition(df, by, order_by),
        by,
        summary={"_head": F.min(row), "_tail": F.max(row)},
        context={
            "first": F.first("_head").over(cross_slice_window),
            "previous": F.lag("_tail").over(cross_slice_window),
            "next": F.lead("_head").over(cross_slice_window),
        },
    )
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order_by)
    neighbours = {
        "first": F.coalesce("first", F.first(row).over(slice_window)),
        "previous": F.coalesce(F.lag(row).over(slice_window), "previous"),
        "next": F.coalesce(F.lead(row).over(slice_window), "next"),
    }
    return partitioned_df.withColumns(neighbours).drop(SLICE_COLUMN)


def forward_fill(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in a column with the last preceding non-null value in the group.

    Applied to the union of two tables, this implements an as-of join.
    """
    cross_slice_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.when(F.col(column).isNotNull(), F.struct(*order_by))
    partitioned_df = _with_cross_slice_context(
        _range_partition(df, by, order_by),
        by,
        summary={"_tail": F.max_by(column, sort_key)},
        context={
            "_carried": F.last("_tail", ignorenulls=True).over(cross_slice_window)
        },
    )
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_non_null = F.coalesce(
        F.last(column, ignorenulls=True).over(running_window), "_carried"
    )
    return partitioned_df.withColumn(column, last_non_null).drop(
        SLICE_COLUMN, "_carried"
    )


def lower_median(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact ceil(n / 2)-th smallest non-null value per group. Scans ``df`` twice.

    A quantile sketch with 0.1% rank error bounds the median by the 49th and 51st percentiles.
    Clamping all values to these bounds preserves the median and leaves only about 2% of the
    distinct values to shuffle and sort.
    """
    values_df = df.select(*by, F.col(value_col).alias(output_col)).filter(
        F.col(output_col).isNotNull()
    )
    bounds_df = values_df.groupBy(*by).agg(
        F.percentile_approx(output_col, [0.49, 0.51], 1000).alias("_ends")
    )
    clamped = F.greatest(
        F.col("_ends")[0], F.least(F.col("_ends")[1], F.col(output_col))
    )
    counts_df = (
        attach(values_df, bounds_df, by).groupBy(*by, clamped.alias(output_col)).count()
    )
    return (
        running_total(
            counts_df, by, [output_col], F.col("count"), "_through", group_total="_size"
        )
        .filter("2 * _through >= _size AND 2 * (_through - count) < _size")
        .select(*by, output_col)
    )


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range partition rows into slices, checkpointing so all readers see the same boundaries."""
    partitioned_df = df.repartitionByRange(*by, *order_by)
    return checkpoint(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    ).rows


def _with_cross_slice_context(
    partitioned_df: DataFrame,
    by: Sequence[str],
    summary: Mapping[str, Column],
    context: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``summary`` per group and slice, and join back the ``context`` derived from it.

    Only a slice's first and last groups can span other slices, which limits the broadcast to two
    rows per slice. The context is null for all other groups, and when there is only one slice.
    """
    boundary_rows_df = partitioned_df
    if by:
        group_key = F.struct(*by)
        bounds_df = partitioned_df.groupBy(SLICE_COLUMN).agg(
            F.array(F.min(group_key), F.max(group_key)).alias("_groups")
        )
        boundary_groups_df = F.broadcast(bounds_df.select(F.inline("_groups")))
        boundary_rows_df = join_null_safe(
            partitioned_df, boundary_groups_df, by, "semi"
        )
    summary_df = boundary_rows_df.groupBy(*by, SLICE_COLUMN).agg(
        *(expr.alias(name) for name, expr in summary.items())
    )
    context_df = summary_df.withColumns(dict(context)).drop(*summary)
    if partitioned_df.rdd.getNumPartitions() <= 1:
        context_df = context_df.filter("false")
    return join_null_safe(partitioned_df, F.broadcast(context_df), [*by, SLICE_COLUMN])
