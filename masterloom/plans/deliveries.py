"""Currency detection, version labels and completeness checks for delivered catalog files.

Delivery rows are only aggregated here. Windows and joins then run on the delivery register,
which has one row per file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masterloom.functions.versions import (
    CURRENCY_PRIORITY,
    DEFAULT_CURRENCY,
    file_currency,
    build_version_labels,
)
from masterloom.operators.enrichment import assign_first_seen_ids
from masterloom.operators.joins import attach
from masterloom.operators.profiling import distinct_currencies
from masterloom.sinks.archive import PARTITION_SCHEMA, write_raw_snapshot
from masterloom.sinks.versions import VERSION_KEYS
from masterloom.workspace import checkpoint

# Sort key that orders deliveries from oldest to newest.
RUN_ORDER = ("run_at", "delivery_id")


def label_deliveries(
    deliveries: DataFrame, history: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add ``row_count``, ``currency``, version labels and ``is_current`` to the delivery register.

    The latest non-empty delivery is current for its period and currency. ``extra_aggs`` are
    additional per-delivery aggregates to compute in the same scan.
    """
    delivery_stats = history.groupBy("delivery_id").agg(
        F.count("*").alias("row_count"),
        file_currency(F.col("curr")).alias("currency"),
        *extra_aggs,
    )
    recency = F.when(F.col("row_count") > 0, F.struct(*RUN_ORDER))
    is_latest = recency == F.max(recency).over(Window.partitionBy(*VERSION_KEYS))
    return (
        deliveries.join(delivery_stats, "delivery_id", "left")
        .fillna({"row_count": 0, "currency": DEFAULT_CURRENCY})
        .withColumns(build_version_labels(F.col("run_at"), F.col("currency")))
        .withColumn("is_current", F.coalesce(is_latest, F.lit(False)))
    )


def archive_deliveries(
    labels: DataFrame, history: DataFrame, root: str, rebalance: bool = True
) -> None:
    """Archive all rows of each known delivery by period and currency, even if it is superseded.

    ``rebalance`` first repartitions by delivery, splitting large ones, to avoid small files.
    Disable it to skip the shuffle if ``history`` is already partitioned by delivery.
    """
    rows = history.hint("rebalance", "delivery_id") if rebalance else history
    partition_values = labels.withColumn(
        "run_date", F.col("run_at").cast("date")
    ).select(*PARTITION_SCHEMA)
    write_raw_snapshot(attach(rows, partition_values, ["delivery_id"], "inner"), root)


def summarize_currency_labels(history: DataFrame) -> DataFrame:
    """List each delivery's currency labels; ``mixed`` flags more than one recognized label."""
    is_known = F.coalesce(F.col("curr").isin(*CURRENCY_PRIORITY), F.lit(False))
    currency_counts = checkpoint(distinct_currencies(history, by=["delivery_id"])).rows
    labels = currency_counts.withColumn("known", is_known)
    mixed_flags = labels.groupBy("delivery_id").agg(
        (F.count_if("known") > 1).alias("mixed")
    )
    return attach(labels, mixed_flags, ["delivery_id"])


def check_delivery_quality(
    deliveries: DataFrame,
    history: DataFrame,
    min_row_count_percent: int = 80,
    max_null_increase_points: int = 10,
) -> DataFrame:
    """Flag row count drops and null rate increases against the currency's previous version."""
    price = F.col("volumeprice")
    null_checks = {
        "null_prices": price.isNull() | price.isNaN(),
        "null_level3": F.col("level3").isNull(),
    }
    null_counts = [
        F.count_if(is_missing).alias(name) for name, is_missing in null_checks.items()
    ]
    labels = label_deliveries(deliveries, history, *null_counts).filter("row_count > 0")

    month_index = F.year("run_at") * 12 + F.month("run_at")
    currency_window = Window.partitionBy("currency").orderBy(month_index)
    prior_months_window = currency_window.rangeBetween(Window.unboundedPreceding, -1)
    baseline_candidate = F.when(
        F.col("is_current"),
        F.struct("period", "delivery_id", "row_count", *null_checks),
    )

    # Compare rates by cross-multiplying, using decimals to avoid rounding errors and overflow.
    def as_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(16, 0)")

    row_count = as_decimal("row_count")
    baseline_count = as_decimal("baseline.row_count")
    increases = [
        as_decimal(name) * baseline_count - as_decimal(f"baseline.{name}") * row_count
        for name in null_checks
    ]
    too_few_rows = row_count * 100 < baseline_count * min_row_count_percent
    too_many_nulls = (
        F.greatest(*increases) * 100
        > row_count * baseline_count * max_null_increase_points
    )
    return (
        labels.withColumn(
            "baseline", F.max(baseline_candidate).over(prior_months_window)
        )
        .select(
            "delivery_id",
            F.col("baseline.delivery_id").alias("baseline_delivery_id"),
            "row_count",
            *null_checks,
            F.coalesce(too_few_rows, F.lit(False)).alias("too_short"),
            F.coalesce(too_many_nulls, F.lit(False)).alias("too_many_gaps"),
        )
        .withColumn("passed", F.expr("NOT (too_short OR too_many_gaps)"))
    )


def stable_group_ids(
    deliveries: DataFrame, history: DataFrame, start: int = 201
) -> DataFrame:
    """Map per-delivery group IDs to IDs that remain stable across later deliveries."""
    local_ids = assign_first_seen_ids(history, start=start, by=["delivery_id"])
    with_run_order = attach(
        local_ids, deliveries.select(*RUN_ORDER), ["delivery_id"], "inner"
    )
    appearances = with_run_order.withColumn(
        "appearance", F.struct(*RUN_ORDER, "first_src_row")
    )
    stable_ids = assign_first_seen_ids(
        appearances, order_by="appearance", start=start, name="stable_group_id"
    )
    return attach(
        with_run_order, stable_ids.drop("first_appearance"), ["level2"]
    ).select("delivery_id", "level2", "catalog_group_id", "stable_group_id")
