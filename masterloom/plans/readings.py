"""Audit every web shop price reading, not just the latest one per article.

Readings are not deduplicated per article first, so frequently observed articles are hot keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masterloom.concurrency import run_concurrently
from masterloom.config import AuditRules
from masterloom.functions.prices import MATCH, MISMATCH, price_status, round_price
from masterloom.operators.articles import get_sellable_articles
from masterloom.operators.joins import attach
from masterloom.operators.ordering import number_rows, running_total
from masterloom.plans.deliveries import RUN_ORDER
from masterloom.workspace import Measured, checkpoint, stage

NOT_LISTED = "not_listed"
NO_VERSION = "no_version"


def readings_since(readings: DataFrame, run_date: date, currency: str) -> DataFrame:
    """Return the readings in ``currency`` observed on or after ``run_date``."""
    start = F.lit(run_date).cast("timestamp_ntz")
    return readings.filter(
        (F.col("currency") == currency) & (F.col("observed_at") >= start)
    )


def materialize_price_list(articles: DataFrame, by: Sequence[str] = ()) -> Measured:
    """Stage the reference prices, skipping articles with no part number and thus no shop page."""
    with_partnum = articles.dropna(subset="partnum")
    return stage(with_partnum.selectExpr(*by, "partnum", "price", "true AS listed"))


def classify_readings(
    readings: DataFrame,
    prices: Measured,
    tolerance: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the listed ``price`` and a ``status`` (not_listed for unknown articles) to readings."""
    status = F.when(F.col("listed").isNull(), NOT_LISTED).otherwise(
        price_status(F.col("price"), F.col("observed_price"), tolerance)
    )
    return (
        attach(readings, prices, [*by, "partnum"])
        .withColumn("observed_price", round_price(F.col("observed_price")))
        .withColumn("status", status)
        .drop("listed")
    )


def find_mismatch_episodes(
    articles: DataFrame,
    readings: DataFrame,
    run_date: date,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Return one row per episode of consecutive price mismatches for an article.

    This is a gaps-and-islands problem: an episode's mismatches and the match that ends it all have
    the same number of preceding matches, so that count serves as the grouping key.
    """
    recent = readings_since(readings, run_date, rules.currency).dropna(
        subset="observed_price"
    )
    classified = (
        classify_readings(recent, materialize_price_list(articles), rules.tolerance)
        .filter(F.col("status").isin(MATCH, MISMATCH))
        .selectExpr(
            "partnum", "observed_at", "reading_id", f"status = '{MISMATCH}' AS wrong"
        )
        .distinct()
    )
    is_mismatch = F.col("wrong")
    observed_at = F.col("observed_at")
    match_flag = (~is_mismatch).cast("long")
    episodes = (
        running_total(
            classified,
            ["partnum"],
            ["observed_at", "reading_id"],
            match_flag,
            "right_so_far",
        )
        .groupBy("partnum", (F.col("right_so_far") - match_flag).alias("run"))
        .agg(
            F.min(F.when(is_mismatch, observed_at)).alias("first_seen"),
            F.max(F.when(is_mismatch, observed_at)).alias("last_seen"),
            F.count_if(is_mismatch).alias("readings"),
            F.min(F.when(~is_mismatch, observed_at)).alias("resolved_at"),
        )
        .filter("readings > 0")
    )
    return number_rows(episodes, ["partnum"], ["run"], "episode").select(
        "partnum", "episode", "first_seen", "last_seen", "readings", "resolved_at"
    )


def audit_against_price_in_force(
    labels: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    readings: DataFrame,
    run_date: date,
    currency: str = "EUR",
) -> DataFrame:
    """Audit each reading against the catalog in effect for its currency when it was observed.

    ``catalog`` is the current export, effective from ``run_date``. It has no ``delivery_id``.
    """
    current_export = catalog.sparkSession.range(1).select(
        F.lit(currency).alias("currency"),
        F.lit(run_date).cast("timestamp_ntz").alias("run_at"),
    )
    deliveries = labels.filter("row_count > 0").select("currency", *RUN_ORDER)
    catalogs = deliveries.unionByName(current_export, allowMissingColumns=True)
    all_rows = history.unionByName(catalog, allowMissingColumns=True)
    versioned_readings, prices = run_concurrently(
        catalog.sparkSession,
        lambda: _join_effective_catalog(readings, catalogs),
        lambda: materialize_price_list(
            get_sellable_articles(all_rows, by=["delivery_id"]), by=["delivery_id"]
        ),
    )
    # A reading with no catalog also has a null delivery_id, but must not join to the export prices.
    has_version = F.col("run_at").isNotNull()
    masked_readings = versioned_readings.withColumn(
        "partnum", F.when(has_version, F.col("partnum"))
    )
    classified = classify_readings(masked_readings, prices, by=["delivery_id"])
    status = F.when(has_version, F.col("status")).otherwise(NO_VERSION).alias("status")
    return classified.select(
        "reading_id", "delivery_id", "run_at", "price", status
    ).distinct()


def _join_effective_catalog(readings: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Add ``run_at`` and ``delivery_id`` with an as-of join on currency and time.

    Catalog validity intervals are bucketed by day. Each reading joins to its day and filters that
    day's few intervals, which avoids both sorting the readings and join fan-out.
    """
    window = Window.partitionBy("currency").orderBy(
        "run_at", F.asc_nulls_last("delivery_id")
    )
    intervals = checkpoint(
        catalogs.withColumn("ends_at", F.lead("run_at").over(window))
    ).rows
    last_day = intervals.agg(F.max(F.to_date("run_at"))).scalar()
    days = F.sequence(F.to_date("run_at"), F.coalesce(F.to_date("ends_at"), "last_day"))
    intervals_by_day = (
        intervals.withColumn("last_day", last_day)
        .withColumn("day", F.explode(days))
        .groupBy("currency", "day")
        .agg(F.collect_list(F.struct(*RUN_ORDER, "ends_at")).alias("terms"))
    )
    observed_at = F.col("observed_at")
    effective_intervals = F.filter(
        "terms",
        lambda t: (t.run_at <= observed_at)
        & (t.ends_at.isNull() | (observed_at < t.ends_at)),
    )
    return (
        readings.withColumn("day", F.least(F.to_date(observed_at), last_day))
        .transform(attach, intervals_by_day, ["currency", "day"])
        .select(*readings.columns, F.get(effective_intervals, 0).alias("term"))
        .select(*readings.columns, "term.run_at", "term.delivery_id")
    )
