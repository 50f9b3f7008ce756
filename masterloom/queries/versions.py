"""Queries that track articles and prices across delivered versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from masterloom.config import AuditRules
from masterloom.plans import currencies, history, readings
from masterloom.plans.current_prices import CurrentPrices
from masterloom.queries._common import (
    RUN_DATE,
    load_delivery_labels,
    resolve_output_root,
)
from masterloom.sources.tables import Tables


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles added, removed or changed between consecutive versions per currency."""
    tables = Tables(spark, data_dir)
    return history.diff_versions(load_delivery_labels(tables), tables.history)


def pending_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current catalog against the latest version in the same currency."""
    tables = Tables(spark, data_dir)
    return history.preview_changes(
        load_delivery_labels(tables), tables.history, tables.catalog
    )


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes between each redelivery and the delivery it replaced."""
    tables = Tables(spark, data_dir)
    return history.summarize_redelivery_impact(
        load_delivery_labels(tables), tables.history
    )


def price_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price validity intervals per article and currency."""
    tables = Tables(spark, data_dir)
    return history.build_price_intervals(load_delivery_labels(tables), tables.history)


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like price index per category between consecutive versions."""
    tables = Tables(spark, data_dir)
    return history.compute_category_price_index(
        load_delivery_labels(tables), tables.history
    )


def currency_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each month's four price lists by currency and report which ones lack each article."""
    tables = Tables(spark, data_dir)
    return currencies.build_currency_matrix(
        load_delivery_labels(tables), tables.history
    )


def cross_currency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that were incorrectly converted from the euro price list or left unconverted."""
    tables = Tables(spark, data_dir)
    return currencies.cross_currency_outliers(
        load_delivery_labels(tables), tables.history
    )


def upsert_current_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the versions month by month into the current prices table, and return it."""
    tables = Tables(spark, data_dir)
    prices = CurrentPrices(spark, resolve_output_root(spark, root))
    prices.merge_by_period(load_delivery_labels(tables), tables.history)
    return prices.read()


def audit_against_price_in_force(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    audit_rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Audit each shop reading against the catalog price in its currency as of observation time."""
    tables = Tables(spark, data_dir)
    labels = load_delivery_labels(tables)
    return readings.audit_against_price_in_force(
        labels,
        tables.history,
        tables.catalog,
        tables.readings,
        run_date,
        audit_rules.currency,
    )
