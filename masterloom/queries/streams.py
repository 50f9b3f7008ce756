"""Queries that replay stored tables through the streaming jobs, restarting between batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from masterloom.config import AuditRules, MasterRules
from masterloom.layout import CONTENT_COLUMNS
from masterloom.operators.articles import get_sellable_articles
from masterloom.queries._common import RUN_DATE, resolve_output_root
from masterloom.sinks.versions import VERSION_KEYS
from masterloom.sources.tables import Tables
from masterloom.streaming.catalog import CatalogEditsJob, SellableArticlesJob
from masterloom.streaming.replay import replay_in_batches
from masterloom.streaming.shop import DailyAuditJob, LatestShopPricesJob, PriceAlertsJob
from masterloom.streaming.trade_codes import TradeCodesJob
from masterloom.streaming.versions import MasterVersionsJob


def stream_master_versions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Publish each delivery's master as it arrives, and return the published versions."""
    tables = Tables(spark, data_dir)
    job = MasterVersionsJob(tables, resolve_output_root(spark, root), rules)
    published = replay_in_batches(job, tables.history, whole="delivery_id")
    return published.selectExpr(*VERSION_KEYS, "delivery_id", *CONTENT_COLUMNS)


def stream_sellable_articles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update the sellable articles from out-of-order catalog batches."""
    job = SellableArticlesJob(spark, resolve_output_root(spark, root))
    return replay_in_batches(job, Tables(spark, data_dir).catalog)


def stream_catalog_edits(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally update article prices from a stream of corrections, deletes and renames."""
    tables = Tables(spark, data_dir)
    return replay_in_batches(
        CatalogEditsJob(tables.catalog, resolve_output_root(spark, root)), tables.edits
    )


def stream_trade_codes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update each article's source and imputed trade codes as item master rows arrive."""
    tables = Tables(spark, data_dir)
    return replay_in_batches(
        TradeCodesJob(
            get_sellable_articles(tables.catalog), resolve_output_root(spark, root)
        ),
        tables.items,
    )


def stream_latest_shop_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the latest shop price per article and currency from a stream of readings."""
    job = LatestShopPricesJob(spark, resolve_output_root(spark, root))
    return replay_in_batches(job, Tables(spark, data_dir).readings)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    audit_rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Emit one alert for each shop reading that differs from the current master price."""
    tables = Tables(spark, data_dir)
    job = PriceAlertsJob(
        get_sellable_articles(tables.catalog),
        resolve_output_root(spark, root),
        run_date,
        audit_rules,
    )
    return replay_in_batches(job, tables.readings)


def stream_daily_audit(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    audit_rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Return daily counts of shop readings that match the current master price."""
    tables = Tables(spark, data_dir)
    job = DailyAuditJob(
        get_sellable_articles(tables.catalog),
        resolve_output_root(spark, root),
        run_date,
        audit_rules,
    )
    return replay_in_batches(job, tables.readings)
