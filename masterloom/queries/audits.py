"""Queries that audit current catalog prices against the web shop."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from masterloom.config import AuditRules
from masterloom.operators.articles import get_sellable_articles
from masterloom.plans import audit, readings
from masterloom.plans.corrections import CorrectedPrices
from masterloom.queries._common import RUN_DATE, resolve_output_root
from masterloom.sinks.reports import write_report
from masterloom.sources.tables import Tables


def audit_prices(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    audit_rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Audit a 0.1% sample of articles, write the worklist and return the verdict."""
    worklist = audit_worklist(spark, data_dir, audit_rules)
    return audit.summarize_audit(
        write_report(worklist, resolve_output_root(spark, root), "audit_worklist")
    )


def audit_worklist(
    spark: SparkSession, data_dir: str, audit_rules: AuditRules = AuditRules()
) -> DataFrame:
    """Return the sampled articles with their shop URL, observed price and audit status."""
    tables = Tables(spark, data_dir)
    return audit.build_audit_worklist(
        get_sellable_articles(tables.catalog), tables.readings, audit_rules
    )


def audit_sample(
    spark: SparkSession, data_dir: str, audit_rules: AuditRules = AuditRules()
) -> DataFrame:
    """Return a reproducible 0.1% sample of articles, with price and shop URL."""
    return audit.draw_audit_sample(
        get_sellable_articles(Tables(spark, data_dir).catalog), audit_rules
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, audit_rules: AuditRules = AuditRules()
) -> DataFrame:
    """Return a reproducible stratified sample that covers every category regardless of size."""
    return audit.draw_stratified_sample(
        get_sellable_articles(Tables(spark, data_dir).catalog), audit_rules
    )


def reconcile_all_prices(
    spark: SparkSession, data_dir: str, audit_rules: AuditRules = AuditRules()
) -> DataFrame:
    """Compare every article's price with its latest observed shop price."""
    reconciled = _reconcile_catalog_prices(Tables(spark, data_dir), audit_rules)
    return reconciled.select(
        "partnum", "price", "observed_price", "observed_at", "status"
    )


def audit_verdict_by_category(
    spark: SparkSession, data_dir: str, audit_rules: AuditRules = AuditRules()
) -> DataFrame:
    """Reconcile all prices and return an audit verdict per category."""
    return audit.verdict_by_category(
        _reconcile_catalog_prices(Tables(spark, data_dir), audit_rules)
    )


def estimate_price_error_rate(
    spark: SparkSession, data_dir: str, audit_rules: AuditRules = AuditRules()
) -> DataFrame:
    """Estimate the shares of correct, incorrect and unverifiable prices from a random sample."""
    tables = Tables(spark, data_dir)
    return audit.estimate_status_shares(
        get_sellable_articles(tables.catalog), tables.readings, audit_rules
    )


def explain_price_mismatches(
    spark: SparkSession, data_dir: str, audit_rules: AuditRules = AuditRules()
) -> DataFrame:
    """Classify price mismatches by likely cause: duplicate row, bulk tier or decimal shift."""
    tables = Tables(spark, data_dir)
    return audit.explain_mismatches(
        _reconcile_catalog_prices(tables, audit_rules), tables.catalog
    )


def apply_price_corrections(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    audit_rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Write article prices, apply corrections from shop readings and return the updated table."""
    tables = Tables(spark, data_dir)
    prices = CorrectedPrices(spark, resolve_output_root(spark, root))
    prices.load(get_sellable_articles(tables.catalog))
    prices.correct(tables.readings, audit_rules)
    return prices.read()


def price_mismatch_episodes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    audit_rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Return the start and end of each interval when shop and master prices differed."""
    tables = Tables(spark, data_dir)
    articles = get_sellable_articles(tables.catalog)
    return readings.find_mismatch_episodes(
        articles, tables.readings, run_date, audit_rules
    )


def _reconcile_catalog_prices(tables: Tables, audit_rules: AuditRules) -> DataFrame:
    return audit.reconcile_prices(
        get_sellable_articles(tables.catalog), tables.readings, audit_rules
    )
