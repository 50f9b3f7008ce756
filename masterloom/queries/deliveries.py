"""Queries that validate, archive, publish and log catalog deliveries."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.config import AuditRules, MasterRules
from masterloom.layout import CONTENT_COLUMNS
from masterloom.plans import backfill, deliveries, published_audit, rollback
from masterloom.queries._common import load_delivery_labels, resolve_output_root
from masterloom.sinks import archive, ledger
from masterloom.sinks.versions import VERSION_KEYS
from masterloom.sources.tables import Tables
from masterloom.workspace import checkpoint

# Default timestamp to roll versions back to.
RESTORE_POINT = datetime(2025, 5, 5)


def label_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's currency, version names and whether it is current for its version."""
    return load_delivery_labels(Tables(spark, data_dir)).drop("run_at")


def delivery_currency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currency labels in each delivery to detect mixed-currency files."""
    return deliveries.summarize_currency_labels(Tables(spark, data_dir).history)


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery's row count and completeness against the previous version."""
    tables = Tables(spark, data_dir)
    return deliveries.check_delivery_quality(tables.deliveries, tables.history)


def stable_group_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each delivery's group IDs to IDs that are stable across deliveries."""
    tables = Tables(spark, data_dir)
    return deliveries.stable_group_ids(tables.deliveries, tables.history)


def archive_raw_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive every raw delivery, partitioned by month and currency, and return the archive."""
    tables = Tables(spark, data_dir)
    root = resolve_output_root(spark, root)
    deliveries.archive_deliveries(load_delivery_labels(tables), tables.history, root)
    return archive.read_archive(spark, root).drop("run_date")


def publish_master_versions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Publish the master for every month and currency, and return the content columns."""
    tables = Tables(spark, data_dir)
    job = backfill.Backfill.of(tables, resolve_output_root(spark, root), rules)
    job.run(tables.history)
    return job.store.read().selectExpr(*VERSION_KEYS, "delivery_id", *CONTENT_COLUMNS)


def resume_master_versions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Interrupt a backfill halfway, before its ledger write, then resume and summarize it."""
    tables = Tables(spark, data_dir)
    root = resolve_output_root(spark, root)
    for step in backfill.Backfill.of(tables, root, rules).steps(
        tables.history, installments=2
    ):
        if step.action == backfill.PUBLISHED:
            break
    restarted_job = backfill.Backfill.of(tables, root, rules)
    restarted_job.run(tables.history)
    return backfill.summarize_published_versions(restarted_job.store)


def append_run_ledger(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append closed months' deliveries to the ledger, then the latest month's, and read it back."""
    root = resolve_output_root(spark, root)
    runs = checkpoint(
        load_delivery_labels(Tables(spark, data_dir)).filter("row_count > 0")
    ).rows
    ledger.append_run_ledger(
        runs.filter(F.col("period") < runs.agg(F.max("period")).scalar()), root
    )
    ledger.append_run_ledger(runs, root)
    entries = ledger.read_ledger(spark, root).filter(F.col("action") == ledger.CREATED)
    return entries.select("delivery_id", "run_date", "action", "artifact", "location")


def audit_published_versions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: MasterRules = MasterRules(),
    audit_rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Backfill missing versions, then audit every version against its month's shop readings."""
    tables = Tables(spark, data_dir)
    job = backfill.Backfill.of(tables, resolve_output_root(spark, root), rules)
    job.run(tables.history)
    readings = published_audit.with_monthly_period(tables.readings)
    return published_audit.audit_versions(
        job.store, job.store.published(), readings, audit_rules
    )


def roll_back_master_versions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    restore_point: datetime = RESTORE_POINT,
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Ingest deliveries not yet in the ledger, then roll versions back to ``restore_point``."""
    tables = Tables(spark, data_dir)
    job = backfill.Backfill.of(
        tables, resolve_output_root(spark, root), rules, archives=True
    )
    job.run(tables.history)
    return rollback.roll_back(job, restore_point)


def reinstate_withdrawn_deliveries(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    noticed_at: datetime = datetime(2025, 6, 1),
    restore_point: datetime = datetime(2025, 3, 10),
    sound_from: datetime = datetime(2025, 5, 1),
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Withdraw suspect deliveries, publish later ones, reinstate valid ones and read the ledger."""
    tables = Tables(spark, data_dir)
    run_at = F.col("run_at")
    job = backfill.Backfill.of(
        tables, resolve_output_root(spark, root), rules, archives=True
    )
    is_before_detection = run_at < rollback.timestamp_ntz_literal(noticed_at)
    is_suspect = is_before_detection & (
        run_at > rollback.timestamp_ntz_literal(restore_point)
    )

    replace(job, deliveries=tables.deliveries.filter(is_before_detection)).run(
        tables.history
    )
    rollback.withdraw(
        job.store, is_suspect, job, request=f"from {noticed_at} back to {restore_point}"
    )
    job.run(tables.history)
    rollback.reinstate(
        job.store,
        is_suspect & (run_at >= rollback.timestamp_ntz_literal(sound_from)),
        job,
    )

    entry_keys = [*VERSION_KEYS, "entry_no"]
    entries = ledger.read_ledger(spark, job.store.root)
    latest_entries = rollback.with_stored_sizes(
        ledger.get_latest_entries(entries).select(*entry_keys), job.store
    )
    delivery_id = F.when(F.col("action") != ledger.REMOVED, F.col("delivery_id")).alias(
        "delivery_id"
    )
    return entries.join(latest_entries, entry_keys, "left").select(
        *entry_keys, "action", delivery_id, "articles"
    )
