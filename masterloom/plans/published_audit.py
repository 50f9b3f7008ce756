"""Audit published versions against shop prices observed after publication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.config import AuditRules
from masterloom.functions.prices import MATCH, MISMATCH, MISSING
from masterloom.functions.versions import build_version_labels
from masterloom.operators.articles import with_article_key
from masterloom.plans import audit
from masterloom.sinks.reports import write_reports
from masterloom.sinks.versions import VERSION_KEYS, Version, VersionStore
from masterloom.workspace import stage

STATUS_COUNTS = {"matches": MATCH, "mismatches": MISMATCH, "missing": MISSING}


def with_monthly_period(readings: DataFrame) -> DataFrame:
    """Add a ``period`` column with the month in which each reading was observed."""
    return readings.withColumn("period", F.date_format("observed_at", "yyyy-MM"))


def audit_versions(
    store: VersionStore,
    versions: Sequence[Version],
    readings: DataFrame,
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """Audit stored versions in one batch against the readings of their ``period`` and ``currency``.

    Overwrites each version's worklist and verdict from any earlier audit and returns the stored
    verdicts. Nothing else is written: the versions and the ledger are unchanged.
    """
    keys = list(VERSION_KEYS)
    articles = store.read(versions).selectExpr(
        *keys, "supplier_aid AS partnum", "price"
    )
    relevant_readings = readings.filter(
        F.col("currency").isin([version.currency for version in versions])
        & F.col("period").isin([version.period for version in versions])
    )
    compared = audit.compare_prices(
        with_article_key(articles), relevant_readings, rules.tolerance, keys
    )
    checks = stage(
        compared.select(*keys, "partnum", "price", "observed_price", "status")
    ).rows
    worklist = stage(
        audit.draw_audit_sample(checks, rules, keys, ["observed_price", "status"])
    ).rows

    artifact = build_version_labels(F.to_date("period", "yyyy-MM"), F.col("currency"))[
        "artifact"
    ]
    register = store.register(versions).withColumn("artifact", artifact)
    artifacts = [name for (name,) in register.select("artifact").collect()]
    totals = checks.groupBy(*keys).agg(
        F.count("*").alias("articles"),
        *(
            F.count_if(F.col("status") == s).alias(name)
            for name, s in STATUS_COUNTS.items()
        ),
    )
    verdicts = (
        register.join(totals, keys, "left")
        .join(audit.summarize_audit(worklist, keys), keys, "left")
        .fillna(0, ["articles", *STATUS_COUNTS, "checked", "failed"])
    )
    labeled_worklist = worklist.withColumn("artifact", artifact).drop(*keys)
    write_reports(labeled_worklist, store.root, "audit_worklist", "artifact", artifacts)
    return write_reports(verdicts, store.root, "audit_verdict", "artifact", artifacts)
