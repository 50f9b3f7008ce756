"""Resumable backfill that publishes the masters for multiple deliveries."""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.config import MasterRules
from masterloom.plans.deliveries import archive_deliveries, label_deliveries
from masterloom.plans.master import derive_columns, enrich_articles
from masterloom.sinks.archive import list_archived_deliveries, read_archive
from masterloom.sinks.ledger import (
    append_run_ledger,
    log_changes,
    read_ledger,
    find_unlogged_changes,
)
from masterloom.sinks.versions import (
    VERSION_KEYS,
    Version,
    VersionStore,
    version_location,
)
from masterloom.sources.crosswalk import Crosswalk, load_crosswalk
from masterloom.sources.tables import Tables
from masterloom.workspace import checkpoint

log = logging.getLogger(__name__)

PUBLISHED = "published"
LOGGED = "logged"


class CompletedStep(NamedTuple):
    """A committed backfill step: the action (``published`` or ``logged``) and its versions."""

    action: str
    versions: Sequence[Version]


@dataclass(frozen=True)
class Backfill:
    """Syncs the versions and ledger in ``store`` with the delivered catalog rows.

    Progress is read only from the store, so reruns are idempotent: they reach the same state
    regardless of restart point or delivery order, and never rebuild completed versions.
    Withdrawn deliveries are skipped. If ``archives`` is set, the raw rows of any unarchived
    deliveries are archived first so that a rollback can rebuild them.
    """

    deliveries: DataFrame
    item_master: DataFrame
    crosswalk: Crosswalk
    store: VersionStore
    rules: MasterRules = MasterRules()
    archives: bool = False

    @classmethod
    def of(
        cls,
        tables: Tables,
        root: str,
        rules: MasterRules = MasterRules(),
        archives: bool = False,
    ) -> "Backfill":
        """Create a backfill into ``root`` from the deliveries, items and crosswalk tables."""
        store = VersionStore(tables.spark, root)
        crosswalk = load_crosswalk(tables.crosswalk)
        return cls(tables.deliveries, tables.items, crosswalk, store, rules, archives)

    def run(self, history: DataFrame, installments: int = 1) -> None:
        """Publish and log all pending versions in ``history``."""
        for step in self.steps(history, installments):
            log.info("%s %d versions", step.action, len(step.versions))

    def steps(
        self, history: DataFrame, installments: int = 1
    ) -> Iterator[CompletedStep]:
        """Run the backfill in batches, yielding each completed step.

        More ``installments`` mean smaller batches and less lost work if the job is interrupted.
        """
        active_deliveries = self.deliveries.join(
            self.store.withdrawn(), "delivery_id", "anti"
        )
        labels = checkpoint(
            label_deliveries(active_deliveries, history).filter("row_count > 0")
        ).rows
        if self.archives:
            self._archive_new(labels, history)
        pending = self.store.pending(current_versions(labels))
        batch_size = math.ceil(len(pending) / installments)
        while True:
            versions, pending = pending[:batch_size], pending[batch_size:]
            if versions:
                versions = self.publish(history, versions)
                yield CompletedStep(PUBLISHED, versions)
            # This also covers versions that an interrupted run published but did not log.
            is_pending = version_location().isin(
                [version.location for version in pending]
            )
            append_run_ledger(labels.filter(~is_pending), self.store.root)
            if self.store.decisions.appends():
                # An interrupted reinstatement relies on a backfill to publish its deliveries.
                locations = [version.location for version in versions]
                log_changes(self.store, find_unlogged_changes(self.store, locations))
            yield CompletedStep(LOGGED, versions)
            if not pending:
                return

    def publish(self, history: DataFrame, versions: Sequence[Version]) -> list[Version]:
        """Build and publish ``versions`` from their delivery rows; return those not superseded."""
        rows = history.filter(
            F.col("delivery_id").isin([v.delivery_id for v in versions])
        )
        return self.store.publish_all(self._masters(rows, ["delivery_id"]), versions)

    def rebuild(self, versions: Sequence[Version]) -> None:
        """Rebuild ``versions``, reading only their catalogs from the archive."""
        rows = read_archive(self.store.spark, self.store.root, versions)
        self.store.replace(self._masters(rows, list(VERSION_KEYS)), versions)

    def _masters(self, rows: DataFrame, by: list[str]) -> DataFrame:
        articles = enrich_articles(
            rows, self.item_master, self.crosswalk, self.rules, by
        )
        # Rebalance by delivery, splitting large ones, so tasks don't each write a small file per
        # version. Shuffle before deriving the remaining columns, while rows are a third as wide.
        return derive_columns(articles.hint("rebalance", *by), self.rules)

    def _archive_new(self, labels: DataFrame, history: DataFrame) -> None:
        archived_ids = list_archived_deliveries(self.store.spark, self.store.root)
        is_new = ~F.col("delivery_id").isin(archived_ids)
        if not labels.filter(is_new).isEmpty():
            archive_deliveries(
                labels.filter(is_new), history.filter(is_new), self.store.root
            )


def current_versions(labels: DataFrame) -> list[Version]:
    """Return the current versions in ``labels``, at most one per month and currency."""
    current = labels.filter("is_current").select(
        *(field.name for field in fields(Version))
    )
    return sorted(
        (Version(*row) for row in current.collect()), key=lambda v: v.location
    )


def summarize_published_versions(store: VersionStore) -> DataFrame:
    """Return one row per published version with its article and ledger entry counts."""
    articles_by_version = store.read().groupBy(*VERSION_KEYS)
    article_counts = articles_by_version.agg(
        F.count("*").alias("articles"), F.count("price").alias("priced_articles")
    )
    entries_by_location = read_ledger(store.spark, store.root).groupBy("location")
    return (
        store.register(store.published())
        .withColumn("location", version_location())
        .join(article_counts, list(VERSION_KEYS), "left")
        .join(
            entries_by_location.agg(F.count("*").alias("log_entries")),
            "location",
            "left",
        )
        .fillna(0, ["articles", "priced_articles", "log_entries"])
        .drop("location")
    )
