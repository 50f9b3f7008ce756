"""Streaming jobs that process web shop price readings."""

from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.config import AuditRules
from masterloom.functions.prices import MATCH, MISMATCH, MISSING
from masterloom.operators.joins import attach
from masterloom.plans.audit import get_latest_readings
from masterloom.plans.readings import (
    NOT_LISTED,
    classify_readings,
    materialize_price_list,
    readings_since,
)
from masterloom.schemas import READINGS, Schema
from masterloom.sinks.merge_table import MergeTable
from masterloom.sinks.state import compute_content_id
from masterloom.streaming.job import StreamJob
from masterloom.workspace import checkpoint

PRICE_KEYS = ("partnum", "currency")

ALERTS_SCHEMA: Schema = {
    "reading_id": "bigint",
    "partnum": "string",
    "observed_at": "timestamp_ntz",
    "price": "double",
    "observed_price": "double",
}

# Maps each daily counter column to the status it counts.
COUNTERS = {
    "not_listed": NOT_LISTED,
    "missing": MISSING,
    "matches": MATCH,
    "mismatches": MISMATCH,
}
DAILY_COUNTS_SCHEMA: Schema = {
    "audit_date": "date",
    **dict.fromkeys(COUNTERS, "bigint"),
}


class LatestShopPricesJob(StreamJob):
    """Keeps the latest reading per article and currency, ignoring older ones that arrive late."""

    name = "latest_shop_prices"
    schema = READINGS

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.prices = MergeTable(
            spark, f"{self.folder}/prices", READINGS, PRICE_KEYS, _keep_latest_readings
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=PRICE_KEYS)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.prices.merge(rows, batch_id)

    def read(self) -> DataFrame:
        return self.prices.read().select(
            *PRICE_KEYS, "reading_id", "observed_at", "observed_price"
        )


class _MasterAuditJob(StreamJob):
    """Audits readings against one master. A new master resets the state, which bounds its size.

    Duplicates can arrive arbitrarily late, so processed readings are stored in a table with the
    ``remembered`` schema. Without a watermark, this deduplication state would outgrow the executors.
    """

    schema = READINGS
    remembered: ClassVar[Schema]

    def __init__(
        self,
        articles: DataFrame,
        root: str,
        run_date: date,
        rules: AuditRules = AuditRules(),
    ):
        super().__init__(articles.sparkSession, root)
        self.prices = materialize_price_list(articles)
        self.run_date = run_date
        self.rules = rules
        # Only new readings are stored, so there are no merge conflicts to resolve.
        self.seen = MergeTable(
            self.spark,
            f"{self.folder}/readings",
            self.remembered,
            ["reading_id"],
            lambda df: df,
        )
        self.depend_on("master", compute_content_id(self.prices.rows, run_date, rules))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return readings_since(stream, self.run_date, self.rules.currency)

    def _judge(self, readings: DataFrame) -> DataFrame:
        return classify_readings(readings, self.prices, self.rules.tolerance)

    def _unseen(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate readings within and across batches. The ID range filter skips most old files."""
        candidates = checkpoint(readings.distinct())
        min_id, max_id = candidates.rows.agg(
            F.min("reading_id"), F.max("reading_id")
        ).first()
        seen_ids = self.seen.read(before=batch_id).select("reading_id")
        ids_in_range = seen_ids.filter(F.col("reading_id").between(min_id, max_id))
        duplicate_ids = attach(ids_in_range, candidates, ["reading_id"], "semi")
        return candidates.rows.join(duplicate_ids, "reading_id", "anti")


class PriceAlertsJob(_MasterAuditJob):
    """Appends one alert per distinct reading whose price does not match the master."""

    name = "price_alerts"
    remembered = ALERTS_SCHEMA

    def process(self, rows: DataFrame, batch_id: int) -> None:
        mismatches = self._judge(rows).filter(F.col("status") == MISMATCH)
        self.seen.merge(self._unseen(mismatches, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self.seen.read()


class DailyAuditJob(_MasterAuditJob):
    """Counts deduplicated readings by day and audit status."""

    name = "daily_audit"
    remembered = {"reading_id": "bigint"}

    @property
    def counts(self) -> MergeTable:
        folder = f"{self.folder}/counts"
        return MergeTable(
            self.spark, folder, DAILY_COUNTS_SCHEMA, ["audit_date"], _add_up
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        audit_date = F.to_date("observed_at").alias("audit_date")
        new_readings = self._unseen(
            self._judge(rows).select("reading_id", audit_date, "status"), batch_id
        )
        increments = {
            name: (F.col("status") == status).cast("bigint")
            for name, status in COUNTERS.items()
        }
        self.counts.merge(new_readings.withColumns(increments), batch_id)
        self.seen.merge(new_readings, batch_id)

    def read(self) -> DataFrame:
        total = sum(F.col(name) for name in COUNTERS)
        return self.counts.read().select(
            "audit_date", total.alias("readings"), *COUNTERS
        )


def _keep_latest_readings(readings: DataFrame) -> DataFrame:
    return get_latest_readings(readings, PRICE_KEYS)


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("audit_date").agg(
        *(F.sum(name).alias(name) for name in COUNTERS)
    )
