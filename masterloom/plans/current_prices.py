"""Latest price per article and currency, maintained by upserting each monthly version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.operators.joins import attach
from masterloom.plans.backfill import current_versions
from masterloom.plans.deliveries import RUN_ORDER
from masterloom.plans.history import get_delivery_articles
from masterloom.schemas import Schema
from masterloom.sinks.merge_table import MergeTable
from masterloom.workspace import checkpoint, stage

RECENCY_TYPE = "struct<run_at: timestamp_ntz, delivery_id: bigint>"
KEYS = ("currency", "partnum")
OFFER_COLUMNS = ("price", "ptitle", "level2")

PRICES: Schema = {
    "currency": "string",
    "partnum": "string",
    "price": "double",
    "ptitle": "string",
    "level2": "string",
    "first_period": "string",
    "last_period": "string",
    "recency": RECENCY_TYPE,
}
LATEST_VERSIONS: Schema = {"currency": "string", "recency": RECENCY_TYPE}


class CurrentPrices:
    """Latest prices, including delisted articles. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, root: str):
        base_path = f"{root}/current_prices"
        self.prices = MergeTable(
            spark, f"{base_path}/articles", PRICES, KEYS, _latest_listing
        )
        # Track versions separately because an empty version still delists all earlier articles.
        self.versions = MergeTable(
            spark,
            f"{base_path}/versions",
            LATEST_VERSIONS,
            ["currency"],
            _latest_version,
        )

    def merge_by_period(self, labels: DataFrame, history: DataFrame) -> None:
        """Merge the current deliveries, one batch per period, from a single scan of their rows."""
        versions = checkpoint(labels.filter("is_current"))
        articles = get_delivery_articles(versions, history).select(
            *KEYS, *OFFER_COLUMNS, *RUN_ORDER, "period"
        )
        staged_articles = stage(articles, partition_by=["period"]).rows
        for period in sorted(
            {version.period for version in current_versions(versions.rows)}
        ):
            in_period = F.col("period") == period
            self.merge(
                versions.rows.filter(in_period), staged_articles.filter(in_period)
            )

    def merge(self, versions: DataFrame, articles: DataFrame) -> None:
        """Merge a period's current deliveries and their articles from ``get_delivery_articles``."""
        metadata_columns = {
            "first_period": F.col("period"),
            "last_period": F.col("period"),
            "recency": F.struct(*RUN_ORDER),
        }
        self.prices.merge(articles.withColumns(metadata_columns), unique=True)
        self.versions.merge(versions.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        """Return one row per currency and article; ``listed`` flags those in the latest version."""
        latest = self.versions.read().withColumnRenamed("recency", "latest")
        joined = attach(self.prices.read(), latest, ["currency"])
        return joined.withColumn("listed", F.expr("recency >= latest")).drop(
            "recency", "latest"
        )


def _latest_listing(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy(*KEYS).agg(
        F.min("first_period").alias("first_period"),
        F.max(F.struct("recency", "last_period", *OFFER_COLUMNS)).alias("listing"),
    )
    return merged.select(*KEYS, "first_period", "listing.*")


def _latest_version(rows: DataFrame) -> DataFrame:
    return rows.groupBy("currency").agg(F.max("recency").alias("recency"))
