"""Price corrections that apply the web shop's price to articles that fail an audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.config import AuditRules
from masterloom.operators.articles import ARTICLE_KEY
from masterloom.operators.dedupe import keep_first
from masterloom.plans.audit import reconcile_prices
from masterloom.schemas import Schema
from masterloom.sinks.merge_table import MergeTable

PRICES: Schema = {
    ARTICLE_KEY: "string",
    "partnum": "string",
    "price": "double",
    "catalog_price": "double",
    "corrected_at": "timestamp_ntz",
    "corrected_by": "bigint",
}


class CorrectedPrices:
    """Stores one price per article, preserving the catalog price alongside any correction."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeTable(
            spark,
            f"{root}/corrected_prices",
            PRICES,
            [ARTICLE_KEY],
            _keep_latest_corrections,
        )

    def load(self, articles: DataFrame) -> None:
        """Load the catalog prices. Existing corrections are preserved if the input is unchanged."""
        initial_columns = {
            "catalog_price": F.col("price"),
            "corrected_at": F.lit(None).cast("timestamp_ntz"),
            "corrected_by": F.lit(None).cast("bigint"),
        }
        self.table.load(articles.withColumns(initial_columns))

    def correct(self, readings: DataFrame, rules: AuditRules = AuditRules()) -> None:
        """Apply the latest shop price where it is positive and does not match the stored price."""
        reconciled = reconcile_prices(self.table.read(), readings, rules)
        corrections = reconciled.filter(
            "observed_price > 0 AND status <> 'match'"
        ).withColumns(
            {
                "price": F.col("observed_price"),
                "corrected_at": F.col("observed_at"),
                "corrected_by": F.col("reading_id"),
            }
        )
        self.table.merge(corrections, unique=True)

    def read(self) -> DataFrame:
        """Return each article's price; ``corrected_at`` is null for uncorrected catalog prices."""
        return self.table.read().drop(ARTICLE_KEY, "corrected_by")


def _keep_latest_corrections(rows: DataFrame) -> DataFrame:
    return keep_first(
        rows, [ARTICLE_KEY], [F.desc("corrected_at"), F.desc("corrected_by")]
    )
