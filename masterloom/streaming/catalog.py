"""Streaming jobs that update sellable articles from catalog rows or catalog edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.operators.articles import (
    ARTICLE_KEY,
    base_price_rows,
    get_sellable_articles,
    with_article_key,
)
from masterloom.plans.edits import StoredCatalog, latest_revision
from masterloom.schemas import CATALOG, EDITS, Schema
from masterloom.sinks.merge_table import MergeTable
from masterloom.sinks.state import compute_content_id
from masterloom.streaming.job import StreamJob
from masterloom.workspace import checkpoint

OFFER_SCHEMA: Schema = {
    "src_row": "bigint",
    "price": "double",
    "ptitle": "string",
    "level2": "string",
}
COUNTED_ARTICLES_SCHEMA: Schema = {
    "partnum": "string",
    **OFFER_SCHEMA,
    "base_rows": "bigint",
}
REVISED_ARTICLES_SCHEMA: Schema = {
    ARTICLE_KEY: "string",
    "partnum": "string",
    **OFFER_SCHEMA,
    "revision": "int",
}


class SellableArticlesJob(StreamJob):
    """Incrementally ingests a catalog export, keeping the earliest source row per article."""

    name = "sellable_articles"
    schema = CATALOG

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.articles = MergeTable(
            spark,
            f"{self.folder}/articles",
            COUNTED_ARTICLES_SCHEMA,
            ["partnum"],
            _merge_offers,
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.articles.merge(
            base_price_rows(rows).withColumn("base_rows", F.lit(1)), batch_id
        )

    def read(self) -> DataFrame:
        return self.articles.read()


class CatalogEditsJob(StreamJob):
    """Applies catalog edits and recomputes only the affected articles.

    An edit affects both the article its row previously belonged to and the one it belongs to now.
    """

    name = "edited_articles"
    schema = EDITS

    def __init__(self, catalog: DataFrame, root: str):
        super().__init__(catalog.sparkSession, root)
        self.catalog = StoredCatalog(self.spark, self.folder)
        self.articles = MergeTable(
            self.spark,
            f"{self.folder}/articles",
            REVISED_ARTICLES_SCHEMA,
            [ARTICLE_KEY],
            latest_revision,
        )
        self.unedited = catalog
        self.depend_on("catalog", compute_content_id(catalog))

    def seed(self) -> None:
        content_id = self.inputs["catalog"]
        self.catalog.load(self.unedited, content_id)
        self.articles.load(
            get_sellable_articles(self.unedited).withColumn("revision", F.lit(0)),
            content_id,
        )

    def process(self, rows: DataFrame, batch_id: int) -> None:
        self.catalog.merge(rows, batch_id)
        previous_rows = self.catalog.look_up(
            rows.select("src_row").distinct(), before=batch_id
        )
        affected_keys = checkpoint(
            previous_rows.select("partnum").union(rows.select("partnum")).distinct()
        )
        recomputed = get_sellable_articles(self.catalog.look_up(affected_keys))
        # An article with no sellable rows left is stored as a tombstone with a null src_row.
        updates = with_article_key(affected_keys.rows).join(
            recomputed.drop("partnum"), ARTICLE_KEY, "left"
        )
        self.articles.merge(
            updates.withColumn("revision", F.lit(batch_id)), batch_id, unique=True
        )

    def read(self) -> DataFrame:
        return (
            self.articles.read().dropna(subset="src_row").drop(ARTICLE_KEY, "revision")
        )


def _merge_offers(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("partnum").agg(
        F.min_by(F.struct(*OFFER_SCHEMA), "src_row").alias("offer"),
        F.sum("base_rows").alias("base_rows"),
    )
    return merged.select("partnum", "offer.*", "base_rows")
