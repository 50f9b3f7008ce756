"""Update article trade codes and per-category imputed codes as item master rows arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.operators.articles import ARTICLE_KEY
from masterloom.operators.dedupe import keep_first
from masterloom.operators.enrichment import TRADE_CODES, deduplicate_items
from masterloom.operators.imputation import fill_from, mode_from_counts
from masterloom.plans.trade_codes import unpivot_trade_codes
from masterloom.schemas import ITEM_MASTER, Schema, create_empty_df
from masterloom.sinks.merge_table import MergeTable
from masterloom.sinks.state import compute_content_id
from masterloom.streaming.job import StreamJob
from masterloom.workspace import checkpoint, stage

GIVEN_CODES_SCHEMA: Schema = {
    ARTICLE_KEY: "string",
    "partnum": "string",
    "level2": "string",
    "item_src_row": "bigint",
    **dict.fromkeys(TRADE_CODES, "string"),
}
VOTE_KEYS = ("level2", "code_kind", "code")
VOTES_SCHEMA: Schema = {**dict.fromkeys(VOTE_KEYS, "string"), "votes": "bigint"}


class TradeCodesJob(StreamJob):
    """Maintains each article's source codes and the code frequencies (``votes``) per category.

    Missing codes are imputed from the category mode at read time. When a large category's mode
    changes, this updates one frequency row instead of rewriting all of its articles.
    """

    name = "trade_codes"
    schema = ITEM_MASTER

    def __init__(self, articles: DataFrame, root: str):
        super().__init__(articles.sparkSession, root)
        self.given = MergeTable(
            self.spark,
            f"{self.folder}/given",
            GIVEN_CODES_SCHEMA,
            [ARTICLE_KEY],
            _keep_earliest_item_row,
        )
        self.votes = MergeTable(
            self.spark, f"{self.folder}/votes", VOTES_SCHEMA, VOTE_KEYS, _sum_votes
        )
        self.uncoded = stage(articles.select(ARTICLE_KEY, "partnum", "level2")).rows
        self.depend_on("articles", compute_content_id(self.uncoded))

    def seed(self) -> None:
        empty_df = create_empty_df(self.spark, GIVEN_CODES_SCHEMA)
        rows = self.uncoded.unionByName(empty_df, allowMissingColumns=True)
        self.given.load(rows, self.inputs["articles"])

    def process(self, rows: DataFrame, batch_id: int) -> None:
        incoming = stage(deduplicate_items(rows))
        keys = replace(incoming, rows=incoming.rows.select(ARTICLE_KEY))
        existing = self.given.look_up(keys, before=batch_id).selectExpr(
            ARTICLE_KEY, "struct(*) AS held"
        )
        updates = checkpoint(
            incoming.rows.join(existing, ARTICLE_KEY)
            .filter("held.item_src_row IS NULL OR item_src_row < held.item_src_row")
            .select("*", "held.partnum", "held.level2")
        ).rows
        increments = unpivot_trade_codes(updates, ["level2"]).withColumn(
            "votes", F.lit(1)
        )
        decrements = unpivot_trade_codes(
            updates.select("held.*"), ["level2"]
        ).withColumn("votes", F.lit(-1))
        self.votes.merge(
            increments.unionByName(decrements).dropna(subset="code"), batch_id
        )
        self.given.merge(updates, batch_id, unique=True)

    def read(self) -> DataFrame:
        kind = F.col("code_kind")
        code = F.col("code")
        frequency = F.col("votes")
        mode_exprs = [
            mode_from_counts(F.when(kind == name, code), frequency).alias(name)
            for name in TRADE_CODES
        ]
        category_modes = (
            self.votes.read().filter(frequency > 0).groupBy("level2").agg(*mode_exprs)
        )
        source_codes = self.given.read().withColumn("given", F.struct(*TRADE_CODES))
        return fill_from(source_codes, category_modes, ["level2"]).selectExpr(
            "partnum",
            *TRADE_CODES,
            *(f"NOT given.{name} <=> {name} AS {name}_guessed" for name in TRADE_CODES),
        )


def _keep_earliest_item_row(rows: DataFrame) -> DataFrame:
    return keep_first(rows, [ARTICLE_KEY], [F.asc_nulls_last("item_src_row")])


def _sum_votes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*VOTE_KEYS).agg(F.sum("votes").alias("votes"))
