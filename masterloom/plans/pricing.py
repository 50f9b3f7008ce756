"""Price analysis for a single catalog: quantity breaks, outliers and a category rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.functions.prices import is_positive_price
from masterloom.functions.units import pack_quantity
from masterloom.operators.articles import BASE_TIER
from masterloom.operators.attributes import add_descriptions
from masterloom.operators.joins import attach
from masterloom.operators.ordering import lower_median, with_neighbours
from masterloom.workspace import checkpoint, stage

CATEGORY_LEVELS = ("level2", "level3", "level4")


def build_price_tiers(catalog: DataFrame) -> DataFrame:
    """Convert each article's quantity breaks to ranges, flagging price increases between tiers."""
    quantity_breaks = (
        catalog.filter(F.col("partnum").isNotNull() & (F.col("qtyamount") >= BASE_TIER))
        .filter(is_positive_price(F.col("volumeprice")))
        .groupBy("partnum", F.col("qtyamount").alias("qty_from"))
        .agg(F.min_by("volumeprice", "src_row").alias("volumeprice"))
    )
    return with_neighbours(
        quantity_breaks, ["partnum"], ["qty_from"], ["volumeprice"]
    ).selectExpr(
        "partnum",
        "qty_from",
        "next.qty_from - 1 AS qty_to",
        "volumeprice",
        f"if(first.qty_from = {BASE_TIER}, volumeprice / first.volumeprice, NULL) AS base_ratio",
        "coalesce(volumeprice > previous.volumeprice, false) AS price_rises",
    )


def find_piece_price_outliers(
    articles: DataFrame, min_ratio: float = 0.05, max_ratio: float = 20.0
) -> DataFrame:
    """Return articles whose price per piece is far from their subcategory's median.

    The usual causes are a misplaced decimal point or an incorrect pack size in the title.
    """
    group_keys = ["level2", "level3"]
    piece_price = F.try_divide("price", pack_quantity(F.col("description_long")))
    priced = add_descriptions(articles.filter(is_positive_price(F.col("price"))))
    piece_prices = stage(
        priced.select("partnum", *group_keys, piece_price.alias("piece_price"))
    ).rows
    medians = lower_median(
        piece_prices, group_keys, "piece_price", "median_piece_price"
    )
    ratio = F.col("piece_price") / F.col("median_piece_price")
    return attach(piece_prices, medians, group_keys).filter(
        ~ratio.between(min_ratio, max_ratio)
    )


def build_category_rollup(articles: DataFrame) -> DataFrame:
    """Aggregate article counts and prices for the root (``depth`` 0) and each category node.

    Articles are pre-aggregated per leaf category, so only leaf rows are expanded for every depth.
    """
    leaf_stats = articles.groupBy(*CATEGORY_LEVELS).agg(
        F.count("*").alias("articles"),
        F.count("price").alias("priced"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
        F.sum("price").alias("total"),
    )
    leaves = checkpoint(leaf_stats).rows
    measures = [
        F.zeroifnull(F.sum("articles")).alias("articles"),
        F.zeroifnull(F.sum("priced")).alias("priced_articles"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
        F.try_divide(F.sum("total"), F.sum("priced")).alias("mean_price"),
    ]
    grouping_sets = [
        CATEGORY_LEVELS[: depth + 1] for depth in range(len(CATEGORY_LEVELS))
    ]
    depth = len(CATEGORY_LEVELS) - F.bit_count(F.grouping_id())
    nodes = leaves.groupingSets(grouping_sets, *CATEGORY_LEVELS).agg(
        depth.alias("depth"), *measures
    )
    # Spark's built-in rollup would return no root row for empty input.
    root = leaves.agg(F.lit(0).alias("depth"), *measures)
    tree = nodes.unionByName(root, allowMissingColumns=True)
    return tree.select("depth", *CATEGORY_LEVELS, *root.drop("depth").columns)
