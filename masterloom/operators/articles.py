"""Derive sellable articles from a catalog with one row per quantity break."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.functions.identifiers import article_key
from masterloom.functions.prices import round_price
from masterloom.operators.dedupe import keep_first
from masterloom.schemas import CATALOG, require_columns

ARTICLE_KEY = "article_key"
BASE_TIER = 1

# The currency label applies to a whole version and is not needed to build its rows.
MASTER_INPUT_COLUMNS = tuple(name for name in CATALOG if name != "curr")


def project_catalog(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the master's input columns, raising an error if any are missing."""
    columns = [*keep, *MASTER_INPUT_COLUMNS]
    require_columns(df, columns, "the catalog")
    return df.selectExpr(*columns)


def has_zero_price(price: str = "volumeprice") -> Column:
    """Check for a zero price, which means not for sale. False for null and negative prices."""
    return F.col(price).eqNullSafe(0)


def in_price_tier(quantity: str = "qtyamount", tier: int = BASE_TIER) -> Column:
    """Check whether a row belongs to the given quantity break. False if its quantity is null."""
    return F.col(quantity).eqNullSafe(tier)


def drop_zero_price(df: DataFrame, price: str = "volumeprice") -> DataFrame:
    """Drop zero-priced rows, which are not for sale."""
    return df.filter(~has_zero_price(price))


def select_price_tier(
    df: DataFrame, quantity: str = "qtyamount", tier: int = BASE_TIER
) -> DataFrame:
    """Filter to one quantity break, by default the single-unit price."""
    return df.filter(in_price_tier(quantity, tier))


def with_article_key(df: DataFrame, part_number_col: str = "partnum") -> DataFrame:
    """Add the key on which articles are deduplicated and joined."""
    return df.withColumn(ARTICLE_KEY, article_key(part_number_col))


def base_price_rows(catalog: DataFrame) -> DataFrame:
    """Return the sellable single-unit rows, with ``price`` rounded to the cent."""
    offers = catalog.transform(select_price_tier).transform(drop_zero_price)
    return offers.withColumn("price", round_price(F.col("volumeprice")))


def get_sellable_articles(catalog: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first base price row for each article, with ``price`` and ``article_key`` added.

    ``by`` lists the columns that identify each catalog when the table holds several.
    """
    return keep_first(
        with_article_key(base_price_rows(catalog)), [*by, ARTICLE_KEY], ["src_row"]
    )


def join_by_article(
    articles: DataFrame, details: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join a table that was deduplicated on the article key.

    It is already partitioned and sorted, so a sort-merge join beats a broadcast join at any size.
    """
    return articles.join(details.hint("merge"), [*by, ARTICLE_KEY], "left")
