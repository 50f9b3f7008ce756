"""Lookups that enrich articles with group IDs, keywords and codes, preserving the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.functions.text import (
    cap_keyword,
    join_category_levels,
    decode_ampersand,
)
from masterloom.operators.articles import (
    ARTICLE_KEY,
    has_zero_price,
    in_price_tier,
    join_by_article,
    with_article_key,
)
from masterloom.operators.dedupe import keep_first
from masterloom.operators.imputation import impute_group_mode
from masterloom.operators.joins import attach
from masterloom.operators.ordering import number_rows
from masterloom.schemas import ECLASS_SOURCE, ITEM_MASTER, require_columns
from masterloom.workspace import Measured

TRADE_CODES = ("eccn", "commodity")
SOURCE_CODES = {f"source_{code}": code for code in TRADE_CODES}


def assign_first_seen_ids(
    df: DataFrame,
    key: str = "level2",
    order_by: str = "src_row",
    start: int = 201,
    by: Sequence[str] = (),
    name: str = "catalog_group_id",
) -> DataFrame:
    """Assign sequential IDs to the distinct ``key`` values, including null, in first-seen order.

    Returns one row per value, with the position of its first occurrence in ``first_<order_by>``.
    """
    first_seen_col = f"first_{order_by}"
    first_seen_df = df.groupBy(*by, key).agg(F.min(order_by).alias(first_seen_col))
    return number_rows(first_seen_df, by, [first_seen_col], name, start)


def attach_group_id(
    articles: DataFrame,
    groups: DataFrame | Measured,
    key: str = "level2",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each article's category ID from :func:`assign_first_seen_ids` with a null-safe join."""
    return attach(articles, groups, [*by, key])


def attach_keywords(
    articles: DataFrame, catalog: DataFrame, max_len: int = 50, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``keyword`` built from the categories in each article's first catalog row.

    That row may be a bulk tier or not for sale, so ``catalog`` must be unfiltered. ``articles``
    holds its sellable articles. No sellable base price row precedes these, so only the remaining
    rows are searched.
    """
    keys = [*by, ARTICLE_KEY]
    categories = join_category_levels("level2", "level3")
    excluded_df = with_article_key(catalog.filter(~in_price_tier() | has_zero_price()))
    first_excluded_df = keep_first(excluded_df, keys, ["src_row"]).select(
        *keys,
        F.col("src_row").alias("_other_row"),
        categories.alias("_other_categories"),
    )
    has_earlier_row = F.col("_other_row") < F.col("src_row")
    first_categories = F.when(has_earlier_row, F.col("_other_categories")).otherwise(
        categories
    )
    return (
        join_by_article(articles, first_excluded_df, by)
        .withColumn("keyword", cap_keyword(decode_ampersand(first_categories), max_len))
        .drop("_other_row", "_other_categories")
    )


def deduplicate_items(item_master: DataFrame) -> DataFrame:
    """Return the trade codes from each item's first row, even if a later row is more complete."""
    require_columns(item_master, ITEM_MASTER, "the item master")
    deduped_df = keep_first(
        with_article_key(item_master, "item_number"), [ARTICLE_KEY], ["src_row"]
    )
    return deduped_df.selectExpr(ARTICLE_KEY, "src_row AS item_src_row", *TRADE_CODES)


def attach_trade_codes(articles: DataFrame, item_master: DataFrame) -> DataFrame:
    """Add ``eccn``, ``commodity`` and a ``matched`` flag by joining to the item master.

    ``source_eccn`` and ``source_commodity`` preserve the original values through imputation.
    """
    return (
        join_by_article(articles, deduplicate_items(item_master))
        .withColumn("matched", F.col("item_src_row").isNotNull())
        .transform(with_source_codes)
        .drop("item_src_row")
    )


def with_source_codes(coded: DataFrame) -> DataFrame:
    """Copy the trade codes into the `SOURCE_CODES` columns. Must run before imputation."""
    return coded.withColumns(
        {source_col: F.col(code) for source_col, code in SOURCE_CODES.items()}
    )


def impute_trade_codes(coded: DataFrame) -> DataFrame:
    """Fill missing trade codes with the category's mode, counting each article once."""
    return impute_group_mode(coded, TRADE_CODES, ["level2"])


def translate_codes(
    articles: DataFrame,
    crosswalk: DataFrame | Measured,
    code: str = "eclass",
    source: str = ECLASS_SOURCE,
) -> DataFrame:
    """Add one column per crosswalk version. Unmatched codes are kept and map to nulls."""
    return attach(articles.withColumn(source, F.col(code)), crosswalk, [source])
