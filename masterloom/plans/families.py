"""Product families: connected components of articles linked by a shared shop page or image."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.functions.text import empty_to_null
from masterloom.operators.graph import assign_family_ids, propagate_nearest_source

LINK_COLUMNS = ("pagelink", "productimage")
PLACEHOLDER_IMAGE = "/noimage-sm.jpg"


def build_product_families(
    articles: DataFrame, placeholder: str = PLACEHOLDER_IMAGE
) -> DataFrame:
    """Assign each article to a family, identified by the lowest ``src_row`` among its members."""
    article_links = _clean_links(articles, placeholder).select(
        "partnum", "src_row", *LINK_COLUMNS
    )
    return assign_family_ids(article_links, "src_row", LINK_COLUMNS).select(
        "partnum", "family_id", "family_size"
    )


def inherit_eccn(
    articles: DataFrame, placeholder: str = PLACEHOLDER_IMAGE
) -> DataFrame:
    """Propose a value for each missing ECCN from the nearest linked article that has one."""
    donor = F.when(F.col("eccn").isNotNull(), F.struct("src_row", "eccn")).alias(
        "donor"
    )
    article_links = _clean_links(articles, placeholder).select(
        "partnum", donor, *LINK_COLUMNS
    )
    return propagate_nearest_source(article_links, LINK_COLUMNS, "donor").selectExpr(
        "partnum",
        "hops",
        "donor.src_row AS donor_src_row",
        "donor.eccn AS proposed_eccn",
    )


def _clean_links(articles: DataFrame, placeholder: str) -> DataFrame:
    """Set empty links and placeholder images to null so they don't connect unrelated articles."""
    image = F.col("productimage")
    return articles.withColumns(
        {
            "pagelink": empty_to_null("pagelink"),
            "productimage": F.when(~image.endswith(placeholder), empty_to_null(image)),
        }
    )
