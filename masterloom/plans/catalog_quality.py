"""Data quality reports on dropped, duplicate and invalid master records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.config import MasterRules
from masterloom.functions.identifiers import is_eight_digits, match_key
from masterloom.functions.media import is_jpeg
from masterloom.layout import FEATURES
from masterloom.operators.articles import (
    has_zero_price,
    in_price_tier,
    get_sellable_articles,
)
from masterloom.operators.attributes import add_descriptions, add_image_variants
from masterloom.operators.joins import attach
from masterloom.schemas import ECLASS_VERSIONS
from masterloom.workspace import stage


def import_error_conditions() -> dict[str, Column]:
    """Return the conditions that make a customer's import reject a master row, by check name."""

    def is_empty(column: Column | str) -> Column:
        return F.zeroifnull(F.octet_length(column)) == 0

    eclass_codes = F.array(
        *(f"{f.prefix}_fvalue" for f in FEATURES if f.source in ECLASS_VERSIONS)
    )
    return {
        "no_article_number": is_empty(F.trim("supplier_aid")),
        "bad_price": F.zeroifnull("price") <= 0,
        "no_unit": is_empty("order_unit"),
        "bad_pack": F.col("pack_quantity") < 1,
        "no_description": is_empty("description_long"),
        "bad_unspsc": ~is_eight_digits(F.col("unspsc")),
        "bad_commodity": ~is_eight_digits(F.col("commodity_fvalue")),
        "no_eccn": is_empty("eccn_fvalue"),
        "incomplete_eclass": F.sort_array(eclass_codes)[0].isNull(),
        "bad_image": is_empty("image_small") | F.col("image_small").contains("://"),
    }


def validate_master(master: DataFrame) -> DataFrame:
    """Return one row per article and failed check."""
    failed_checks = F.array(
        *(
            F.when(condition, name)
            for name, condition in import_error_conditions().items()
        )
    )
    check_name = F.explode(failed_checks).alias("check_name")
    checks = master.select("supplier_aid", check_name, "catalog_group_id")
    return checks.dropna(subset="check_name")


def find_dropped_rows(catalog: DataFrame) -> DataFrame:
    """Return each dropped catalog row with the reason and the row retained instead, if any."""
    retained = get_sellable_articles(catalog).selectExpr(
        "partnum", "src_row kept_src_row", "volumeprice kept_price"
    )
    reason = (
        F.when(has_zero_price(), "zero_price")
        .when(~in_price_tier(), "other_quantity")
        .otherwise("duplicate")
    )
    with_reason = catalog.select(
        "src_row", "partnum", reason.alias("reason"), "volumeprice"
    )
    same_price = F.col("volumeprice").eqNullSafe(F.col("kept_price"))
    return (
        attach(with_reason, retained, ["partnum"])
        .filter("NOT src_row <=> kept_src_row")
        .withColumn("price_conflict", (F.col("reason") == "duplicate") & ~same_price)
        .drop("volumeprice", "kept_price")
    )


def find_duplicate_numbers(articles: DataFrame) -> DataFrame:
    """Return articles whose part numbers differ only in case, spaces or punctuation."""
    keyed = articles.select(
        "partnum", match_key("partnum").alias("match_key"), "price", "src_row"
    )
    keyed = stage(keyed.filter("match_key <> ''")).rows
    match_groups = keyed.groupBy("match_key").agg(
        F.count("*").alias("spellings"),
        F.min_by(F.struct("partnum", "price"), "src_row").alias("first"),
    )
    return attach(
        keyed, match_groups.filter("spellings > 1"), ["match_key"], "inner"
    ).selectExpr(
        "partnum",
        "match_key",
        "price",
        "spellings",
        "first.partnum AS first_partnum",
        "NOT price <=> first.price AS price_differs",
    )


def find_description_collisions(
    articles: DataFrame, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Return short descriptions that map to more than one long description."""
    could_collide = F.length("description_long") >= rules.short_description_length
    description_counts = (
        add_descriptions(articles, rules)
        .filter(could_collide)
        .groupBy("description_short", "description_long")
        .agg(
            F.count("*").alias("articles"),
            F.min(F.struct("src_row", "partnum")).alias("first"),
        )
    )
    groups = description_counts.groupBy("description_short").agg(
        F.sum("articles").alias("articles"),
        F.count("*").alias("long_texts"),
        F.min("first")["partnum"].alias("first_partnum"),
    )
    return groups.filter("long_texts > 1")


def build_image_manifest(
    articles: DataFrame, rules: MasterRules = MasterRules()
) -> DataFrame:
    """List each distinct image to ship with the master, with its variants and article count."""
    images = (
        articles.dropna(subset="productimage")
        .groupBy("productimage")
        .agg(
            F.count("*").alias("articles"),
            F.min_by("partnum", "src_row").alias("first_partnum"),
        )
    )
    return add_image_variants(images, rules).select(
        "productimage",
        "image_small",
        "image_large",
        "image_large_url",
        "articles",
        "first_partnum",
        (F.col("image_large_url") != F.col("productimage")).alias("has_large"),
        is_jpeg("productimage").alias("is_jpeg"),
    )


def compute_source_coverage(
    catalog: DataFrame, item_master: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count each part number's occurrences per source, aggregating a union to avoid joins."""
    is_sellable = in_price_tier() & ~has_zero_price()
    catalog_parts = catalog.select("partnum", F.lit("catalog"), is_sellable)
    item_parts = item_master.selectExpr("item_number", "'items'", "false")
    shop_parts = readings.select("partnum", "reading_id").distinct()
    source = F.col("source")
    return (
        catalog_parts.union(item_parts)
        .union(shop_parts.selectExpr("partnum", "'shop'", "false"))
        .toDF("partnum", "source", "offer")
        .filter(F.col("partnum").isNotNull())
        .groupBy("partnum")
        .agg(
            F.count_if(source == "catalog").alias("catalog_rows"),
            F.count_if(source == "items").alias("item_rows"),
            F.count_if(source == "shop").alias("readings"),
            F.bool_or("offer").alias("sellable"),
        )
    )
