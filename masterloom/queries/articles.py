"""Individual transformations from the raw catalog to the master, each exposed as a query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.config import MasterRules
from masterloom.operators import attributes, enrichment
from masterloom.operators.articles import get_sellable_articles
from masterloom.operators.imputation import impute_global_mode, impute_group_mode
from masterloom.plans.master import IMPUTED_COLUMNS
from masterloom.queries._common import coded_articles
from masterloom.schemas import ECLASS_VERSIONS
from masterloom.sources.crosswalk import load_crosswalk
from masterloom.sources.tables import Tables


def sellable_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first single-unit row per article, with its price rounded to the cent."""
    return get_sellable_articles(Tables(spark, data_dir).catalog).selectExpr(
        "partnum",
        "src_row",
        "price",
        "* EXCEPT (partnum, src_row, price, qtyamount, volumeprice, curr, article_key)",
    )


def fill_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing subcategories and UNSPSC codes with the catalog-wide mode."""
    catalog = Tables(spark, data_dir).catalog.withColumn(
        "given", F.struct(*IMPUTED_COLUMNS)
    )
    return impute_global_mode(catalog, IMPUTED_COLUMNS).selectExpr(
        "src_row",
        *IMPUTED_COLUMNS,
        "NOT level3 <=> given.level3 AS level3_filled",
        "NOT unspsccode <=> given.unspsccode AS unspsc_filled",
    )


def fill_gaps_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute subcategories with the category mode, then UNSPSC codes with the subcategory mode."""
    return (
        Tables(spark, data_dir)
        .catalog.select("src_row", "level2", *IMPUTED_COLUMNS)
        .transform(impute_group_mode, ["level3"], by=["level2"])
        .transform(impute_group_mode, ["unspsccode"], by=["level3"])
        .drop("level2")
    )


def catalog_group_ids(
    spark: SparkSession, data_dir: str, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Assign category IDs (from 201 by default) in first-seen order, including unsellable rows."""
    groups = enrichment.assign_first_seen_ids(
        Tables(spark, data_dir).catalog, start=rules.first_group_id
    )
    return groups.select("level2", "catalog_group_id", "first_src_row")


def article_descriptions(
    spark: SparkSession, data_dir: str, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Return each article's title without markup, in full and truncated to 80 characters."""
    articles = attributes.add_descriptions(
        get_sellable_articles(Tables(spark, data_dir).catalog), rules
    )
    return articles.select("partnum", "description_short", "description_long")


def article_units(
    spark: SparkSession, data_dir: str, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Return each article's unit codes and the pack quantity extracted from its title."""
    return (
        get_sellable_articles(Tables(spark, data_dir).catalog)
        .transform(attributes.add_descriptions, rules)
        .transform(attributes.add_units, rules)
        .select("partnum", "order_unit", "unit_alias", "content_unit", "pack_quantity")
    )


def article_keywords(
    spark: SparkSession, data_dir: str, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Build each article's search keyword (up to 50 characters) from category and subcategory."""
    imputed = impute_global_mode(Tables(spark, data_dir).catalog, ["level3"])
    articles = enrichment.attach_keywords(
        get_sellable_articles(imputed), imputed, rules.keyword_length
    )
    return articles.select("partnum", "keyword")


def article_media(
    spark: SparkSession, data_dir: str, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Return each article's image names, URLs and media descriptors."""
    return (
        get_sellable_articles(Tables(spark, data_dir).catalog)
        .transform(attributes.add_image_variants, rules)
        .transform(attributes.add_media_descriptors)
        .select(
            "partnum",
            "image_small",
            "image_large",
            "image_large_url",
            "image_purpose",
            "image_descr",
            "image_type",
            "page_url",
            "page_purpose",
            "page_type",
            "page_descr",
        )
    )


def fill_trade_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's ECCN and commodity code before and after imputation by category."""
    return enrichment.impute_trade_codes(
        coded_articles(Tables(spark, data_dir))
    ).select(
        "partnum",
        "level2",
        "matched",
        "source_eccn",
        "source_commodity",
        "eccn",
        "commodity",
    )


def translate_eclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each article's ECLASS 5.1 code to its equivalents in six later versions."""
    tables = Tables(spark, data_dir)
    codes = load_crosswalk(tables.crosswalk).codes
    translated = enrichment.translate_codes(
        get_sellable_articles(tables.catalog), codes
    )
    return translated.select("partnum", *ECLASS_VERSIONS)


def article_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the nine trade and classification codes for systems that can't accept 36 columns."""
    tables = Tables(spark, data_dir)
    return (
        enrichment.impute_trade_codes(coded_articles(tables))
        .transform(enrichment.translate_codes, load_crosswalk(tables.crosswalk).codes)
        .transform(attributes.feature_rows)
    )
