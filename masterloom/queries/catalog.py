"""Profiling and data quality reports for the current catalog."""

from pyspark.sql import DataFrame, SparkSession

from masterloom.config import MasterRules
from masterloom.operators import profiling, sketches
from masterloom.operators.articles import get_sellable_articles
from masterloom.plans import catalog_quality, families, pricing
from masterloom.schemas import CATALOG_FIELDS
from masterloom.sources.tables import Tables
from masterloom.workspace import checkpoint

COUNTED_COLUMNS = {"partnum": "partnums", "ptitle": "titles", "productimage": "images"}
KEY_COLUMNS = ("partnum", "level3", "unspsccode", "eclass", "productimage")
PRICE_PERCENTILES = (5, 25, 50, 75, 95)


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw catalog."""
    return profiling.null_profile(Tables(spark, data_dir).catalog, CATALOG_FIELDS)


def catalog_currency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's distinct currency labels and the currency it will be published in."""
    labels = checkpoint(
        profiling.distinct_currencies(Tables(spark, data_dir).catalog)
    ).rows
    return labels.withColumn("currency", profiling.detect_currency(labels).scalar())


def approx_catalog_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of article numbers, titles and images, per category and overall."""
    catalog = Tables(spark, data_dir).catalog
    estimates = sketches.approx_cardinalities(catalog, "level2", list(COUNTED_COLUMNS))
    return estimates.withColumnsRenamed(COUNTED_COLUMNS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values (1% support) in key columns: imputation candidates and placeholders."""
    return sketches.approx_frequent(Tables(spark, data_dir).catalog, KEY_COLUMNS)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category, for use as plausibility thresholds."""
    articles = get_sellable_articles(Tables(spark, data_dir).catalog)
    quantiles = sketches.approx_quantiles(
        articles, ["level2"], "price", PRICE_PERCENTILES
    )
    return quantiles.selectExpr("level2", "pct", "size AS articles", "price")


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article counts and prices at every level of the category hierarchy."""
    return pricing.build_category_rollup(
        get_sellable_articles(Tables(spark, data_dir).catalog)
    )


def quantity_price_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price tiers per article from the quantity breaks that the master drops."""
    return pricing.build_price_tiers(Tables(spark, data_dir).catalog)


def piece_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles whose price per piece is 20x above or below their subcategory's median."""
    return pricing.find_piece_price_outliers(
        get_sellable_articles(Tables(spark, data_dir).catalog)
    )


def dropped_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog row excluded from the master, with the reason."""
    return catalog_quality.find_dropped_rows(Tables(spark, data_dir).catalog)


def duplicate_article_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the master caused by inconsistently formatted article numbers."""
    return catalog_quality.find_duplicate_numbers(
        get_sellable_articles(Tables(spark, data_dir).catalog)
    )


def short_description_collisions(
    spark: SparkSession, data_dir: str, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Find distinct products whose descriptions are identical after truncation."""
    return catalog_quality.find_description_collisions(
        get_sellable_articles(Tables(spark, data_dir).catalog), rules
    )


def image_manifest(
    spark: SparkSession, data_dir: str, rules: MasterRules = MasterRules()
) -> DataFrame:
    """List each image that ships with the master, with its variants and article count."""
    return catalog_quality.build_image_manifest(
        get_sellable_articles(Tables(spark, data_dir).catalog), rules
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each article number appears in the catalog, item master and shop readings."""
    tables = Tables(spark, data_dir)
    return catalog_quality.compute_source_coverage(
        tables.catalog, tables.items, tables.readings
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into connected components linked by shared shop pages and images."""
    return families.build_product_families(
        get_sellable_articles(Tables(spark, data_dir).catalog)
    )
