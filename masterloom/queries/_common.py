"""Defaults and inputs shared by several queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from masterloom.config import MasterRules
from masterloom.operators.articles import get_sellable_articles
from masterloom.operators.enrichment import attach_trade_codes
from masterloom.plans.deliveries import label_deliveries
from masterloom.plans.master import build_master
from masterloom.sources.crosswalk import load_crosswalk
from masterloom.sources.tables import Tables
from masterloom.workspace import new_scratch_path

# Default effective date of the current catalog export.
RUN_DATE = date(2025, 7, 1)


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return ``root`` if given, otherwise a new output path in the shared scratch directory."""
    return root or new_scratch_path(spark, "output")


def coded_articles(tables: Tables) -> DataFrame:
    """Load the sellable articles with their raw trade codes, before imputation."""
    return attach_trade_codes(get_sellable_articles(tables.catalog), tables.items)


def build_current_master(
    tables: Tables, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Build the 62-column master from the current catalog."""
    return build_master(
        tables.catalog, tables.items, load_crosswalk(tables.crosswalk), rules
    )


def load_delivery_labels(tables: Tables) -> DataFrame:
    """Load the deliveries, labeled with their currencies and versions."""
    return label_deliveries(tables.deliveries, tables.history)
