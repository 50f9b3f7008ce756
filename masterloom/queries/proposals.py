"""Model-based proposals. Each model also writes an evaluation report on held-out articles."""

from pyspark.sql import DataFrame, SparkSession

from masterloom.learning import codes, prices
from masterloom.learning.evaluation import PredictionResult
from masterloom.operators.articles import get_sellable_articles
from masterloom.queries._common import coded_articles, resolve_output_root
from masterloom.sinks.reports import write_report
from masterloom.sources.tables import Tables

PROPOSAL_COLUMNS = ("partnum", "subset", "actual", "predicted")


def learn_catalog_classes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict the subcategory, UNSPSC and ECLASS code for unlabeled and held-out articles."""
    result = codes.predict_catalog_classes(
        get_sellable_articles(Tables(spark, data_dir).catalog)
    )
    return _report(result, root, "catalog_classes").select(
        "column_name", *PROPOSAL_COLUMNS
    )


def learn_commodity_codes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict the commodity code for unlabeled and held-out articles."""
    result = codes.predict_commodity_codes(coded_articles(Tables(spark, data_dir)))
    return _report(result, root, "commodity_codes").select(*PROPOSAL_COLUMNS)


def learn_export_control_risk(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score the export control risk of articles without an ECCN to prioritize manual review."""
    result = codes.predict_export_control_risk(coded_articles(Tables(spark, data_dir)))
    return _report(result, root, "export_control_risk")


def learn_expected_prices(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict each article's price to propose missing prices and flag implausible ones."""
    result = prices.predict_expected_prices(
        get_sellable_articles(Tables(spark, data_dir).catalog)
    )
    return _report(result, root, "expected_prices")


def flag_suspect_trade_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source trade codes that are unlikely for their article, ranked for compliance review."""
    return codes.find_suspect_trade_codes(coded_articles(Tables(spark, data_dir)))


def _report(result: PredictionResult, root: str | None, model: str) -> DataFrame:
    root = resolve_output_root(result.quality.sparkSession, root)
    write_report(result.quality, root, f"{model}_quality")
    return result.predictions
