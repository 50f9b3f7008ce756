"""Reports on trade codes and on the classification crosswalk."""

from pyspark.sql import DataFrame, SparkSession

from masterloom.operators.articles import get_sellable_articles
from masterloom.operators.profiling import count_missing_codes
from masterloom.plans import classification, families, trade_codes
from masterloom.queries._common import coded_articles, resolve_output_root
from masterloom.sinks.reports import write_report
from masterloom.sources import crosswalk
from masterloom.sources.tables import Tables


def missing_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that lack each trade code and are published with an imputed value."""
    return count_missing_codes(coded_articles(Tables(spark, data_dir)))


def missing_trade_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing trade code counts per category, with the values that will be imputed."""
    return trade_codes.missing_codes_by_category(
        coded_articles(Tables(spark, data_dir))
    )


def trade_code_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure imputation accuracy per category against known trade codes."""
    return trade_codes.backtest_group_imputation(
        coded_articles(Tables(spark, data_dir))
    )


def item_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose later rows conflict with the first row, which deduplication keeps."""
    return trade_codes.find_item_conflicts(Tables(spark, data_dir).items)


def unmatched_article_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest item master codes for articles that are unmatched only due to join key spelling."""
    tables = Tables(spark, data_dir)
    return trade_codes.suggest_item_matches(
        get_sellable_articles(tables.catalog), tables.items
    )


def inherit_eccn_from_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ECCN of the nearest related product for each article that lacks one."""
    return families.inherit_eccn(coded_articles(Tables(spark, data_dir)))


def load_crosswalk(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate the crosswalk, write a report of dropped rows and return the valid ones."""
    validated = crosswalk.load_crosswalk(Tables(spark, data_dir).crosswalk)
    write_report(
        validated.dropped, resolve_output_root(spark, root), "dropped_crosswalk_rows"
    )
    return classification.profile_targets(validated)


def crosswalk_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ECLASS codes in use that have no crosswalk mapping, with the affected articles."""
    return classification.find_crosswalk_gaps(
        *_load_articles_and_crosswalk(Tables(spark, data_dir))
    )


def eclass_reverse_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each code of a later ECLASS version back to its 5.1 codes and articles."""
    return classification.build_reverse_lookup(
        *_load_articles_and_crosswalk(Tables(spark, data_dir))
    )


def eclass_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 5.1 codes merged by later versions into families comparable across all versions."""
    return classification.build_code_families(
        *_load_articles_and_crosswalk(Tables(spark, data_dir))
    )


def _load_articles_and_crosswalk(
    tables: Tables,
) -> tuple[DataFrame, crosswalk.Crosswalk]:
    return get_sellable_articles(tables.catalog), crosswalk.load_crosswalk(
        tables.crosswalk
    )
