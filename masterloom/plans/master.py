"""The product master: one row per sellable article, in the 62 columns that customers import."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.concurrency import run_concurrently
from masterloom.config import MasterRules
from masterloom.operators import attributes, enrichment
from masterloom.operators.articles import (
    ARTICLE_KEY,
    join_by_article,
    project_catalog,
    get_sellable_articles,
)
from masterloom.operators.imputation import (
    fill_from,
    group_modes,
    group_modes_from_counts,
)
from masterloom.operators.profiling import NullCountObserver
from masterloom.sinks.encoding import BULK_WRITE_OPTIONS
from masterloom.sources.crosswalk import Crosswalk
from masterloom.workspace import Measured, checkpoint, stage

# Catalog columns whose nulls are imputed with the mode of the whole raw catalog.
IMPUTED_COLUMNS = ("level3", "unspsccode")


def build_master(
    catalog: DataFrame,
    item_master: DataFrame,
    crosswalk: Crosswalk,
    rules: MasterRules = MasterRules(),
    extra_columns: Sequence[str] = (),
    code_tally: NullCountObserver | None = None,
) -> DataFrame:
    """Build the master: the intermediate columns in ``extra_columns``, then ``layout.MASTER``.

    If provided, ``code_tally`` observes every article's trade codes before imputation.
    """
    articles = enrich_articles(
        catalog, item_master, crosswalk, rules, code_tally=code_tally
    )
    return attributes.export_layout(
        derive_columns(articles, rules), headers=False, keep=extra_columns
    )


def enrich_articles(
    catalog: DataFrame,
    item_master: DataFrame,
    crosswalk: Crosswalk,
    rules: MasterRules = MasterRules(),
    by: Sequence[str] = (),
    code_tally: NullCountObserver | None = None,
) -> DataFrame:
    """Enrich the sellable articles with all columns that depend on other rows or tables.

    The wide catalog rows are shuffled once, by article. Keywords and item codes are co-partitioned
    with them, and per-category aggregates are precomputed from a few columns. In total this takes
    four scans of the catalog, three of them column-pruned, and one of the item master.

    With ``by``, the input holds multiple catalogs, which are all enriched in the same stages.
    Modes, first rows and group IDs are computed separately for each catalog.
    """
    projected = project_catalog(catalog, by)
    (imputed, group_ids), (trade_codes, code_modes) = run_concurrently(
        catalog.sparkSession,
        lambda: _impute_and_assign_group_ids(projected, rules, by),
        lambda: _get_trade_codes_and_modes(projected, item_master, by, code_tally),
    )
    return (
        get_sellable_articles(imputed, by)
        .transform(enrichment.attach_keywords, imputed, rules.keyword_length, by)
        .transform(join_by_article, trade_codes, by)
        .transform(fill_from, code_modes, [*by, "level2"])
        .transform(enrichment.attach_group_id, group_ids, by=by)
        .transform(enrichment.translate_codes, crosswalk.codes)
    )


def derive_columns(
    articles: DataFrame, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Add the master columns that depend only on an enriched article's own row."""
    return (
        articles.withColumnRenamed("unspsccode", "unspsc")
        .transform(attributes.add_article_ids)
        .transform(attributes.add_descriptions, rules)
        .transform(attributes.add_units, rules)
        .transform(attributes.add_image_variants, rules)
        .transform(attributes.add_media_descriptors)
        .transform(attributes.add_trade_defaults, rules)
        .transform(attributes.add_feature_blocks)
    )


def _impute_and_assign_group_ids(
    catalog: DataFrame, rules: MasterRules, by: Sequence[str]
) -> tuple[DataFrame, Measured]:
    """Return the imputed catalog and the category group IDs, both from a single aggregation."""
    columns = ["level2", *IMPUTED_COLUMNS]
    summary = checkpoint(
        catalog.groupingSets([[*by, column] for column in columns], *by, *columns).agg(
            F.count("*").alias("count"),
            F.min("src_row").alias("src_row"),
            (F.grouping("level2") == 0).alias("is_category"),
        )
    ).rows
    categories = summary.filter("is_category")
    group_ids = checkpoint(
        enrichment.assign_first_seen_ids(categories, start=rules.first_group_id, by=by)
    )
    return (
        fill_from(catalog, group_modes_from_counts(summary, IMPUTED_COLUMNS, by), by),
        group_ids,
    )


def _get_trade_codes_and_modes(
    catalog: DataFrame,
    item_master: DataFrame,
    by: Sequence[str],
    observer: NullCountObserver | None,
) -> tuple[DataFrame, Measured]:
    """Return each article's raw trade codes and the mode of each code per category."""
    articles = get_sellable_articles(catalog, by).select(*by, ARTICLE_KEY, "level2")
    raw_codes = enrichment.attach_trade_codes(articles, item_master)
    if observer:
        raw_codes = observer.watch(raw_codes)
    staged_codes = stage(
        raw_codes.drop(*enrichment.SOURCE_CODES), options=BULK_WRITE_OPTIONS
    ).rows
    code_modes = checkpoint(
        group_modes(staged_codes, enrichment.TRADE_CODES, [*by, "level2"])
    )
    return enrichment.with_source_codes(staged_codes.drop("level2")), code_modes
