"""Build the master under the legacy rules, for teams migrating from a desktop export.

The legacy rules have known bugs that the current ones fix: "Pack of 50" is parsed as 5, markup
leaks into descriptions, and a missing category becomes "nan". Customers have imported those values
for years, so the migration needs a diff of every cell that will change.

A legacy run fails on a missing title or on a category without any trade code. This implementation
falls back to the default value instead, and the diff reports those cells too.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.config import MasterRules
from masterloom.functions.media import large_image_url, extract_media_file_name
from masterloom.functions.text import cap_keyword, join_category_levels, description
from masterloom.functions.units import PACK_UNIT, PAIR_UNIT
from masterloom.layout import FEATURES
from masterloom.operators.articles import ARTICLE_KEY, join_by_article, with_article_key
from masterloom.operators.attributes import export_layout
from masterloom.operators.dedupe import keep_first
from masterloom.operators.enrichment import TRADE_CODES
from masterloom.operators.imputation import impute_global_mode
from masterloom.operators.joins import attach
from masterloom.plans.master import derive_columns, enrich_articles
from masterloom.schemas import ECLASS_SOURCE, ECLASS_TARGETS
from masterloom.sources.crosswalk import Crosswalk

# Legacy title patterns, bugs included: spaces are literal and matching is case-sensitive.
# If several pack size patterns match, the last one takes precedence.
LEGACY_PACK = r"\d+Pack\s+ | \d+\s+pack\s+ | Pack\s+of\s+\d+ | Package\s+of\s+\d+"
LEGACY_PAIR = r"\spair\s+ | Pair\s+"
LEGACY_PACK_SIZES = {
    1000: r"Pack\s+of\s+1000 | 1000\s+Pack\s+",
    200: r"200\s+Pack\s+ | Pack\s+of\s+200",
    100: r"100\s+Pack\s+ | Pack\s+of\+100",
    50: r"50\s+Pack\s+ | Pack\s+of\s+50",
    25: r"25\s+Pack\s+ | Pack\s+of\s+25",
    20: r"20\s+Pack\s+ | Pack\s+of\s+20",
    16: r"16\s+Pack\s+ | Pack\s+of\s+16",
    10: r"10\s+Pack\s+ | Pack\s+of\s10 | 10\s+Packets",
    6: r"6\s+Pack\s+ | Pack\s+of\s+6",
    5: r"5\s+Pack\s+ | 5\s+Packages | Pack\s+of\s+5",
    4: r"4\s+Pack\s+ | Pack\s+of\s+4",
    2: r"Pack\s+of\s+2\s | 2\s+Pack\s+",
}

# Legacy image rewrites, which apply anywhere in a URL, and the placeholder for a missing category.
LEGACY_IMAGE_REWRITES = (("small", "large"), ("sm", "lrg"))
LEGACY_MISSING_TEXT = "nan"

LEGACY_RUN_FAILURE = "legacy_run_stops"


class LegacyCell(NamedTuple):
    """A master column's legacy value, and why the current one may differ."""

    value: Column
    cause: str
    stops_if_null: str | None = None


def build_legacy_master(
    catalog: DataFrame,
    item_master: DataFrame,
    crosswalk: Crosswalk,
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Build the 62-column master with legacy values, for customers who cannot migrate yet."""
    legacy_columns = {name: cell.value for name, cell in _legacy_cells(rules).items()}
    articles = _build_master_with_legacy_inputs(catalog, item_master, crosswalk, rules)
    return export_layout(articles.withColumns(legacy_columns), headers=False)


def diff_against_legacy(
    catalog: DataFrame,
    item_master: DataFrame,
    crosswalk: Crosswalk,
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Return one row per changed master cell, with its legacy value, current value and ``cause``.

    Both values are derived from the same row, so the comparison needs no join. Nulls and empty
    strings are treated as equal, because both are exported as a blank cell.
    """
    comparisons = [
        _compare_cell(name, cell) for name, cell in _legacy_cells(rules).items()
    ]
    return (
        _build_master_with_legacy_inputs(catalog, item_master, crosswalk, rules)
        .select("supplier_aid", F.inline(F.array(*comparisons)))
        .filter("stops OR coalesce(legacy_value, '') <> coalesce(current_value, '')")
        .drop("stops")
    )


def _compare_cell(name: str, cell: LegacyCell) -> Column:
    legacy_fails = F.isnull(cell.stops_if_null) if cell.stops_if_null else F.lit(False)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.when(~legacy_fails, cell.value.cast("string")).alias("legacy_value"),
        F.col(name).cast("string").alias("current_value"),
        F.when(legacy_fails, LEGACY_RUN_FAILURE).otherwise(cell.cause).alias("cause"),
        legacy_fails.alias("stops"),
    )


def _build_master_with_legacy_inputs(
    catalog: DataFrame, item_master: DataFrame, crosswalk: Crosswalk, rules: MasterRules
) -> DataFrame:
    """Build the current master and join the lookup columns that only the legacy rules need."""
    master = derive_columns(
        enrich_articles(catalog, item_master, crosswalk, rules), rules
    )
    imputed = with_article_key(impute_global_mode(catalog, ["level3"]))
    placeholder = F.lit(LEGACY_MISSING_TEXT)
    levels = [
        F.coalesce(_null_if_uncategorised(level), placeholder)
        for level in ("level2", "level3")
    ]
    keywords = keep_first(imputed, [ARTICLE_KEY], ["src_row"]).select(
        ARTICLE_KEY, join_category_levels(*levels).alias("legacy_keyword")
    )
    unvalidated = keep_first(
        crosswalk.dropped, [ECLASS_SOURCE], ECLASS_TARGETS
    ).withColumnsRenamed(
        {version: f"unchecked_{version}" for version in ECLASS_TARGETS}
    )
    return attach(join_by_article(master, keywords), unvalidated, [ECLASS_SOURCE])


def _legacy_cells(rules: MasterRules) -> dict[str, LegacyCell]:
    title = F.col("ptitle")

    def title_matches(pattern: str) -> Column:
        return title.rlike(f"(?U){pattern}")

    unit = F.when(title_matches(LEGACY_PAIR), PAIR_UNIT).when(
        title_matches(LEGACY_PACK), PACK_UNIT
    )
    unit = unit.otherwise(F.col("order_unit"))
    sizes = [
        F.when(title_matches(pattern), size)
        for size, pattern in LEGACY_PACK_SIZES.items()
    ]
    quantity = F.coalesce(*reversed(sizes), F.lit(1))
    large_url = large_image_url(F.col("productimage"), LEGACY_IMAGE_REWRITES)
    large_file_name = extract_media_file_name(large_url, rules.large_image_base)
    short_title = description(title, rules.short_description_length)
    keyword = cap_keyword("legacy_keyword", rules.keyword_length)
    cells = {
        "unspsc": LegacyCell(
            _null_if_uncategorised("unspsc"), "code_kept_without_category"
        ),
        "content_unit": LegacyCell(unit, "pack_phrase_reread", stops_if_null="ptitle"),
        "pack_quantity": LegacyCell(
            quantity, "pack_phrase_reread", stops_if_null="ptitle"
        ),
        "description_short": LegacyCell(short_title, "title_cleaned"),
        "description_long": LegacyCell(title, "title_cleaned"),
        "keyword": LegacyCell(keyword, "keyword_cleaned"),
        "image_large": LegacyCell(large_file_name, "image_name_kept"),
        "image_large_url": LegacyCell(large_url, "image_name_kept"),
    }
    code_cells = {
        code: LegacyCell(F.col(code), LEGACY_RUN_FAILURE, stops_if_null=code)
        for code in TRADE_CODES
    }
    for code in ECLASS_TARGETS:
        code_cells[code] = LegacyCell(
            F.coalesce(code, f"unchecked_{code}"), "crosswalk_row_dropped"
        )
    for feature in FEATURES:
        if feature.source in code_cells:
            feature_columns = (f"{feature.prefix}_group_id", f"{feature.prefix}_fvalue")
            cells.update(dict.fromkeys(feature_columns, code_cells[feature.source]))
    return cells


def _null_if_uncategorised(column: str) -> Column:
    """Return null for uncategorised rows, as legacy imputation did for subcategory and UNSPSC."""
    return F.when(F.col("level2").isNotNull(), F.col(column))
