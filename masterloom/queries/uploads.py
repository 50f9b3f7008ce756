"""Queries that ingest and validate uploaded catalog and item master sheets."""

from pyspark.sql import DataFrame, SparkSession

from masterloom.config import MasterRules
from masterloom.layout import CONTENT_COLUMNS
from masterloom.plans import uploads
from masterloom.queries._common import resolve_output_root
from masterloom.sources import sheets
from masterloom.sources.crosswalk import load_crosswalk
from masterloom.sources.sheets import (
    CATALOG_SHEET_LAYOUT,
    ITEM_SHEET_LAYOUT,
    SheetLayout,
    filter_lines_by_kind,
)
from masterloom.sources.tables import Tables


def ingest_catalog_sheets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest valid lines from all catalog uploads as typed rows, and quarantine invalid ones."""
    lines = filter_lines_by_kind(
        Tables(spark, data_dir).sheet_lines, CATALOG_SHEET_LAYOUT
    )
    return uploads.ingest_sheets(
        lines, CATALOG_SHEET_LAYOUT, resolve_output_root(spark, root)
    ).rows


def ingest_item_sheets(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest item numbers and codes from all item master uploads, and quarantine invalid lines."""
    lines = filter_lines_by_kind(Tables(spark, data_dir).sheet_lines, ITEM_SHEET_LAYOUT)
    return uploads.ingest_sheets(
        lines, ITEM_SHEET_LAYOUT, resolve_output_root(spark, root)
    ).rows


def validate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt per upload with its acceptance status, missing columns and invalid lines."""
    all_lines = Tables(spark, data_dir).sheet_lines

    def build_receipts(layout: SheetLayout) -> DataFrame:
        lines = filter_lines_by_kind(all_lines, layout)
        return sheets.build_file_receipts(
            lines, sheets.parse_lines(lines, layout), layout
        )

    return build_receipts(CATALOG_SHEET_LAYOUT).unionByName(
        build_receipts(ITEM_SHEET_LAYOUT)
    )


def quarantined_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines from accepted uploads, with the reason, for the sender to correct."""
    lines = Tables(spark, data_dir).sheet_lines
    catalog_quarantine, item_quarantine = (
        sheets.get_quarantined_lines(
            sheets.parse_lines(filter_lines_by_kind(lines, layout), layout)
        )
        for layout in (CATALOG_SHEET_LAYOUT, ITEM_SHEET_LAYOUT)
    )
    return catalog_quarantine.unionByName(item_quarantine)


def master_from_uploaded_sheets(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Build the master from uploaded sheets, export it as CSV and return its content columns."""
    tables = Tables(spark, data_dir)
    master = uploads.build_master_from_sheets(
        filter_lines_by_kind(tables.sheet_lines, CATALOG_SHEET_LAYOUT),
        filter_lines_by_kind(tables.sheet_lines, ITEM_SHEET_LAYOUT),
        load_crosswalk(tables.crosswalk),
        resolve_output_root(spark, root),
        rules=rules,
    )
    return master.selectExpr(*CONTENT_COLUMNS)
