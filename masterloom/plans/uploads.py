"""Ingest uploaded sheets: load valid lines into a table and report everything that is rejected."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from masterloom.concurrency import run_concurrently
from masterloom.config import MasterRules
from masterloom.operators.ordering import renumber_contiguously
from masterloom.plans.master import build_master
from masterloom.sinks.folders import write_folder
from masterloom.sinks.reports import write_report
from masterloom.sinks.sheet import export_sheet
from masterloom.sources import sheets
from masterloom.sources.crosswalk import Crosswalk
from masterloom.sources.files import read_records, with_source_order
from masterloom.workspace import stage


@dataclass(frozen=True)
class IngestResult:
    """The persisted result of ingesting one kind of sheet."""

    rows: DataFrame
    quarantine: DataFrame
    receipts: DataFrame


def ingest_sheets(
    lines: DataFrame, layout: sheets.SheetLayout, root: str
) -> IngestResult:
    """Parse the lines once and write them partitioned by status, with a receipt for every file.

    ``<root>/ingested/<kind>/status=accepted`` holds the typed rows. The ``status=quarantined``
    partition holds the invalid lines with their rejection reasons.
    """
    spark = lines.sparkSession
    parsed = sheets.parse_lines(lines, layout)
    writer = parsed.write.format("parquet").partitionBy("status")
    output_path = write_folder(spark, writer, root, f"ingested/{layout.kind}")
    stored = spark.read.schema(parsed.schema).parquet(output_path)
    receipts = sheets.build_file_receipts(lines, stored, layout)
    return IngestResult(
        rows=sheets.get_accepted_rows(stored),
        quarantine=sheets.get_quarantined_lines(stored),
        receipts=write_report(receipts, root, f"{layout.kind}_receipts"),
    )


def recover_export(
    spark: SparkSession, path: str, layout: sheets.SheetLayout, root: str
) -> DataFrame:
    """Ingest partially corrupt CSV files and return all their records, numbered by ``position``.

    Valid records have typed values. Malformed lines have only their raw text, in ``broken_line``.
    """
    ingested = ingest_sheets(read_records(spark, path, layout), layout, root)
    malformed = ingested.quarantine.withColumnRenamed("line_text", "broken_line")
    all_records = ingested.rows.unionByName(malformed, allowMissingColumns=True)
    return renumber_contiguously(all_records, "file_name", "line_no", "position")


def build_master_from_sheets(
    catalog_lines: DataFrame,
    item_lines: DataFrame,
    crosswalk: Crosswalk,
    root: str,
    name: str = "master",
    rules: MasterRules = MasterRules(),
) -> DataFrame:
    """Ingest catalog and item uploads, export their master as CSV under ``name`` and return it.

    Files of the same kind form one table, ordered by file name. Invalid lines and rejected files
    are excluded, so they do not affect mode imputation, deduplication or group ID assignment.
    """
    catalog, items = run_concurrently(
        catalog_lines.sparkSession,
        lambda: with_source_order(
            ingest_sheets(catalog_lines, sheets.CATALOG_SHEET_LAYOUT, root).rows
        ),
        lambda: with_source_order(
            ingest_sheets(item_lines, sheets.ITEM_SHEET_LAYOUT, root).rows
        ),
    )
    master = stage(build_master(catalog, items, crosswalk, rules)).rows
    export_sheet(master, root, name)
    return master
