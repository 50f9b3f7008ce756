"""Read catalogs and item masters from files, preserving source order.

Source order determines which duplicate is kept and how groups are numbered. DataFrames are
unordered, so the order is stored in a column: by file name, then by row position within the file.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.operators.joins import attach
from masterloom.operators.ordering import running_total
from masterloom.schemas import (
    CATALOG,
    ITEM_MASTER,
    InputError,
    Schema,
    conform_to_schema,
)
from masterloom.sources import sheets
from masterloom.sources.records import assemble_records
from masterloom.workspace import stage

FORMATS = ("parquet", "csv")


def read_catalog(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a catalog export from a file or folder."""
    return _read_ordered(
        spark, path, file_format, CATALOG, sheets.CATALOG_EXPORT_LAYOUT
    )


def read_item_master(
    spark: SparkSession, path: str, file_format: str = "parquet", skip_rows: int = 1
) -> DataFrame:
    """Read an item master. Each CSV file has ``skip_rows`` banner lines above its header."""
    layout = replace(sheets.ITEM_SHEET_LAYOUT, header_line=skip_rows + 1)
    return _read_ordered(spark, path, file_format, ITEM_MASTER, layout)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are split into blocks and read in parallel. Lines are numbered within each block
    and offset by the line counts of the preceding blocks, which avoids shuffling the lines. Lines
    are split on LF and keep any CR.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    staged_lines = stage(raw_df)
    if not staged_lines.count:
        raise InputError(f"{path} holds no lines")
    numbered_df = _add_global_row_number(
        staged_lines.rows, "block", "position", "line_no", ["file_name"]
    )
    return numbered_df.select("file_name", "line_no", "line_text")


def read_records(
    spark: SparkSession, path: str, layout: sheets.SheetLayout
) -> DataFrame:
    """Like :func:`read_lines`, but merge each record with quoted line breaks into its first line.

    Lines outside a well-formed record stay separate so they can be reported as malformed. LF and
    CRLF line endings are supported; files that use a bare CR are rejected.
    """
    lines_df = read_lines(spark, path)
    first_line = F.when(F.col("line_no") == 1, F.col("line_text"))
    bare_cr_df = lines_df.filter(first_line.rlike(r"\r[^\r]"))
    if invalid_file := bare_cr_df.select("file_name").first():
        raise InputError(f"{invalid_file.file_name} ends its lines without a line feed")
    return assemble_records(lines_df, layout)


def with_source_order(df: DataFrame) -> DataFrame:
    """Replace ``file_name`` and ``line_no`` with a ``src_row`` number in the same sort order."""
    return _add_global_row_number(df, "file_name", "line_no", "src_row").drop(
        "file_name", "line_no"
    )


def _add_global_row_number(
    df: DataFrame,
    chunk_col: str,
    position_col: str,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 per ``by`` group, concatenating chunks in ``chunk_col`` order."""
    keys = [*by, chunk_col]
    bounds_df = df.groupBy(*keys).agg(
        F.min(position_col).alias("_low"), F.max(position_col).alias("_high")
    )
    offsets_df = running_total(
        bounds_df, by, [chunk_col], F.expr("_high - _low + 1"), "_end"
    )
    joined_df = attach(df, offsets_df.drop("_low"), keys)
    row_number = F.col("_end") - (F.col("_high") - F.col(position_col))
    return joined_df.withColumn(output_col, row_number).drop("_end", "_high")


def _read_ordered(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: Schema,
    layout: sheets.SheetLayout,
) -> DataFrame:
    if file_format == "csv":
        df = with_source_order(_read_csv_strict(spark, path, layout))
    elif file_format == "parquet":
        df = spark.read.parquet(path)
        if "src_row" not in df.columns:
            metadata_exprs = (
                "_metadata.file_path AS file_name",
                "_metadata.row_index AS line_no",
            )
            df = with_source_order(df.selectExpr("*", *metadata_exprs))
    else:
        raise ValueError(f"unknown format {file_format!r}; expected one of {FORMATS}")
    return conform_to_schema(df, schema, path)


def _read_csv_strict(
    spark: SparkSession, path: str, layout: sheets.SheetLayout
) -> DataFrame:
    """Read CSV files, failing if any rows would be lost. Use ingestion to quarantine instead."""
    lines_df = read_records(spark, path, layout)
    parsed_df = stage(sheets.parse_lines(lines_df, layout)).rows
    invalid_files_df = sheets.build_file_receipts(lines_df, parsed_df, layout).filter(
        "NOT accepted OR bad_lines > 0"
    )
    receipt = invalid_files_df.orderBy("file_name").first()
    if receipt is None:
        return sheets.get_accepted_rows(parsed_df)
    if receipt.accepted:
        raise InputError(
            f"{receipt.file_name} is unreadable at line {receipt.first_bad_line}"
        )
    raise InputError(
        f"{receipt.file_name} lacks required columns: {receipt.missing_columns}"
    )
