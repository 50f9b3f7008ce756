"""Parse uploaded CSV sheets that vary in column order, extra columns and quoting.

The input is a table of lines (``file_name``, ``line_no``, ``line_text``), one record per line.
Each file's header is reduced to a list of column positions and joined to the file's lines, so
lines can be parsed in any partition and a large file parallelizes as well as many small ones.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.functions.records import split_record
from masterloom.functions.text import empty_to_null
from masterloom.operators.joins import attach
from masterloom.schemas import CATALOG_FIELDS

# Parse status of a line.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
FILE_REJECTED = "file_rejected"
SKIPPED = "skipped"

# Valid numeric formats. Decimal commas and scientific notation are rejected.
NUMBER_PATTERNS = {"int": r"\A-?[0-9]{1,9}\z", "double": r"\A-?[0-9]+(\.[0-9]+)?\z"}

BYTE_ORDER_MARK = r"\A\x{FEFF}"


class SheetColumn(NamedTuple):
    """A required column: its header in the sheet, and its name and type in the output table."""

    header: str
    name: str
    type: str = "string"


@dataclass(frozen=True)
class SheetLayout:
    """The layout of one kind of upload. Banner lines above ``header_line`` are ignored."""

    kind: str
    header_line: int
    columns: tuple[SheetColumn, ...]
    numbers: Mapping[str, str] = field(default_factory=NUMBER_PATTERNS.copy)


CATALOG_SHEET_LAYOUT = SheetLayout(
    kind="catalog",
    header_line=1,
    columns=tuple(
        SheetColumn(name.upper(), name, data_type)
        for name, data_type in CATALOG_FIELDS.items()
    ),
)

# System-generated catalog exports may contain any quantity that fits the column type.
CATALOG_EXPORT_LAYOUT = replace(
    CATALOG_SHEET_LAYOUT, numbers={**NUMBER_PATTERNS, "int": r"\A-?[0-9]+\z"}
)

ITEM_SHEET_LAYOUT = SheetLayout(
    kind="items",
    header_line=2,
    columns=(
        SheetColumn("Item Number", "item_number"),
        SheetColumn("Commodity", "commodity"),
        SheetColumn("ECCN", "eccn"),
    ),
)


def filter_lines_by_kind(lines: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return the lines of files in the upload folder for ``layout.kind``."""
    return lines.filter(F.col("file_name").startswith(f"{layout.kind}/"))


def read_headers(lines: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return ``width``, ``positions`` and ``missing`` columns per file with a parsable header."""
    header_text = F.col("line_text")
    if layout.header_line == 1:
        header_text = F.regexp_replace(header_text, BYTE_ORDER_MARK, "")
    required = F.lit([column.header for column in layout.columns])
    names = F.transform(split_record(header_text), lambda name: F.trim(name))
    return (
        lines.filter(F.col("line_no") == layout.header_line)
        # The explode blocks predicate pushdown. A filter pushed to the scan would split every line.
        .withColumn("names", F.explode(F.array(names)))
        .dropna(subset="names")
        .select(
            "file_name",
            F.size("names").alias("width"),
            F.transform(required, lambda name: F.array_position("names", name)).alias(
                "positions"
            ),
            F.array_except(required, "names").alias("missing"),
        )
    )


def parse_lines(lines: DataFrame, layout: SheetLayout) -> DataFrame:
    """Parse each line and assign it a ``status``.

    Accepted lines get typed columns. Others keep ``line_text``, plus a ``reason`` if quarantined.
    """
    headers = read_headers(lines, layout).filter("size(missing) = 0").drop("missing")
    is_data = (F.col("line_no") > layout.header_line) & (F.col("line_text") != "")
    should_parse = is_data & F.col("width").isNotNull()
    # The explode makes the split run once per line; otherwise a later filter inlines it at every use.
    fields = F.explode(F.array(F.when(should_parse, split_record(F.col("line_text")))))
    column_exprs = [
        f"nullif(get(fields, int(positions[{index}]) - 1), '') AS {column.name}"
        for index, column in enumerate(layout.columns)
    ]
    status = (
        F.when(~is_data, SKIPPED)
        .when(~should_parse, FILE_REJECTED)
        .when(F.col("reason").isNotNull(), QUARANTINED)
        .otherwise(ACCEPTED)
    )
    return (
        attach(lines, headers, ["file_name"])
        .withColumn("fields", fields)
        .selectExpr("*", *column_exprs)
        .withColumn("reason", F.when(should_parse, _quarantine_reason(layout)))
        .withColumn("status", status)
        .selectExpr(
            "file_name",
            "line_no",
            *(
                f"if(status = '{ACCEPTED}', CAST({c.name} AS {c.type}), NULL) AS {c.name}"
                for c in layout.columns
            ),
            f"if(status = '{ACCEPTED}', NULL, line_text) AS line_text",
            "reason",
            "status",
        )
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the accepted, typed rows from :func:`parse_lines`, with file name and line number."""
    return parsed.filter(F.col("status") == ACCEPTED).drop(
        "line_text", "reason", "status"
    )


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the quarantined lines from :func:`parse_lines`, with the reason for each."""
    quarantined = parsed.filter(F.col("status") == QUARANTINED)
    return quarantined.select("file_name", "line_no", "reason", "line_text")


def build_file_receipts(
    lines: DataFrame, parsed: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Return one row per file with its acceptance status, missing columns and bad line count.

    An absent or unparsable header counts as missing every column. Lines in rejected files are
    not validated.
    """
    is_quarantined = F.col("status") == QUARANTINED
    file_stats = parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") != SKIPPED).alias("data_lines"),
        F.count_if(is_quarantined).alias("bad_lines"),
        F.min(F.when(is_quarantined, F.col("line_no"))).alias("first_bad_line"),
    )
    missing_columns = F.coalesce(
        "missing", F.lit([column.header for column in layout.columns])
    )
    is_accepted = F.size(missing_columns) == 0
    return file_stats.join(read_headers(lines, layout), "file_name", "left").select(
        "file_name",
        F.lit(layout.kind).alias("kind"),
        is_accepted.alias("accepted"),
        empty_to_null(F.array_join(F.sort_array(missing_columns), ",")).alias(
            "missing_columns"
        ),
        "data_lines",
        F.when(is_accepted, F.col("bad_lines")).alias("bad_lines"),
        "first_bad_line",
    )


def _quarantine_reason(layout: SheetLayout) -> Column:
    reason = F.when(F.col("fields").isNull(), "broken_quoting")
    reason = reason.when(F.size("fields") != F.col("width"), "wrong_field_count")
    for column in layout.columns:
        if column.type in layout.numbers:
            raw_value = F.col(column.name)
            overflows = raw_value.isNotNull() & raw_value.try_cast(column.type).isNull()
            is_malformed = ~raw_value.rlike(layout.numbers[column.type]) | overflows
            reason = reason.when(is_malformed, f"bad_number_in_{column.name}")
    return reason
