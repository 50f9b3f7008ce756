"""Export the master as customer-facing CSV under ``<root>/exports/<name>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom.layout import EXPORT
from masterloom.operators.attributes import export_layout
from masterloom.schemas import to_ddl
from masterloom.sinks.folders import write_folder

# Use RFC 4180 quoting and disable Spark's whitespace trimming so values round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sheet(
    master_df: DataFrame, root: str, name: str, compression: str = "none"
) -> str:
    """Write or replace a CSV export and return its folder. Every file includes the header.

    Most columns are constant or duplicate other columns, so a ``compression`` codec such as
    ``gzip`` greatly reduces the size. :func:`read_sheet` reads compressed and plain exports.
    """
    price = F.col("price")
    decimal_price = price.try_cast("decimal(38, 2)")
    fixed_point_price = F.coalesce(decimal_price.cast("string"), price.cast("string"))
    export_df = export_layout(master_df.withColumn("price", fixed_point_price))
    writer = export_df.write.format("csv").options(
        **CSV_OPTIONS, compression=compression
    )
    return write_folder(master_df.sparkSession, writer, root, f"exports/{name}")


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as string columns, failing on a header mismatch or a malformed record."""
    return (
        spark.read.schema(to_ddl(dict.fromkeys(EXPORT, "string")))
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(folder)
    )


def compute_control_totals(export_df: DataFrame) -> DataFrame:
    """Compute ``filled_cells`` and ``total_chars`` per column so recipients can verify an export.

    Price columns have no character total, since the same amount can be formatted in several ways.
    """
    length_exprs = ", ".join(f"zeroifnull(length(`{header}`))" for header in EXPORT)
    lengths_df = export_df.selectExpr(
        f"posexplode(array({length_exprs})) AS (position, chars)"
    )
    totals_df = lengths_df.groupBy("position").agg(
        F.count_if(F.col("chars") > 0).alias("filled_cells"),
        F.sum("chars").alias("total_chars"),
    )
    headers_df = export_df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(EXPORT))).alias("position", "header")
    )
    is_price = F.col("header").isin(
        [header for header, dtype in EXPORT.items() if dtype == "double"]
    )
    return headers_df.join(totals_df, "position", "left").select(
        (F.col("position") + 1).alias("column_no"),
        "header",
        F.zeroifnull("filled_cells").alias("filled_cells"),
        F.when(~is_price, F.zeroifnull("total_chars")).alias("total_chars"),
    )
