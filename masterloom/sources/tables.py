"""Read Parquet tables and validate them against their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from masterloom import schemas
from masterloom.schemas import Schema, conform_to_schema


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``.

    The schema is checked against the files rather than passed to the reader, which would
    silently fill a missing column with nulls.
    """
    return conform_to_schema(spark.read.parquet(path), schema, path)


class Tables:
    """The input tables, each stored as ``<name>.parquet`` in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def catalog(self) -> DataFrame:
        """The current catalog export: one row per article and quantity break."""
        return self._read("price_catalog", schemas.CATALOG)

    @cached_property
    def items(self) -> DataFrame:
        """Customs and export-control codes from all sites."""
        return self._read("item_master", schemas.ITEM_MASTER)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The unvalidated mapping from ECLASS 5.1 codes to six later versions."""
        return self._read("eclass_crosswalk", schemas.CROSSWALK)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The registry of past catalog deliveries: one row per file."""
        return self._read("catalog_deliveries", schemas.DELIVERIES)

    @cached_property
    def history(self) -> DataFrame:
        """Catalog rows from past deliveries."""
        return self._read("catalog_history", schemas.HISTORY)

    @cached_property
    def edits(self) -> DataFrame:
        """Corrections to the current catalog."""
        return self._read("catalog_edits", schemas.EDITS)

    @cached_property
    def readings(self) -> DataFrame:
        """Prices observed in the web shop."""
        return self._read("shop_prices", schemas.READINGS)

    @cached_property
    def buyer_units(self) -> DataFrame:
        """Customer-specific names for unit codes."""
        return self._read("buyer_unit_names", schemas.BUYER_UNITS)

    @cached_property
    def sheet_lines(self) -> DataFrame:
        """Uploaded CSV files, one row per line."""
        return self._read("sheet_lines", schemas.SHEET_LINES)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)
