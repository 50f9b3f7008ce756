"""Input table schemas. Codes are strings to preserve leading zeros."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Column name to Spark SQL type, in column order.
Schema = Mapping[str, str]

CATALOG_FIELDS: Schema = {
    "partnum": "string",
    "ptitle": "string",
    "qtyamount": "int",
    "volumeprice": "double",
    "curr": "string",
    "productimage": "string",
    "pagelink": "string",
    "units": "string",
    "level2": "string",
    "level3": "string",
    "level4": "string",
    "productweight": "double",
    "unspsccode": "string",
    "eclass": "string",
    "keywords": "string",
}

ECLASS_SOURCE = "v5_1"
ECLASS_TARGETS = ("v6_0", "v6_2", "v7_0", "v7_1", "v10_0_1", "v10_1")
ECLASS_VERSIONS = (ECLASS_SOURCE, *ECLASS_TARGETS)

# ``src_row`` is a row's unique position in its export and the ordering key for deduplication.
CATALOG: Schema = {"src_row": "bigint", **CATALOG_FIELDS}

ITEM_MASTER: Schema = {
    "src_row": "bigint",
    "item_number": "string",
    "commodity": "string",
    "eccn": "string",
}

CROSSWALK: Schema = dict.fromkeys(ECLASS_VERSIONS, "string")

DELIVERIES: Schema = {"delivery_id": "bigint", "run_at": "timestamp_ntz"}

HISTORY: Schema = {"delivery_id": "bigint", **CATALOG}

EDITS: Schema = {
    "edit_id": "bigint",
    "edited_at": "timestamp_ntz",
    "is_delete": "boolean",
    **CATALOG,
}

READINGS: Schema = {
    "reading_id": "bigint",
    "partnum": "string",
    "currency": "string",
    "observed_price": "double",
    "observed_at": "timestamp_ntz",
}

BUYER_UNITS: Schema = {"buyer": "string", "unit_code": "string", "unit_name": "string"}

SHEET_LINES: Schema = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}


class InputError(ValueError):
    """Raised when an input violates a constraint that the jobs rely on."""


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise :class:`InputError` listing any ``columns`` missing from ``df``."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise InputError(
            f"{source} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select and cast the columns in ``schema``. NaN is treated as missing and becomes null."""
    require_columns(df, schema, source)
    return df.selectExpr(
        *(
            (
                f"nanvl(double(`{name}`), NULL) AS `{name}`"
                if dtype == "double"
                else f"CAST(`{name}` AS {dtype}) AS `{name}`"
            )
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")
