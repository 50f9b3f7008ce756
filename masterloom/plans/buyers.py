"""Per-buyer article lists, with unit codes mapped to each buyer's unit names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom.config import MasterRules
from masterloom.operators.attributes import add_descriptions, add_units
from masterloom.operators.joins import attach
from masterloom.operators.ordering import number_rows
from masterloom.sinks.folders import write_folder
from masterloom.workspace import checkpoint

UNIT_COLUMNS = ("order_unit", "content_unit")


def build_buyer_versions(
    articles: DataFrame, buyer_units: DataFrame, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Return one row per buyer and article. Unmapped units fall back to the unit code.

    Titles are parsed once per article, before the rows are exploded by buyer.
    """
    unit_lookup = checkpoint(buyer_units)
    with_units = add_units(add_descriptions(articles, rules), rules)
    price_list = with_units.select("partnum", *UNIT_COLUMNS, "pack_quantity", "price")
    versions = _explode_by_buyer(price_list, unit_lookup.rows)
    for unit_column in UNIT_COLUMNS:
        joined = attach(
            versions,
            unit_lookup.renamed({"unit_code": unit_column}),
            ["buyer", unit_column],
        )
        versions = joined.withColumn(
            f"{unit_column}_name", F.coalesce("unit_name", unit_column)
        ).drop("unit_name")
    unit_name_columns = [f"{unit_column}_name" for unit_column in UNIT_COLUMNS]
    return versions.select(
        "buyer", "partnum", *unit_name_columns, "pack_quantity", "price"
    )


def publish_buyer_versions(versions: DataFrame, root: str) -> DataFrame:
    """Write each list to ``<root>/buyers/recipient=<buyer>`` and read the result back."""
    spark = versions.sparkSession
    writer = versions.withColumn("recipient", F.col("buyer")).write.partitionBy(
        "recipient"
    )
    output_path = write_folder(spark, writer.format("parquet"), root, "buyers")
    return spark.read.schema(versions.schema).parquet(output_path).drop("recipient")


def find_unmapped_units(
    articles: DataFrame, buyer_units: DataFrame, rules: MasterRules = MasterRules()
) -> DataFrame:
    """Return the unit codes in use that each buyer has not mapped, with affected article counts."""
    with_units = add_units(add_descriptions(articles, rules), rules)
    codes = with_units.select(
        F.explode(F.array_distinct(F.array(*UNIT_COLUMNS))).alias("unit_code")
    )
    code_counts = (
        codes.dropna().groupBy("unit_code").agg(F.count("*").alias("articles"))
    )
    mapped_units = buyer_units.dropna(subset="unit_name")
    return _explode_by_buyer(code_counts, buyer_units).join(
        mapped_units, ["buyer", "unit_code"], "anti"
    )


def _explode_by_buyer(df: DataFrame, buyer_units: DataFrame) -> DataFrame:
    """Replicate each row once per ``buyer`` within its existing partition."""
    buyers = checkpoint(
        number_rows(buyer_units.select("buyer").distinct(), [], ["buyer"], "copy")
    )
    exploded = df.withColumn("copy", F.expr(f"explode(sequence(1L, {buyers.count}))"))
    return attach(exploded, buyers, ["copy"], "inner").drop("copy")
