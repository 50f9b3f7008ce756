"""Schemas and reader for the text operators' input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from masterloom import storage
from masterloom.schemas import conform_to_schema

# Columns required by the operators. A table may have additional columns.
SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "string", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# A Parquet file of up to this size is often a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 1024 * 1024


def read(
    spark: SparkSession, data_dir: str, name: str, as_stored: Sequence[str] = ()
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` and conform it to its declared schema.

    Columns in ``as_stored`` keep their stored types. A table stored as one small file is
    repartitioned across the cores, since text processing costs far more than the shuffle.
    """
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    raw_df = spark.read.parquet(path)
    type_overrides = {
        column: dtype for column, dtype in raw_df.dtypes if column in as_stored
    }
    df = conform_to_schema(raw_df, SCHEMAS[name] | type_overrides, path)
    size = storage.size_in_bytes(spark, path) if len(df.inputFiles()) == 1 else 0
    n_partitions = min(size // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size <= ROW_GROUP_BYTES
        else df
    )
