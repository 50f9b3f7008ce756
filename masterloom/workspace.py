"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Per-row and per-field overhead in a join's hash table, excluding variable-length data.
ROW_BYTES = 48
FIELD_BYTES = 8


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    def renamed(self, column_mapping: dict[str, str]) -> "Measured":
        """Return a copy with renamed columns and the same statistics."""
        return replace(self, rows=self.rows.withColumnsRenamed(column_mapping))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session on one machine gets a temporary folder that lasts as long as
    the process. A cluster has no such fallback, since its machines would not share it.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="masterloom-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> Measured:
    """Materialize ``df`` as a reliable checkpoint. Best for aggregates that are read in full."""
    get_shared_folder(df.sparkSession)
    observed_df, observation = _observe_size(df)
    return Measured(observed_df.checkpoint(), **observation.get)


def ensure_measured(table: DataFrame | Measured) -> Measured:
    """Checkpoint a table unless its size is already known."""
    return table if isinstance(table, Measured) else checkpoint(table)


def stage(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    folder: str | None = None,
    options: Mapping[str, str] | None = None,
) -> Measured:
    """Materialize ``df`` as an optionally partitioned Parquet table.

    Best for row-level data and loops: readers can prune columns, and the optimizer sees the actual
    size instead of an estimate that compounds across iterations. If given, ``folder`` must not
    exist yet. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "stage")
    observed_df, observation = _observe_size(df)
    observed_df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
        folder
    )
    return Measured(spark.read.schema(df.schema).parquet(folder), **observation.get)


def stage_for_reuse(df: DataFrame) -> DataFrame:
    """Stage ``df`` to avoid recomputation, unless it only projects and filters a scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return df if plan.children().isEmpty() else stage(df).rows


def total_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    field_sizes_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return F.expr(f"coalesce(sum({ROW_BYTES}L + {field_sizes_sql}), 0)")


def _observe_size(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Collect row count and size metrics during the write to avoid a second pass."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count(*) AS count"),
        total_size_bytes(df).alias("size_in_bytes"),
    )
    return observed_df, observation


def _size_sql(column_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{column_sql}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return f"{FIELD_BYTES} + coalesce(octet_length(string({column_sql})), 0)"
    return str(FIELD_BYTES)
