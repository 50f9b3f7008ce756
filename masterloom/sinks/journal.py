"""An append-only table with atomic, sequentially numbered appends."""

import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from masterloom import storage
from masterloom.schemas import Schema, to_ddl, create_empty_df
from masterloom.sinks.folders import new_staging_path
from masterloom.workspace import checkpoint

APPEND_ID_COLUMN = "append"


class Journal:
    """An append-only table at ``<root>/<name>``, partitioned by ``append`` number."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: Schema):
        self.spark = spark
        self.root = root
        self.folder = f"{root}/{name}"
        self.schema = schema

    def appends(self) -> list[str]:
        """List the partition folders of the committed appends."""
        return storage.find(self.spark, self.folder, f"{APPEND_ID_COLUMN}=*")

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later appends are not visible in it."""
        read_schema = {**self.schema, APPEND_ID_COLUMN: "int"}
        if not self.appends():
            return create_empty_df(self.spark, read_schema)
        return self.spark.read.schema(to_ddl(read_schema)).parquet(self.folder)

    def extend(self, build_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Append the rows, if any, that ``build_rows`` computes from the current snapshot.

        On a conflict with a concurrent append, recompute them from a fresh snapshot and retry.
        """
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.schema.items()
        ]
        while True:
            target_path = f"{self.folder}/{APPEND_ID_COLUMN}={len(self.appends()) + 1}"
            batch = checkpoint(build_rows(self.read()).selectExpr(*cast_exprs))
            if not batch.count:
                return
            # Readers skip this name if it briefly lands inside a concurrent writer's append.
            staging_path = f"{new_staging_path(self.root)}/_{uuid.uuid4().hex}"
            batch.rows.write.parquet(staging_path)
            with suppress(FileExistsError):
                storage.move(self.spark, staging_path, target_path)
                return
