"""Helpers for processing Arrow batches in Python within an executor's limited memory overhead."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

# Each task holds several off-heap copies of a batch. Spark's default is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused worker memory after each task."""

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_partition, schema)


def set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size used in `session.DEFAULT_SPARK_CONF`, unless already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files as soon as each query ends.

    Existing session settings take precedence. Settings applied here are unset on exit.
    """
    defaults = {BATCH_SETTING: BATCH_BYTES, CLEANUP_SETTING: "true"}
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, rows_at_once: int = 500
) -> Iterator[pa.RecordBatch]:
    """Lazily group rows into record batches of at most ``rows_at_once`` rows."""
    rows = iter(rows)
    while chunk := list(islice(rows, rows_at_once)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def release_memory() -> None:
    """Return unused memory to the OS, so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
