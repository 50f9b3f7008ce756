"""Raw snapshots of delivered catalogs, stored under ``<root>/archive``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from masterloom import storage
from masterloom.schemas import CATALOG, Schema, to_ddl, create_empty_df
from masterloom.sinks.encoding import BULK_WRITE_OPTIONS
from masterloom.sinks.folders import new_staging_path, commit_staged_folder
from masterloom.sinks.versions import Version

# A monthly run has no ``delivery_id``; ``run_date`` distinguishes runs within the same month.
PARTITION_SCHEMA: Schema = {
    "period": "string",
    "currency": "string",
    "run_date": "date",
    "delivery_id": "bigint",
}
ARCHIVE_SCHEMA: Schema = {**PARTITION_SCHEMA, **CATALOG}

# Spark's placeholder for null in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ALL_PARTITIONS_GLOB = "/".join(f"{key}=*" for key in PARTITION_SCHEMA)


def write_raw_snapshot(df: DataFrame, root: str, run: Version | None = None) -> None:
    """Archive rows in the partition for ``run``, or else by their `PARTITION_SCHEMA` columns.

    Does not shuffle or move the source. Re-archiving a run overwrites only its own partition.
    """
    spark = df.sparkSession
    staging_path = new_staging_path(root)
    if run:
        df.selectExpr(*CATALOG).write.options(**BULK_WRITE_OPTIONS).parquet(
            _partition_path(staging_path, run)
        )
    else:
        writer = df.selectExpr(*ARCHIVE_SCHEMA).write.options(**BULK_WRITE_OPTIONS)
        writer.partitionBy(*PARTITION_SCHEMA).parquet(f"{staging_path}/archive")
    for staged_partition in storage.find(
        spark, f"{staging_path}/archive", _ALL_PARTITIONS_GLOB
    ):
        partition_segments = staged_partition.split("/")[-len(PARTITION_SCHEMA) :]
        commit_staged_folder(
            spark, staged_partition, root, "/".join(["archive", *partition_segments])
        )


def read_archive(
    spark: SparkSession, root: str, runs: Sequence[Version] = ()
) -> DataFrame:
    """Read archived ``runs`` (default: all). Filters on `PARTITION_SCHEMA` prune partitions."""
    if not storage.exists(spark, f"{root}/archive"):
        return create_empty_df(spark, ARCHIVE_SCHEMA)
    paths = [_partition_path(root, run) for run in runs] or [f"{root}/archive"]
    reader = spark.read.schema(to_ddl(ARCHIVE_SCHEMA)).option(
        "basePath", f"{root}/archive"
    )
    return reader.parquet(*paths).selectExpr(*ARCHIVE_SCHEMA)


def is_archived(spark: SparkSession, root: str, run: Version) -> bool:
    """Return whether the raw catalog for ``run`` exists in the archive."""
    return storage.exists(spark, _partition_path(root, run))


def list_archived_deliveries(spark: SparkSession, root: str) -> list[int]:
    """Return the archived delivery IDs, parsed from the partition paths."""
    paths = storage.find(spark, f"{root}/archive", _ALL_PARTITIONS_GLOB)
    return [
        int(value)
        for path in paths
        if (value := path.rpartition("=")[2]) != HIVE_DEFAULT_PARTITION
    ]


def _partition_path(root: str, run: Version) -> str:
    delivery_id = HIVE_DEFAULT_PARTITION if run.delivery_id is None else run.delivery_id
    values = run.period, run.currency, run.run_at.date(), delivery_id
    return "/".join(
        [
            root,
            "archive",
            *(f"{key}={value}" for key, value in zip(PARTITION_SCHEMA, values)),
        ]
    )
