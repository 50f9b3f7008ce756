"""Write job reports under ``<root>/reports``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from masterloom import storage
from masterloom.sinks.folders import (
    new_staging_path,
    commit_staged_folder,
    write_folder,
)


def write_report(report_df: DataFrame, root: str, name: str) -> DataFrame:
    """Write or replace a report and return a DataFrame backed by the written files."""
    spark = report_df.sparkSession
    folder = write_folder(
        spark, report_df.write.format("parquet"), root, f"reports/{name}"
    )
    return spark.read.schema(report_df.schema).parquet(folder)


def write_reports(
    reports_df: DataFrame,
    root: str,
    name: str,
    partition_col: str,
    partition_values: Sequence[str],
) -> DataFrame:
    """Write or replace the report ``<value>/<name>`` for each partition value in one job.

    Rows are partitioned by ``partition_col``; a value with no rows gets an empty report. Returns
    the written reports as one DataFrame, without the partition column.
    """
    spark = reports_df.sparkSession
    staging_path = new_staging_path(root)
    reports_df.write.partitionBy(partition_col).parquet(staging_path)
    empty_df = reports_df.drop(partition_col).limit(0)
    folders = []
    for value in partition_values:
        partition_path = f"{staging_path}/{partition_col}={value}"
        if not storage.exists(spark, partition_path):
            empty_df.write.parquet(partition_path)
        folders.append(
            commit_staged_folder(spark, partition_path, root, f"reports/{value}/{name}")
        )
    return spark.read.schema(empty_df.schema).parquet(*folders) if folders else empty_df
