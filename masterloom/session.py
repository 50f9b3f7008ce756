"""SparkSession builders with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid a sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Micro-batches and graph iterations repeat their stages, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A Python task holds several off-heap copies of each Arrow batch. Spark's default is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Capturing a call site per column triples the time it takes to define a wide DataFrame.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the cluster configured through ``spark-submit``."""
    builder = SparkSession.builder.appName("masterloom")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with file splits and shuffle partitions sized for small inputs."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    return build_session({**local_conf, **(settings or {})})
