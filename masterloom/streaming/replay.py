"""Replay a stored table through a streaming job to seed its tables or test it before deployment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masterloom import storage
from masterloom.sinks.folders import write_folder
from masterloom.sinks.state import compute_content_id
from masterloom.streaming.job import StreamJob


def replay_in_batches(
    job: StreamJob, df: DataFrame, num_batches: int = 3, whole: str | None = None
) -> DataFrame:
    """Replay all rows in randomly assigned batches and return the job's result.

    Rows with the same value in the column named by ``whole`` share a batch. The stream stops after
    each batch and restarts from its checkpoint for the next. Batches are written once and stored
    with the job's state, so replaying the same table processes only pending batches. Replaying a
    different table resets the job.
    """
    spark = df.sparkSession
    job.depend_on("replayed", compute_content_id(df))
    pending_dir = f"{job.folder}/waves"
    input_dir = f"{job.folder}/inbox"
    if not storage.exists(spark, pending_dir):
        batch_index = (
            F.pmod(F.xxhash64(whole), F.lit(num_batches))
            if whole
            else F.floor(F.rand(0) * num_batches)
        )
        writer = (
            df.withColumn("wave", batch_index)
            .write.format("parquet")
            .partitionBy("wave")
        )
        write_folder(spark, writer, job.folder, "waves")
    if storage.exists(spark, input_dir):
        job.catch_up(input_dir)
    for batch_dir in storage.find(spark, pending_dir, "wave=*"):
        storage.move(spark, batch_dir, f"{input_dir}/{batch_dir.rpartition('=')[2]}")
        job.catch_up(input_dir)
    return job.read()
