"""Base class for streaming jobs: file source, checkpointing and micro-batch IDs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from masterloom.schemas import Schema, conform_to_schema, to_ddl
from masterloom.sinks.state import reset_state_if_inputs_changed

# By default, Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Streams Parquet files from an input directory and maintains tables under ``root``.

    The checkpoint is stored next to the tables. After a failure, Spark retries the incomplete batch
    with the same rows and ID, giving exactly-once semantics if :meth:`process` is idempotent.
    """

    name: ClassVar[str]
    schema: ClassVar[Schema]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/{self.name}"
        self.inputs: dict[str, str] = {}

    def depend_on(self, input_name: str, content_id: str) -> None:
        """Register an input that the job's state depends on, identified by its content ID.

        State built from different content is moved aside, including the checkpoint, so all input
        files are reprocessed.
        """
        self.inputs[input_name] = content_id
        reset_state_if_inputs_changed(self.spark, self.folder, self.inputs)
        self.seed()

    def seed(self) -> None:
        """Write the job's initial state if it does not exist yet. No-op by default."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations before :meth:`process`. No-op by default."""
        return stream

    @abstractmethod
    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Batch IDs start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or ``availableNow`` if unset."""
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        reader = reader.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = self.prepare(
            conform_to_schema(reader.parquet(input_dir), self.schema, input_dir)
        )
        return (
            stream.writeStream.foreachBatch(
                lambda batch_df, epoch_id: self.process(batch_df, epoch_id + 1)
            )
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, input_dir: str) -> None:
        """Resume from the checkpoint, process all available files and stop."""
        self.start(input_dir).awaitTermination()
