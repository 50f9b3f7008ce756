"""Publish master versions as catalog deliveries arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from masterloom.config import MasterRules
from masterloom.plans.backfill import Backfill
from masterloom.schemas import HISTORY
from masterloom.sources.tables import Tables
from masterloom.streaming.job import StreamJob
from masterloom.workspace import stage


class MasterVersionsJob(StreamJob):
    """Archives and logs each delivery, and publishes it unless it is withdrawn or outdated.

    A delivery must be registered first and then arrive atomically: move its completed folder into
    the input directory. The delivery registry is reloaded for each batch; the item master and
    crosswalk are read once.
    """

    name = "master_versions"
    schema = HISTORY

    def __init__(self, tables: Tables, root: str, rules: MasterRules = MasterRules()):
        super().__init__(tables.spark, root)
        self.data_dir = tables.folder
        self.backfill = Backfill.of(tables, root, rules, archives=True)

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        if files_per_batch:
            raise ValueError("a limit on files per batch could cut a delivery in two")
        return super().start(input_dir, every)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        deliveries = Tables(self.spark, self.data_dir).deliveries
        # Building a master takes several narrow scans, and a raw micro-batch can't be column-pruned.
        replace(self.backfill, deliveries=deliveries).run(stage(rows).rows)

    def read(self) -> DataFrame:
        return self.backfill.store.read()
