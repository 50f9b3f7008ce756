"""Upserts into plain Parquet, with a cost that scales with batch size rather than table size."""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from masterloom import storage
from masterloom.operators.joins import join_null_safe, filter_by_keys
from masterloom.schemas import Schema, to_ddl, create_empty_df
from masterloom.sinks.folders import retire_folder
from masterloom.sinks.state import compute_content_id, reset_state_if_inputs_changed
from masterloom.workspace import Measured, ensure_measured, stage_for_reuse

COMMIT_MARKER_PREFIX = "_committed_"
COMMIT_MARKER_PATTERN = re.compile(
    rf"(.*/(\d+)-(\d+)-\w+)/{COMMIT_MARKER_PREFIX}(\d+)$"
)


class Part(NamedTuple):
    """A committed folder containing batches ``first`` through ``last``, with one row per key."""

    folder: str
    first: int
    last: int
    size_in_bytes: int


@dataclass(frozen=True)
class MergeTable:
    """A single-writer, merge-on-read table with one row per key.

    ``resolve`` reduces rows of ``schema`` to one per key, and must give the same result however
    they are batched. A merge writes only its batch to a new folder and commits it with a marker
    file; reads resolve duplicate keys across folders. Folders are never modified or deleted, so a
    failed merge leaves the table unchanged and concurrent readers are unaffected. Files are sorted
    by key, so selective lookups skip most Parquet pages.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    max_parts: int = 16

    def load(self, rows: DataFrame, content: str | None = None) -> None:
        """Write the initial rows, one per key, as batch 0.

        A table initialized with the same rows is reused, including all later merges. One
        initialized with different rows is moved to a backup. If the rows' content ID is known,
        pass it as ``content`` to avoid a scan.
        """
        if content is None:
            rows = stage_for_reuse(rows.selectExpr(*self.schema))
            content = compute_content_id(rows)
        reset_state_if_inputs_changed(
            self.spark, self.folder, {"base": content}, adopt=False
        )
        if not self._parts():
            self._write(rows, 0, 0)

    def replace(self, rows: DataFrame) -> None:
        """Back up any existing data and reinitialize the table from ``rows``."""
        retire_folder(self.spark, *self.folder.rsplit("/", 1))
        self.load(rows, content=uuid.uuid4().hex)

    def merge(
        self, rows: DataFrame, batch_id: int | None = None, unique: bool = False
    ) -> None:
        """Upsert rows as the next batch. A ``batch_id`` that was already merged is skipped.

        Set ``unique`` if the rows are already deduplicated by key, to avoid a shuffle.
        """
        next_batch_id = self.next_batch()
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id >= next_batch_id:
            rows = rows.selectExpr(*self.schema)
            self._write(rows if unique else self.resolve(rows), batch_id, batch_id)
            self._compact()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        return self._combine(self._parts(before))

    def look_up(
        self, lookup: DataFrame | Measured, before: int | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match one of the distinct rows of ``lookup``.

        Stored rows are filtered before they are resolved, so only matches are shuffled. A lookup
        on non-key columns requires an extra scan of those columns and the key.
        """
        lookup = ensure_measured(lookup)
        stored_df = self._scan(self._parts(before))
        columns = lookup.rows.columns
        if set(columns) <= set(self.keys):
            return self.resolve(filter_by_keys(stored_df, lookup, columns)).selectExpr(
                *self.schema
            )
        # A key may match on an outdated value, so filter again after resolving.
        candidate_keys_df = (
            filter_by_keys(stored_df, lookup, columns).select(*self.keys).distinct()
        )
        return filter_by_keys(self.look_up(candidate_keys_df, before), lookup, columns)

    def next_batch(self) -> int:
        """Return the default batch ID for the next merge."""
        return max((part.last for part in self._parts()), default=0) + 1

    def _combine(self, parts: Sequence[Part]) -> DataFrame:
        if len(parts) < 2:
            return self._scan(parts)
        if not _is_base_much_larger_than_deltas(parts):
            return self.resolve(self._scan(parts)).selectExpr(*self.schema)
        # With a large base part, resolve only the keys that appear in the deltas.
        base_df = self._scan(parts[:1])
        deltas_df = self._scan(parts[1:])
        delta_keys_df = deltas_df.select(*self.keys)
        affected_df = join_null_safe(
            base_df, delta_keys_df, self.keys, "semi"
        ).unionByName(deltas_df)
        return join_null_safe(base_df, delta_keys_df, self.keys, "anti").unionByName(
            self.resolve(affected_df)
        )

    def _compact(self) -> None:
        """Compact the newest parts once ``max_parts`` is exceeded; skip much larger older ones."""
        parts = self._parts()
        if len(parts) > self.max_parts:
            while len(parts) > 2 and _is_base_much_larger_than_deltas(parts):
                parts = parts[1:]
            self._write(self._combine(parts), parts[0].first, parts[-1].last)

    def _parts(self, before: int | None = None) -> list[Part]:
        """List the committed parts not superseded by compaction, oldest first."""
        markers = storage.find(self.spark, self.folder, f"*/{COMMIT_MARKER_PREFIX}*")
        fields = (COMMIT_MARKER_PATTERN.match(marker).groups() for marker in markers)
        committed_parts = [
            Part(folder, *map(int, numbers)) for folder, *numbers in fields
        ]
        active_parts: list[Part] = []
        for part in sorted(committed_parts, key=lambda part: (part.first, -part.last)):
            is_superseded = active_parts and part.first <= active_parts[-1].last
            if not is_superseded and (before is None or part.last < before):
                active_parts.append(part)
        return active_parts

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(part.folder for part in parts)
        )

    def _write(self, rows: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        folder = (
            f"{self.folder}/{first_batch_id:08d}-{last_batch_id:08d}-{uuid.uuid4().hex}"
        )
        rows.selectExpr(*self.schema).sortWithinPartitions(*self.keys).write.parquet(
            folder
        )
        size = storage.size_in_bytes(self.spark, folder)
        storage.make_marker(self.spark, f"{folder}/{COMMIT_MARKER_PREFIX}{size}")


def _is_base_much_larger_than_deltas(parts: Sequence[Part]) -> bool:
    return parts[0].size_in_bytes > 2 * sum(part.size_in_bytes for part in parts[1:])
