"""Published masters, partitioned by period and currency under ``<root>/master``.

Each partition stores the 62 export columns as Parquet and can be read independently. A marker file
identifies the delivery it was built from. Partitions are committed only when complete, so a failed
job leaves no partial version, and a restarted job uses the markers to find the remaining work.

``<root>/withdrawals`` logs every decision to withdraw or reinstate a run. If a run's latest
decision is a withdrawal, it acts as a tombstone and the store refuses to publish the delivery. A
run also cannot replace a newer one unless that one is withdrawn, so a slow job does not overwrite
what a faster concurrent job has published.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from masterloom import storage
from masterloom.layout import EXPORT, MASTER
from masterloom.operators.attributes import export_layout
from masterloom.operators.dedupe import keep_first
from masterloom.operators.joins import join_null_safe
from masterloom.schemas import InputError, Schema, to_ddl, create_empty_df
from masterloom.sinks.encoding import BULK_WRITE_OPTIONS, column_statistics_options
from masterloom.sinks.folders import (
    OUTGOING,
    new_staging_path,
    commit_staged_folder,
    list_backups,
    retire_folder,
)
from masterloom.sinks.journal import APPEND_ID_COLUMN, Journal

VERSION_KEYS = ("period", "currency")
MASTER_DIR = "master"
LOCATION_TEMPLATE = f"{MASTER_DIR}/period=%s/currency=%s"
PUBLISH_MARKER_PREFIX = "_published_"
PUBLISH_MARKER_PATTERN = re.compile(
    rf"period=([^/]+)/currency=([^/]+)/{PUBLISH_MARKER_PREFIX}([^_]+)(?:_(-?\d+))?$"
)

# Columns that identify a run (a delivery or a monthly run). They match the fields of `Version`.
RUN_SCHEMA: Schema = {
    "period": "string",
    "currency": "string",
    "run_at": "timestamp_ntz",
    "delivery_id": "bigint",
}
DECISIONS_SCHEMA: Schema = {**RUN_SCHEMA, "withdrawn": "boolean", "request": "string"}

# Master files are sorted by article, so only filters on the article number can skip pages.
WRITE_OPTIONS = BULK_WRITE_OPTIONS | column_statistics_options(["SUPPLIER_AID"])

_RUN_ARROW_SCHEMA = pa.schema(
    zip(RUN_SCHEMA, (pa.string(), pa.string(), pa.timestamp("us"), pa.int64()))
)


@dataclass(frozen=True)
class Version:
    """The master for one month and currency. The current export has no ``delivery_id``."""

    period: str
    currency: str
    run_at: datetime
    delivery_id: int | None = None

    @property
    def location(self) -> str:
        """The version's partition path, relative to the output root."""
        return LOCATION_TEMPLATE % (self.period, self.currency)

    @property
    def recency(self) -> tuple[datetime, bool, int]:
        """The sort key for runs of the same version; the highest takes precedence."""
        return self.run_at, self.delivery_id is None, self.delivery_id or 0

    @property
    def marker(self) -> str:
        """The marker file path, relative to the output root."""
        timestamp = self.run_at.isoformat().replace("-", "").replace(":", "")
        delivery_suffix = "" if self.delivery_id is None else f"_{self.delivery_id}"
        return f"{self.location}/{PUBLISH_MARKER_PREFIX}{timestamp}{delivery_suffix}"

    @classmethod
    def from_marker(cls, path: str) -> "Version":
        period, currency, timestamp, delivery_id = PUBLISH_MARKER_PATTERN.search(
            path
        ).groups()
        return cls(
            period,
            currency,
            datetime.fromisoformat(timestamp),
            delivery_id and int(delivery_id),
        )


def version_location() -> Column:
    """Return :attr:`Version.location` as an expression over ``period`` and ``currency``."""
    return F.format_string(LOCATION_TEMPLATE, *VERSION_KEYS)


def recency() -> Column:
    """Return :attr:`Version.recency` as an expression over ``run_at`` and ``delivery_id``."""
    return F.struct(
        "run_at", F.col("delivery_id").isNull().alias("is_monthly"), "delivery_id"
    )


class VersionStore:
    """Manages the versions under one output root. There are at most four per month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.decisions = Journal(spark, root, "withdrawals", DECISIONS_SCHEMA)

    def published(self) -> list[Version]:
        """List the published versions, based on their marker files."""
        return list(self._roots())

    def standing(self) -> dict[str, Version]:
        """Return the published versions keyed by location."""
        return {version.location: version for version in self.published()}

    def pending(self, candidates: Sequence[Version]) -> list[Version]:
        """Return non-withdrawn candidates newer than any run published at their location."""
        published = self.standing()
        withdrawn_runs = self._barred(candidates)
        return [
            run
            for run in candidates
            if run not in withdrawn_runs
            and (
                run.location not in published
                or run.recency > published[run.location].recency
            )
        ]

    def publish(self, master_df: DataFrame, version: Version) -> None:
        """Overwrite one version with ``master_df``, leaving all others unchanged.

        Monthly runs are always started deliberately, so republishing one clears its withdrawal. If
        a newer run is already published for the version, it is kept and `InputError` is raised.
        """
        staging_path = new_staging_path(self.root)
        # A partitioned write would copy each wide row again just to drop the partition columns.
        export_layout(master_df).write.options(**WRITE_OPTIONS).parquet(
            f"{staging_path}/{version.location}"
        )
        if not self._place(staging_path, [version]):
            raise InputError(
                f"a more recent run holds {version.location}; withdraw that first"
            )
        if self.decisions.appends():
            self.decide(self.runs([version]), withdrawn=False)

    def publish_all(
        self, masters_df: DataFrame, versions: Sequence[Version]
    ) -> list[Version]:
        """Like `replace`, but assign rows to versions by joining on ``delivery_id``."""
        versioned_df = masters_df.join(
            F.broadcast(self.register(versions)), "delivery_id"
        )
        return self.replace(versioned_df, versions)

    def replace(
        self, versioned_df: DataFrame, versions: Sequence[Version]
    ) -> list[Version]:
        """Overwrite several versions in one job, partitioning the rows by `VERSION_KEYS`.

        Return the committed versions, which exclude any superseded by a newer run.
        """
        staging_path = new_staging_path(self.root)
        export_df = export_layout(versioned_df, keep=VERSION_KEYS)
        export_df.write.options(**WRITE_OPTIONS).partitionBy(*VERSION_KEYS).parquet(
            f"{staging_path}/{MASTER_DIR}"
        )
        return self._place(staging_path, versions)

    def withdraw(self, location: str) -> None:
        """Unpublish the version at ``location``, if there is one."""
        retire_folder(self.spark, self.root, location)

    def kept_copy(self, version: Version) -> str | None:
        """Return the path of this run's most recent backup, or None if there is none."""
        marker = version.marker.rpartition("/")[2]
        backups = list_backups(self.spark, self.root, version.location)
        newest_first = (backups[number] for number in sorted(backups, reverse=True))
        return next(
            (p for p in newest_first if storage.exists(self.spark, f"{p}/{marker}")),
            None,
        )

    def restore(self, version: Version) -> None:
        """Restore a run from its backup (see `kept_copy`) without reading or writing any rows."""
        commit_staged_folder(
            self.spark, self.kept_copy(version), self.root, version.location
        )

    def withdrawn(self) -> DataFrame:
        """Return the currently withdrawn runs, with the columns of `RUN_SCHEMA`."""
        return _get_tombstones(self.decisions.read())

    def decide(
        self, runs_df: DataFrame, withdrawn: bool, request_id: str | None = None
    ) -> None:
        """Record runs as withdrawn or reinstated, without changing any published version."""

        def build_status_changes(decisions_df: DataFrame) -> DataFrame:
            how = "anti" if withdrawn else "semi"
            changed_df = join_null_safe(
                runs_df.select(*RUN_SCHEMA),
                _get_tombstones(decisions_df),
                list(RUN_SCHEMA),
                how,
            )
            return changed_df.withColumns(
                {"withdrawn": F.lit(withdrawn), "request": F.lit(request_id)}
            )

        self.decisions.extend(build_status_changes)

    def has_decided(self, request_id: str | None) -> bool:
        """Return whether a decision has been recorded for ``request_id``."""
        return (
            not self.decisions.read()
            .filter(F.col("request") == F.lit(request_id))
            .isEmpty()
        )

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read all or selected published versions: their keys, ``delivery_id`` and 62 columns."""
        roots = {
            v: root
            for v, root in self._roots().items()
            if versions is None or v in versions
        }
        schema = {**EXPORT, **dict.fromkeys(VERSION_KEYS, "string")}
        export_df = create_empty_df(self.spark, schema)
        for root in set(roots.values()):
            folders = [f"{root}/{v.location}" for v in roots if roots[v] == root]
            reader = self.spark.read.schema(to_ddl(schema)).option(
                "basePath", f"{root}/{MASTER_DIR}"
            )
            export_df = export_df.union(reader.parquet(*folders))
        master_df = export_df.toDF(*MASTER, *VERSION_KEYS)
        return F.broadcast(self.register(roots)).join(master_df, list(VERSION_KEYS))

    def runs(self, versions: Iterable[Version]) -> DataFrame:
        """Convert versions to a DataFrame with the columns of `RUN_SCHEMA`."""
        table = pa.Table.from_pylist(
            [asdict(version) for version in versions], _RUN_ARROW_SCHEMA
        )
        return self.spark.createDataFrame(table, to_ddl(RUN_SCHEMA))

    def register(self, versions: Iterable[Version]) -> DataFrame:
        """Convert versions to a lookup table of ``period``, ``currency`` and ``delivery_id``."""
        return self.runs(versions).drop("run_at")

    def _place(self, staging_path: str, versions: Sequence[Version]) -> list[Version]:
        """Commit and return the staged versions that have not been superseded."""
        # Check after the build, since concurrent jobs may have withdrawn or published runs.
        if withdrawn_runs := self._barred(versions):
            raise InputError(
                f"delivery {withdrawn_runs[0].delivery_id} is withdrawn; reinstate it first"
            )
        superseded = self._overtaken(versions)
        to_commit = [version for version in versions if version not in superseded]
        for version in to_commit:
            folder = f"{staging_path}/{version.location}"
            # A version without articles still replaces its predecessor.
            if not storage.exists(self.spark, folder):
                create_empty_df(self.spark, EXPORT).write.parquet(folder)
            storage.make_marker(self.spark, f"{staging_path}/{version.marker}")
            commit_staged_folder(self.spark, folder, self.root, version.location)
        return to_commit

    def _roots(self) -> dict[Version, str]:
        """Map each version to its root, using ``_outgoing`` until its replacement is committed."""
        pattern = f"{LOCATION_TEMPLATE % ('*', '*')}/{PUBLISH_MARKER_PREFIX}*"
        by_location = {}
        for root in (f"{self.root}/{OUTGOING}", self.root):
            for version in map(
                Version.from_marker, storage.find(self.spark, root, pattern)
            ):
                by_location[version.location] = version, root
        return dict(by_location.values())

    def _barred(self, versions: Sequence[Version]) -> list[Version]:
        """Return the versions that come from a withdrawn delivery."""
        if not self.decisions.appends():
            return []
        withdrawn_df = self.runs(versions).join(self.withdrawn(), "delivery_id", "semi")
        return [Version(*row) for row in withdrawn_df.select(*RUN_SCHEMA).collect()]

    def _overtaken(self, versions: Sequence[Version]) -> list[Version]:
        """Those of the versions in whose place a more recent run stands that isn't withdrawn."""
        published = self.standing()
        older_runs = [
            run
            for run in versions
            if published.get(run.location, run).recency > run.recency
        ]
        if not older_runs:
            return []
        active_df = join_null_safe(
            self.runs(published.values()), self.withdrawn(), list(RUN_SCHEMA), "anti"
        )
        active_locations = {Version(*row).location for row in active_df.collect()}
        return [run for run in older_runs if run.location in active_locations]


def _get_tombstones(decisions_df: DataFrame) -> DataFrame:
    return (
        keep_first(decisions_df, list(RUN_SCHEMA), [F.desc(APPEND_ID_COLUMN)])
        .filter("withdrawn")
        .select(*RUN_SCHEMA)
    )
