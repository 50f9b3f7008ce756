"""The append-only audit log of version changes, stored under ``<root>/ledger``.

``entry_no`` numbers each version's entries from 1. An entry's ``action`` applies to one run: a
delivery, or a monthly run if ``delivery_id`` is null. The ``published_*`` columns identify the run
that was published when the entry was written, and are null if there was none. A version's latest
entry therefore gives its published state, even if that entry logs a late-arriving older delivery.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masterloom.functions.versions import build_version_labels
from masterloom.operators.dedupe import keep_first
from masterloom.operators.joins import join_null_safe
from masterloom.schemas import Schema
from masterloom.sinks.journal import Journal
from masterloom.sinks.versions import (
    RUN_SCHEMA,
    VERSION_KEYS,
    Version,
    VersionStore,
    recency,
    version_location,
)

CREATED = "CREATED"
RESTORED = "RESTORED"
REMOVED = "REMOVED"
REINSTATED = "REINSTATED"

LEDGER_SCHEMA: Schema = {
    "period": "string",
    "currency": "string",
    "entry_no": "bigint",
    "action": "string",
    "delivery_id": "bigint",
    "run_at": "timestamp_ntz",
    "run_date": "date",
    "artifact": "string",
    "location": "string",
    "published_run_at": "timestamp_ntz",
    "published_delivery_id": "bigint",
}


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Read all ledger entries. The result is empty before the first run."""
    return _open_journal(spark, root).read().select(*LEDGER_SCHEMA)


def get_latest_entries(ledger_df: DataFrame) -> DataFrame:
    """Return the latest entry for each version, which records its published state."""
    return keep_first(ledger_df, VERSION_KEYS, [F.desc("entry_no")])


def append_run_ledger(runs_df: DataFrame, root: str) -> None:
    """Append ``CREATED`` entries in run order, leaving existing entries unchanged.

    ``runs_df`` has one row per ``period``, ``currency``, ``run_at`` and ``delivery_id``. A delivery
    is logged only once. A monthly run is logged again if its version has a newer entry.
    """
    store = VersionStore(runs_df.sparkSession, root)

    def build_new_entries(ledger_df: DataFrame) -> DataFrame:
        deliveries_df = ledger_df.filter("delivery_id IS NOT NULL")
        logged_df = deliveries_df.union(get_latest_entries(ledger_df)).filter(
            F.col("action") == CREATED
        )
        new_df = join_null_safe(
            runs_df.select(*RUN_SCHEMA), logged_df, list(RUN_SCHEMA), "anti"
        )
        return _build_entries(
            new_df.withColumn("action", F.lit(CREATED)), ledger_df, store
        )

    _open_journal(store.spark, root).extend(build_new_entries)


def find_unlogged_changes(
    store: VersionStore, locations: Collection[str]
) -> dict[Version, str]:
    """Return the run and action to log for each location that differs from its latest entry."""
    latest_df = get_latest_entries(read_ledger(store.spark, store.root)).dropna(
        subset="published_run_at"
    )
    rows = latest_df.select(
        *VERSION_KEYS, "published_run_at", "published_delivery_id"
    ).collect()
    logged = {version.location: version for version in (Version(*row) for row in rows)}
    published = store.standing()

    changes = {}
    for location in locations:
        previous = logged.get(location)
        current = published.get(location)
        if previous and not current:
            changes[previous] = REMOVED
        elif previous != current:
            changes[current] = (
                RESTORED
                if previous and current.recency < previous.recency
                else REINSTATED
            )
    return changes


def log_changes(store: VersionStore, changes: Mapping[Version, str]) -> None:
    """Log the result of `find_unlogged_changes` in a single append."""
    if not changes:
        return
    actions = [
        F.lit(item)
        for run, action in changes.items()
        for item in (run.location, action)
    ]
    events_df = store.runs(changes).withColumn(
        "action", F.create_map(actions)[version_location()]
    )
    _open_journal(store.spark, store.root).extend(
        lambda ledger_df: _build_entries(events_df, ledger_df, store)
    )


def _open_journal(spark: SparkSession, root: str) -> Journal:
    return Journal(spark, root, "ledger", LEDGER_SCHEMA)


def _build_entries(
    events_df: DataFrame, ledger_df: DataFrame, store: VersionStore
) -> DataFrame:
    """Convert run events to entries with each version's next entry numbers and published run."""
    keys = list(VERSION_KEYS)
    run = F.struct("run_at", "delivery_id")
    offsets_df = ledger_df.groupBy(*keys).agg(F.max("entry_no").alias("so_far"))
    published_df = store.runs(store.published()).select(*keys, run.alias("standing"))
    # If the ledger is stored separately from the versions, treat a created run as published.
    published_run = F.coalesce("standing", F.when(F.col("action") != REMOVED, run))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(recency()))
    return (
        events_df.join(offsets_df, keys, "left")
        .join(published_df, keys, "left")
        .withColumns(
            {
                "entry_no": F.zeroifnull("so_far") + row_number,
                "run_date": F.col("run_at").cast("date"),
                "artifact": build_version_labels(F.col("run_at"), F.col("currency"))[
                    "artifact"
                ],
                "location": version_location(),
                "published_run_at": published_run["run_at"],
                "published_delivery_id": published_run["delivery_id"],
            }
        )
    )
