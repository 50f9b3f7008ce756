"""Durably withdraw runs from publication, and reinstate selected ones.

A run is a delivery or a monthly run. Every job maintains one invariant: a version is the master of
its latest logged run that is not withdrawn, and is unpublished if there is no such run.

The decision is persisted first, then the versions are updated, and the ledger is written last. Each
step reads its pending work from the store, so jobs are idempotent: a rerun completes an interrupted
job and is otherwise a no-op. The archive and versions without a selected run are never modified.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterloom.operators.joins import join_null_safe
from masterloom.plans.backfill import Backfill
from masterloom.schemas import InputError
from masterloom.sinks import ledger
from masterloom.sinks.archive import is_archived
from masterloom.sinks.folders import output_exists, retire_folder
from masterloom.sinks.sheet import export_sheet
from masterloom.sinks.versions import (
    RUN_SCHEMA,
    VERSION_KEYS,
    Version,
    VersionStore,
    recency,
)

KEPT = "kept"
RESTORED = "restored"
REMOVED = "removed"


def withdraw(
    store: VersionStore,
    condition: Column,
    builder: Backfill | None = None,
    request: str | None = None,
) -> DataFrame:
    """Withdraw logged runs matching ``condition``; return their versions' latest ledger entries.

    The condition may use ``period``, ``currency``, ``run_at`` and ``delivery_id``. Backfills and
    streams never republish a withdrawn delivery. Deliveries that arrive later are unaffected.

    A delivery that becomes the active run is rebuilt from the archive by ``builder``. A monthly
    run, or any run if there is no builder, is restored from its originally published files if they
    are still retained. If neither is possible, no decision is recorded and `InputError` is raised.

    Pass ``request`` as an idempotency key if a scheduler may retry the call much later: a recorded
    request is completed, but not applied to runs that have arrived or been reinstated since.
    """
    return _set_withdrawal_status(store, condition, True, builder, request)


def reinstate(
    store: VersionStore,
    condition: Column,
    builder: Backfill | None = None,
    request: str | None = None,
) -> DataFrame:
    """Reverse `withdraw`. A reinstated run is published unless a more recent one is active."""
    return _set_withdrawal_status(store, condition, False, builder, request)


def undo_run(
    store: VersionStore,
    run_date: date,
    currency: str | None = None,
    builder: Backfill | None = None,
) -> DataFrame:
    """Withdraw one monthly run. ``currency`` is required only if that date has several runs."""
    condition = is_monthly_run(run_date)
    if currency:
        condition &= F.col("currency") == currency
    _log_interrupted_runs(store)
    run_count = list_logged_runs(store).filter(condition).count()
    if run_count != 1:
        hint = "name the currency" if run_count else "there is nothing to undo"
        raise InputError(f"{run_count} monthly runs of {run_date} are logged; {hint}")
    return withdraw(store, condition, builder)


def roll_back(
    job: Backfill, restore_point: datetime, request: str | None = None
) -> DataFrame:
    """Withdraw all runs after ``restore_point`` and return one row per logged version.

    ``old_delivery_id`` is the version's latest delivery, withdrawn or not, and ``delivery_id`` is
    the one now active. ``action`` is ``kept``, ``restored`` or ``removed``.
    """
    store, keys = job.store, list(VERSION_KEYS)
    withdraw(
        store, F.col("run_at") > timestamp_ntz_literal(restore_point), job, request
    )

    latest_runs = (
        list_logged_runs(store).groupBy(*keys).agg(F.max(recency()).alias("old"))
    )
    active_runs = store.runs(store.published()).select(*keys, recency().alias("new"))
    action = (
        F.when(F.col("new").isNull(), REMOVED)
        .when(F.col("new") == F.col("old"), KEPT)
        .otherwise(RESTORED)
    )
    outcomes = latest_runs.join(active_runs, keys, "left").select(
        *keys,
        F.col("old.delivery_id").alias("old_delivery_id"),
        "new.delivery_id",
        action.alias("action"),
    )
    return with_stored_sizes(outcomes, store)


def list_logged_runs(store: VersionStore) -> DataFrame:
    """Return every logged run with its ``artifact``, ``location`` and ``withdrawn`` flag."""
    logged = ledger.read_ledger(store.spark, store.root).select(
        *RUN_SCHEMA, "artifact", "location"
    )
    tombstones = store.withdrawn().withColumn("withdrawn", F.lit(True))
    return join_null_safe(logged.distinct(), tombstones, list(RUN_SCHEMA)).fillna(
        {"withdrawn": False}
    )


def get_run_state(store: VersionStore, run_date: date) -> DataFrame:
    """Return the last action and counts of a monthly run's version, whichever run is now active."""
    entries = ledger.read_ledger(store.spark, store.root)
    run_locations = (
        entries.filter(is_monthly_run(run_date)).select("location").distinct()
    )
    locations = [location for (location,) in run_locations.collect()]
    versions = [
        version for version in store.published() if version.location in locations
    ]
    run_dates = store.runs(versions).selectExpr(
        *VERSION_KEYS, "date(run_at) AS published_run_date"
    )
    latest = ledger.get_latest_entries(
        entries.filter(F.col("location").isin(locations))
    )
    state = latest.select(*VERSION_KEYS, "action").join(
        run_dates, list(VERSION_KEYS), "left"
    )
    return with_stored_sizes(state, store, versions)


def with_stored_sizes(
    rows: DataFrame, store: VersionStore, versions: Sequence[Version] | None = None
) -> DataFrame:
    """Add the stored article and group counts of each row's version, or zeros if unpublished."""
    metrics = {
        "articles": F.count("*"),
        "priced_articles": F.count("price"),
        "catalog_groups": F.count_distinct("catalog_group_id"),
    }
    grouped = store.read(versions).groupBy(*VERSION_KEYS)
    counts = grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return rows.join(counts, list(VERSION_KEYS), "left").fillna(0, list(metrics))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for comparison with ``run_at``."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_monthly_run(run_date: date) -> Column:
    """Return a predicate that matches the monthly runs on ``run_date``."""
    return F.col("delivery_id").isNull() & (F.col("run_at").cast("date") == run_date)


def _set_withdrawal_status(
    store: VersionStore,
    condition: Column,
    withdrawn: bool,
    builder: Backfill | None,
    request: str | None,
) -> DataFrame:
    _log_interrupted_runs(store)
    is_new_request = not store.has_decided(request)
    runs = list_logged_runs(store)
    is_withdrawn = F.when(condition & F.lit(is_new_request), withdrawn).otherwise(
        F.col("withdrawn")
    )
    affected_versions = (
        runs.groupBy(*VERSION_KEYS, "artifact", "location")
        .agg(
            F.max(F.when(~is_withdrawn, recency())).alias("run"),
            F.bool_or(condition).alias("is_chosen"),
        )
        .filter("is_chosen")
        .collect()
    )
    artifacts = {row.location: row.artifact for row in affected_versions}
    target_runs = {
        row.location: Version(
            row.period, row.currency, row.run.run_at, row.run.delivery_id
        )
        for row in affected_versions
        if row.run
    }
    active_runs = store.standing()
    stale_locations = [
        loc for loc in artifacts if active_runs.get(loc) != target_runs.get(loc)
    ]
    runs_to_publish = [
        target_runs[loc] for loc in stale_locations if loc in target_runs
    ]
    runs_to_rebuild = [
        run for run in runs_to_publish if _needs_rebuild(store, run, builder)
    ]

    if is_new_request:
        store.decide(runs.filter(condition), withdrawn, request)
    for location in stale_locations:
        # An audit verdict on the outgoing run must never be attributed to its replacement.
        for subdir in ("reports", "feeds"):
            retire_folder(store.spark, store.root, f"{subdir}/{artifacts[location]}")
        if location not in target_runs:
            store.withdraw(location)
        elif target_runs[location] not in runs_to_rebuild:
            store.restore(target_runs[location])
    if runs_to_rebuild:
        builder.rebuild(runs_to_rebuild)

    changes = ledger.find_unlogged_changes(store, artifacts)
    for run, action in changes.items():
        _refresh_export(
            store, artifacts[run.location], None if action == ledger.REMOVED else run
        )
    ledger.log_changes(store, changes)
    entries = ledger.read_ledger(store.spark, store.root)
    return ledger.get_latest_entries(
        entries.filter(F.col("location").isin(list(artifacts)))
    )


def _log_interrupted_runs(store: VersionStore) -> None:
    """Log runs missing from the ledger because their job was interrupted right after publishing."""
    logged = ledger.read_ledger(store.spark, store.root)
    unlogged = join_null_safe(
        store.runs(store.published()), logged, list(RUN_SCHEMA), "anti"
    )
    if not unlogged.isEmpty():
        ledger.append_run_ledger(unlogged, store.root)


def _needs_rebuild(store: VersionStore, run: Version, builder: Backfill | None) -> bool:
    can_be_rebuilt = builder is not None and is_archived(store.spark, store.root, run)
    if store.kept_copy(run):
        return can_be_rebuilt and run.delivery_id is not None
    if not can_be_rebuilt:
        missing = (
            "its catalog in the archive"
            if builder
            else "an item master and a crosswalk"
        )
        raise InputError(
            f"the master of {run.period} in {run.currency} as of {run.run_at} is no longer kept,"
            f" and rebuilding it needs {missing}"
        )
    return True


def _refresh_export(store: VersionStore, artifact: str, run: Version | None) -> None:
    """Rewrite an existing CSV export from the active run, or retire it if no run is active."""
    if run is None:
        retire_folder(store.spark, store.root, f"exports/{artifact}")
    elif output_exists(store.spark, store.root, f"exports/{artifact}"):
        export_sheet(store.read([run]), store.root, artifact)
