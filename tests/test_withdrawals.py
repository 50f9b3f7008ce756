"""Tests that withdrawals persist and each version's latest ledger entry matches its published state."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest
from pyspark.sql import functions as F

from masterloom import storage
from masterloom.layout import MASTER
from masterloom.plans import backfill, rollback
from masterloom.plans.backfill import Backfill
from masterloom.queries import deliveries as queries
from masterloom.schemas import InputError
from masterloom.sinks import ledger
from masterloom.sinks.archive import read_archive
from masterloom.sinks.journal import Journal
from masterloom.sinks.sheet import read_sheet
from masterloom.sinks.versions import VERSION_KEYS, Version
from masterloom.sources.crosswalk import load_crosswalk
from masterloom.sources.tables import Tables
from masterloom.streaming.versions import MasterVersionsJob
from tests.support import catalog, fail_once, make_offers, collect_sorted, write_tables

# Run date of each delivery. Two deliveries share a timestamp, and the last has no rows.
DAYS = (4, 1), (5, 5), (5, 6), (5, 6), (6, 1), (6, 9), (6, 20)
RUN_AT = [datetime(2025, *month_day) for month_day in DAYS]
FIRST_RUN = date(2025, 7, 1)
SECOND_RUN = date(2025, 7, 31)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = make_offers(
        *({"delivery_id": n, "partnum": f"P{n}", "ptitle": "Pair"} for n in range(6))
    )
    folder = tmp_path_factory.mktemp("deliveries")
    rows_by_table = {
        "catalog_history": rows,
        "item_master": [(1, "P1", "007", "EAR99")],
    }
    return Tables(
        spark,
        write_tables(folder, catalog_deliveries=enumerate(RUN_AT), **rows_by_table),
    )


@pytest.fixture(scope="module")
def backfilled(tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("backfilled")
    Backfill.of(tables, str(root), archives=True).run(
        tables.history.filter("delivery_id < 5")
    )
    return root


@pytest.fixture
def job(tables, backfilled, root):
    """Return a backfill job with the first five deliveries already processed."""
    return Backfill.of(tables, copytree(backfilled, root), archives=True)


def deliveries(*ids):
    return F.col("delivery_id").isin(*ids)


def snapshot_file_mtimes(root):
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def articles(store):
    return [
        article_id for (article_id,) in collect_sorted(store.read(), "supplier_aid")
    ]


def get_period_history(store, period):
    entries_df = ledger.read_ledger(store.spark, store.root).filter(
        F.col("period") == period
    )
    entry_numbers, *event_columns = zip(
        *collect_sorted(entries_df, "entry_no", "action", "delivery_id")
    )
    assert entry_numbers == tuple(range(1, len(entry_numbers) + 1))
    return list(zip(*event_columns))


def assert_ledger_matches_published(store):
    latest_df = ledger.get_latest_entries(ledger.read_ledger(store.spark, store.root))
    logged_df = latest_df.select(
        *VERSION_KEYS, "published_run_at", "published_delivery_id"
    )
    assert collect_sorted(
        logged_df.dropna(subset="published_run_at")
    ) == collect_sorted(store.runs(store.published()))


def test_rollback_persists_across_backfill_audit_and_streaming(
    spark, tables, root, tmp_path
):
    queries.roll_back_master_versions(spark, tables.folder, root)
    mtimes_before = snapshot_file_mtimes(f"{root}/master") | snapshot_file_mtimes(
        f"{root}/ledger"
    )
    queries.publish_master_versions(spark, tables.folder, root)
    assert queries.audit_published_versions(spark, tables.folder, root).count() == 2
    tables.history.write.parquet(str(tmp_path / "inbox"))
    MasterVersionsJob(tables, root).catch_up(str(tmp_path / "inbox"))
    assert (
        snapshot_file_mtimes(f"{root}/master") | snapshot_file_mtimes(f"{root}/ledger")
        == mtimes_before
    )

    job = Backfill.of(tables, root)
    june_version = Version("2025-06", "EUR", RUN_AT[5], 5)
    assert job.store.pending([june_version]) == []
    with pytest.raises(InputError, match="delivery 5 is withdrawn"):
        job.publish(tables.history, [june_version])
    assert articles(job.store) == ["P0", "P1"]


def test_new_deliveries_publish_and_withdrawn_ones_require_reinstatement(tables, job):
    original_rows = collect_sorted(job.store.read().filter("delivery_id = 3"), *MASTER)
    rollback.roll_back(job, RUN_AT[1])
    job.run(tables.history)
    assert articles(job.store) == ["P0", "P1", "P5"]

    assert collect_sorted(
        rollback.reinstate(job.store, deliveries(3, 4), job), "period", "action"
    ) == [
        ("2025-05", "REINSTATED"),
        ("2025-06", "CREATED"),
    ]
    assert articles(job.store) == ["P0", "P3", "P5"]
    assert (
        collect_sorted(job.store.read().filter("delivery_id = 3"), *MASTER)
        == original_rows
    )
    assert collect_sorted(job.store.withdrawn(), "delivery_id") == [(2,)]

    rollback.withdraw(job.store, deliveries(3, 5), job)
    created_events = [("CREATED", n) for n in (1, 2, 3)]
    rollback_events = [("RESTORED", 1), ("REINSTATED", 3), ("RESTORED", 1)]
    assert get_period_history(job.store, "2025-05") == [
        *created_events,
        *rollback_events,
    ]
    june_events = [("CREATED", 4), ("REMOVED", 4), ("CREATED", 5), ("RESTORED", 4)]
    assert get_period_history(job.store, "2025-06") == june_events


def test_named_rollback_request_is_idempotent(tables, job):
    rollback.roll_back(job, RUN_AT[1], request="bad May")
    job.run(tables.history)
    mtimes_before = snapshot_file_mtimes(job.store.root)
    rollback.roll_back(job, RUN_AT[1], request="bad May")
    job.run(tables.history)
    assert snapshot_file_mtimes(job.store.root) == mtimes_before and "P5" in articles(
        job.store
    )


def random_history(tables, root, seed):
    rng = random.Random(seed)
    job = Backfill.of(tables, root, archives=True)
    processed_ids, withdrawn_ids, ledger_rows = set(), set(), []
    for operation in (
        "meet",
        *rng.choices(["meet", "withdraw", "withdraw", "reinstate"], k=6),
    ):
        ids = set(rng.sample(range(7), 4))
        if operation == "meet":
            job.run(tables.history.filter(deliveries(ids)))
            processed_ids |= ids - {6}
        else:
            getattr(rollback, operation)(job.store, deliveries(ids), job)
            withdrawn_ids = (
                withdrawn_ids | ids & processed_ids
                if operation == "withdraw"
                else withdrawn_ids - ids
            )
        expected_by_month = {
            RUN_AT[n].month: f"P{n}" for n in sorted(processed_ids - withdrawn_ids)
        }
        assert articles(job.store) == sorted(expected_by_month.values())
        assert_ledger_matches_published(job.store)

        entries_df = ledger.read_ledger(tables.spark, root)
        previous_rows = ledger_rows
        ledger_rows = collect_sorted(entries_df)
        created_rows = collect_sorted(
            entries_df.filter("action = 'CREATED'"), "delivery_id"
        )
        assert set(previous_rows) <= set(ledger_rows) and created_rows == [
            (n,) for n in sorted(processed_ids)
        ]


def test_random_operation_sequences_keep_store_and_ledger_consistent(tables, tmp_path):
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda seed: random_history(tables, f"{tmp_path}/{seed}", seed),
                range(5),
            )
        )


@pytest.mark.parametrize("moves", range(6))
def test_interrupted_rollback_completes_on_retry(job, monkeypatch, moves):
    with fail_once(monkeypatch, storage, "move", after=moves):
        rollback.roll_back(job, RUN_AT[1])
    rollback.roll_back(job, RUN_AT[1])
    assert articles(job.store) == ["P0", "P1"]
    assert get_period_history(job.store, "2025-05")[3:] == [("RESTORED", 1)]
    assert get_period_history(job.store, "2025-06")[1:] == [("REMOVED", 4)]


def test_rollback_withdraws_published_delivery_missing_from_ledger(
    tables, job, monkeypatch
):
    with fail_once(monkeypatch, backfill, "append_run_ledger"):
        job.run(tables.history)
    rollback.roll_back(job, RUN_AT[4])
    job.run(tables.history)
    assert get_period_history(job.store, "2025-06") == [
        ("CREATED", 4),
        ("CREATED", 5),
        ("RESTORED", 4),
    ]


def test_backfill_completes_and_logs_interrupted_reinstatement(
    tables, job, monkeypatch
):
    rollback.withdraw(job.store, deliveries(4))
    with fail_once(monkeypatch, Backfill, "rebuild"):
        rollback.reinstate(job.store, deliveries(4), job)
    job.run(tables.history.filter("delivery_id < 5"))
    assert get_period_history(job.store, "2025-06") == [
        ("CREATED", 4),
        ("REMOVED", 4),
        ("REINSTATED", 4),
    ]


def test_rollback_writes_nothing_if_version_cannot_be_restored(
    tables, backfilled, root
):
    job = Backfill.of(
        tables, copytree(backfilled, root, ignore=ignore_patterns("archive"))
    )
    mtimes_before = snapshot_file_mtimes(root)
    with pytest.raises(InputError, match="needs its catalog in the archive"):
        rollback.roll_back(job, RUN_AT[1])
    assert snapshot_file_mtimes(root) == mtimes_before


def test_journal_append_is_recomputed_after_write_conflict(spark, root):
    journal = Journal(spark, root, "log", {"n": "bigint"})

    def build_next_entry(existing_df):
        return existing_df.selectExpr("count(*) + 1 AS n")

    def build_entry_with_one_conflict(existing_df):
        if not journal.appends():
            journal.extend(build_next_entry)
        return build_next_entry(existing_df)

    journal.extend(build_entry_with_one_conflict)
    assert collect_sorted(journal.read()) == [(1, 1), (2, 2)]
