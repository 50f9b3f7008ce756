"""Test that jobs that write tables are resumable, idempotent and independent of input order."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from masterloom import storage
from masterloom.operators.articles import get_sellable_articles
from masterloom.plans import backfill
from masterloom.plans.backfill import Backfill, summarize_published_versions
from masterloom.plans.corrections import CorrectedPrices
from masterloom.plans.current_prices import CurrentPrices
from masterloom.plans.deliveries import archive_deliveries, label_deliveries
from masterloom.plans.rollback import roll_back
from masterloom.sinks.archive import read_archive
from masterloom.sinks.ledger import read_ledger
from masterloom.sources.crosswalk import load_crosswalk
from masterloom.sources.tables import Tables
from tests.support import (
    assert_matches_definition,
    fail_once,
    make_offers,
    collect_sorted,
    write_tables,
)

CREATION_COLUMNS = ("delivery_id", "run_date", "action", "artifact", "location")


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [(storage, "move", 3), (backfill, "append_run_ledger", 1)],
)
def test_backfill_resumes_after_failure(tables, root, monkeypatch, owner, step, after):
    job = Backfill.of(tables, root)
    with fail_once(monkeypatch, owner, step, after):
        job.run(tables.history, installments=2)
    published_files = [
        file for v in job.store.published() for file in Path(root, v.location).iterdir()
    ]

    Backfill.of(tables, root).run(tables.history)
    assert published_files and all(file.exists() for file in published_files)
    assert_matches_definition(
        summarize_published_versions(job.store), tables.folder, "resume_master_versions"
    )
    entries = read_ledger(tables.spark, root).select(*CREATION_COLUMNS)
    assert_matches_definition(entries, tables.folder, "append_run_ledger")


def test_large_delivery_is_written_by_multiple_tasks(spark, tmp_path, root):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_offers(*({"delivery_id": 1, "partnum": f"P{n}"} for n in range(20_000)))
    deliveries = [(1, datetime(2025, 1, 1))]
    data_dir = write_tables(
        tmp_path, catalog_history=rows, catalog_deliveries=deliveries
    )
    inputs = Tables(session, data_dir)
    job = Backfill.of(inputs, root)
    job.run(inputs.history)
    assert job.store.read().count() == 20_000 and len(job.store.read().inputFiles()) > 1


def test_archiving_is_idempotent(tables, root):
    labels = label_deliveries(tables.deliveries, tables.history)
    for batch in (labels, labels.filter("delivery_id = 3")):
        archive_deliveries(batch, tables.history, root)
    archive = read_archive(tables.spark, root).drop("run_date")
    assert_matches_definition(archive, tables.folder, "archive_raw_deliveries")


def test_current_prices_upsert_handles_repeated_and_out_of_order_periods(tables, root):
    labels = label_deliveries(tables.deliveries, tables.history)
    prices = CurrentPrices(tables.spark, root)
    for period_filter in ("period >= '2025-04'", "period <= '2025-04'"):
        prices.merge_by_period(labels.filter(period_filter), tables.history)
    assert_matches_definition(prices.read(), tables.folder, "upsert_current_prices")


def test_price_corrections_are_idempotent(tables, root):
    prices = CorrectedPrices(tables.spark, root)
    for _ in range(2):
        prices.load(get_sellable_articles(tables.catalog))
        prices.correct(tables.readings)
    assert_matches_definition(prices.read(), tables.folder, "apply_price_corrections")


def test_rollback_resumes_after_failure_and_is_idempotent(
    spark, tmp_path, root, monkeypatch
):
    run_times = [datetime(2025, *day) for day in ((4, 1), (5, 5), (5, 6), (6, 1))]
    rows = make_offers(*({"delivery_id": n, "partnum": f"P{n}"} for n in range(4)))
    data_dir = write_tables(
        tmp_path, catalog_deliveries=enumerate(run_times), catalog_history=rows
    )
    inputs = Tables(spark, data_dir)
    archive_deliveries(
        label_deliveries(inputs.deliveries, inputs.history), inputs.history, root
    )
    job = Backfill.of(inputs, root)
    job.run(inputs.history)
    april_paths = set(Path(root, "master", "period=2025-04").rglob("*"))

    with fail_once(monkeypatch, storage, "move", after=1):
        roll_back(job, run_times[1])
    assert_matches_definition(
        roll_back(job, run_times[1]), data_dir, "roll_back_master_versions"
    )
    assert collect_sorted(job.store.read(), "supplier_aid") == [("P0",), ("P1",)]
    rollback_entries = read_ledger(spark, root).filter("action <> 'CREATED'")
    assert collect_sorted(rollback_entries, "delivery_id", "action") == [
        (1, "RESTORED"),
        (3, "REMOVED"),
    ]

    paths_before = set(Path(root).rglob("*"))
    roll_back(job, run_times[1])
    assert (
        april_paths < paths_before == set(Path(root).rglob("*"))
        and read_archive(spark, root).count() == 4
    )
