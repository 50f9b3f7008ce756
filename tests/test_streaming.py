"""Tests for streaming jobs with late data, duplicate rows and mid-batch failures."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from masterloom import storage
from masterloom.operators.articles import get_sellable_articles
from masterloom.sinks.ledger import read_ledger
from masterloom.sources.tables import Tables
from masterloom.streaming.catalog import CatalogEditsJob, SellableArticlesJob
from masterloom.streaming.shop import DailyAuditJob, LatestShopPricesJob, PriceAlertsJob
from masterloom.streaming.trade_codes import TradeCodesJob
from masterloom.streaming.versions import MasterVersionsJob
from tests.support import (
    make_arrow_table,
    catalog,
    fail_once,
    make_offers,
    collect_sorted,
    write_tables,
)

RUN_DATE = date(2025, 7, 1)


def july(day):
    return datetime(2025, 7, day)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    return folder


@pytest.fixture
def deliver(inbox):
    def write_and_process(job, *rows):
        if rows:
            filename = f"{len(list(inbox.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(job.schema, rows), inbox / filename)
        job.catch_up(str(inbox))

    return write_and_process


@pytest.fixture
def deliver_twice(deliver, monkeypatch):
    """Crash between the batch write and the checkpoint commit so that Spark replays the batch."""

    def crash_and_replay(job, *rows):
        original_process = job.process

        def process_then_crash(*args):
            original_process(*args)
            raise RuntimeError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(job, "process", process_then_crash)
            deliver(job, *rows)
        deliver(job)

    return crash_and_replay


def test_earlier_source_row_takes_precedence_and_replay_is_idempotent(
    spark, root, deliver, deliver_twice
):
    zero_price_offer, first_offer, second_offer = make_offers(
        *({"volumeprice": price} for price in (0.0, 7.0, 6.0))
    )
    deliver(SellableArticlesJob(spark, root), second_offer)
    job = SellableArticlesJob(spark, root)
    assert collect_sorted(job.read(), "price", "base_rows") == [(6.0, 1)]
    deliver_twice(job, zero_price_offer, first_offer)
    assert collect_sorted(job.read(), "price", "base_rows") == [(7.0, 2)]


def test_renames_and_deletes_promote_next_row(spark, root, deliver, monkeypatch):
    def make_edit(day, src_row, **fields):
        row = {
            "edit_id": day,
            "edited_at": july(day),
            "src_row": src_row,
            "qtyamount": 1,
        }
        return {**row, "is_delete": not fields, **fields}

    catalog_df = catalog(spark, {"partnum": "A"}, {"partnum": "A"}, {"partnum": None})
    job = CatalogEditsJob(catalog_df, root)
    with fail_once(monkeypatch, storage, "make_marker", after=1):
        deliver(job, make_edit(5, 1, partnum="B"), make_edit(6, 3))
    job = CatalogEditsJob(catalog_df, root)
    deliver(job, make_edit(2, 1, partnum="C"), make_edit(3, 3, partnum="D"))
    assert collect_sorted(job.read(), "partnum", "src_row") == [("A", 2), ("B", 1)]


def test_superseded_item_row_is_excluded_from_trade_code_imputation(
    spark, root, deliver, deliver_twice
):
    job = TradeCodesJob(
        get_sellable_articles(catalog(spark, {"partnum": "A"}, {"partnum": "B"})), root
    )
    columns = ("partnum", "eccn", "eccn_guessed", "commodity")
    deliver(job, (9, "A", "007", "AAA"))
    assert collect_sorted(job.read(), *columns) == [
        ("A", "AAA", False, "007"),
        ("B", "AAA", True, "007"),
    ]
    deliver_twice(job, (1, "A", None, "ZZZ"), (5, "A", "008", "MMM"))
    assert collect_sorted(job.read(), *columns) == [
        ("A", "ZZZ", False, None),
        ("B", "ZZZ", True, None),
    ]


def test_running_stream_ignores_late_stale_reading(spark, root, inbox):
    job = LatestShopPricesJob(spark, root)
    query = job.start(str(inbox), every="0 seconds", files_per_batch=1)
    try:
        for reading in ((1, "A", "EUR", None, july(9)), (2, "A", "EUR", 5.0, july(1))):
            pq.write_table(
                make_arrow_table(job.schema, [reading]), inbox / "_unfinished"
            )
            (inbox / "_unfinished").rename(inbox / f"{reading[0]}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.read()) == [("A", "EUR", 1, july(9), None)]


def test_duplicate_readings_emit_one_alert(spark, root, deliver, deliver_twice):
    job = PriceAlertsJob(
        get_sellable_articles(catalog(spark, {"partnum": "A"})), root, RUN_DATE
    )
    mismatched_reading = (1, "A", "EUR", 11.0, july(30))
    deliver(
        job, mismatched_reading, mismatched_reading, (2, "A", "EUR", 10.004, july(30))
    )
    deliver_twice(
        job,
        mismatched_reading,
        (3, "A", "EUR", 9.0, july(1)),
        (4, "A", "USD", 9.0, july(1)),
    )
    assert collect_sorted(job.read(), "reading_id") == [(1,), (3,)]
    assert spark.read.parquet(*job.read().inputFiles()).count() == 2


def test_daily_audit_counts_late_and_duplicate_readings_exactly_once(
    spark, root, deliver, deliver_twice
):
    job = DailyAuditJob(
        get_sellable_articles(catalog(spark, {"partnum": "A"})), root, RUN_DATE
    )
    matching_reading = (1, "A", "EUR", 10.0, july(1))
    deliver(job, matching_reading, (2, None, "EUR", 1.0, july(31)))
    deliver_twice(
        job,
        matching_reading,
        (3, "A", "EUR", None, july(1)),
        (4, "A", "EUR", 1.0, july(1)),
    )
    assert collect_sorted(job.read()) == [
        (RUN_DATE, 3, 0, 1, 1, 1),
        (date(2025, 7, 31), 1, 1, 0, 0, 0),
    ]


def test_only_newer_delivery_replaces_published_version(spark, tmp_path, root, deliver):
    folder, deliveries = tmp_path / "tables", []
    job = MasterVersionsJob(Tables(spark, write_tables(folder)), root)
    for incoming_id, expected_id in ((1, 1), (3, 3), (2, 3)):
        deliveries.append((incoming_id, july(incoming_id)))
        write_tables(folder, catalog_deliveries=deliveries)
        deliver(
            job,
            *make_offers(
                *({"delivery_id": n, "partnum": f"P{n}"} for n in (incoming_id, 99))
            ),
        )
        assert collect_sorted(job.read(), "delivery_id", "supplier_aid") == [
            (expected_id, f"P{expected_id}")
        ]
    assert collect_sorted(read_ledger(spark, root), "delivery_id") == [(1,), (2,), (3,)]
