"""End-to-end tests for the CLI commands, from arguments to written output."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from masterloom import cli
from masterloom.sinks.archive import read_archive
from masterloom.sources.sheets import CATALOG_SHEET_LAYOUT
from masterloom.streaming.catalog import SellableArticlesJob
from tests.support import make_offers, collect_sorted, write_tables


@pytest.fixture
def run(spark, root, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([*map(str, args), "--output", root])


@pytest.fixture
def sheet_options(tmp_path):
    header = ",".join(column.header for column in CATALOG_SHEET_LAYOUT.columns)
    contents = {
        "catalog.csv": f'{header}\nA,"Post, 5 Pack",1,2.5,GBPound,,,Each,Posts,,,,,01000001,\n',
        "item-master.csv": "Item list\nItem Number,Commodity,ECCN \nA,007,EAR99\n",
        "crosswalk.csv": "v5_1,v6_0,v6_2,v7_0,v7_1,v10_0_1,v10_1\n01000001,060,,,,,\n",
        "rules.json": '{"master": {"manufacturer": "Other"}}',
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    return [f"--{Path(name).stem}={tmp_path / name}" for name in contents]


@pytest.fixture
def data_dir(tmp_path):
    rows = make_offers({"delivery_id": 1, "partnum": "A"})
    deliveries = [(1, datetime(2025, 1, 1))]
    return write_tables(
        tmp_path / "tables",
        price_catalog=rows,
        catalog_history=rows,
        catalog_deliveries=deliveries,
    )


def read_exported_rows(export_dir):
    columns = (
        "PREIS",
        "CONTENT_UNIT",
        "MANUFACTURER_NAME",
        "FVALUE_CommodityCode",
        "FVALUEe6.0",
    )
    parts = (part.read_text().splitlines() for part in Path(export_dir).glob("*.csv"))
    return [
        [row[name] for name in columns]
        for part in parts
        for row in csv.DictReader(part)
    ]


def test_run_reads_and_exports_csv(run, root, sheet_options, capsys):
    assert (
        run("run", *sheet_options, "--format=csv", "--sheet", "--run-date=2024-03-05")
        == 0
    )
    assert json.loads(capsys.readouterr().out)["published_rows"] == 1
    assert read_exported_rows(f"{root}/exports/2024GBP-MAR") == [
        ["2.50", "PK", "Other", "007", "060"]
    ]


def test_invalid_file_fails_run_but_is_skipped_by_sheets(
    run, root, sheet_options, tmp_path, caplog
):
    (tmp_path / "catalog-flawed.csv").write_text("PARTNUM\nB\n")
    options = [*sheet_options, f"--catalog={tmp_path}/catalog*.csv"]
    assert run("run", *options, "--format=csv", "--run-date=2024-03-05") == 1
    assert "catalog-flawed.csv lacks required columns" in caplog.text
    assert run("sheets", *options) == 0
    assert read_exported_rows(f"{root}/exports/master") == [
        ["2.50", "PK", "Other", "007", "060"]
    ]


def test_backfill_archives_and_publishes(run, spark, root, data_dir, capsys):
    assert run("backfill", "--data", data_dir) == 0
    assert "2025-01|EUR" in capsys.readouterr().out
    assert read_archive(spark, root).count() == 1


def test_query_writes_result(run, spark, root, data_dir):
    assert run("query", "catalog_group_ids", "--data", data_dir) == 0
    assert collect_sorted(spark.read.parquet(f"{root}/reports/catalog_group_ids")) == [
        (None, 201, 1)
    ]


def test_query_applies_rules_file(run, spark, root, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        '{"master": {"first_group_id": 7}, "audit": {"currency": "USD"}}'
    )
    catalog = make_offers({"partnum": "A"})
    reading = (1, "A", "USD", 10.0, datetime(2025, 7, 1))
    input_dir = write_tables(
        tmp_path / "in", price_catalog=catalog, shop_prices=[reading]
    )
    for name in ("catalog_group_ids", "reconcile_all_prices"):
        assert run("query", name, "--data", input_dir, "--rules", rules_path) == 0
    assert (
        spark.read.parquet(f"{root}/reports/catalog_group_ids").first().catalog_group_id
        == 7
    )
    assert (
        spark.read.parquet(f"{root}/reports/reconcile_all_prices").first().status
        == "match"
    )


def test_audit_and_rollback_of_published_version(run, root, data_dir, tmp_path, capsys):
    def read_last_output():
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    (tmp_path / "rules.json").write_text('{"audit": {"one_in": 1}}')
    reading = (1, "A", "EUR", 10.0, datetime(2025, 2, 1))
    next_month_dir = write_tables(tmp_path / "later", shop_prices=[reading])
    audit_args = [
        "audit",
        "--period=2025-01",
        "--currency=EUR",
        f"--rules={tmp_path}/rules.json",
    ]
    audit_args.append(f"--shop-prices={next_month_dir}/shop_prices.parquet")
    assert run("backfill", "--data", data_dir) == 0
    paths_before = {*Path(root, "master").rglob("*"), *Path(root, "ledger").rglob("*")}
    assert run(*audit_args) == 0 and read_last_output()["passed"] is False
    assert run(*audit_args, "--any-month") == 0 and read_last_output()["passed"] is True
    assert paths_before == {
        *Path(root, "master").rglob("*"),
        *Path(root, "ledger").rglob("*"),
    }

    assert run("rollback", "--data", data_dir, "--to=2024-12-31") == 0
    assert read_last_output()["action"] == "removed" and run(*audit_args) == 1


def test_watch_processes_inbox_files(run, spark, root, data_dir):
    assert run("watch", "price_alerts", "--data", data_dir, "--inbox", data_dir) == 1
    assert (
        run(
            "watch",
            "sellable_articles",
            "--data",
            data_dir,
            "--inbox",
            f"{data_dir}/pri*",
        )
        == 0
    )
    assert collect_sorted(SellableArticlesJob(spark, root).read(), "partnum") == [
        ("A",)
    ]


def test_undo_restores_previous_run_without_inputs(
    run, root, sheet_options, tmp_path, capsys
):
    options = ["run", *sheet_options, "--format=csv", "--sheet"]
    assert run(*options, "--run-date=2024-03-05") == 0
    catalog_path = tmp_path / "catalog.csv"
    catalog_path.write_text(catalog_path.read_text().replace("2.5", "250"))
    assert run(*options, "--run-date=2024-03-09") == 0
    assert (
        run(*options, "--run-date=2024-03-07")
        == 1
        == run("undo", "--run-date=2024-03-07")
    )

    assert run("undo", "--run-date=2024-03-09") == 0
    entry = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert (entry["action"], entry["published_run_at"]) == (
        "RESTORED",
        "2024-03-05 00:00:00",
    )
    assert read_exported_rows(f"{root}/exports/2024GBP-MAR") == [
        ["2.50", "PK", "Other", "007", "060"]
    ]


def test_delivery_stays_withdrawn_until_reinstated(run, data_dir, capsys):
    def get_last_action():
        assert run("status") == 0
        return json.loads(capsys.readouterr().out.splitlines()[-1])["action"]

    assert run("backfill", "--data", data_dir) == 0 == run("withdraw", "--delivery", 1)
    assert run("backfill", "--data", data_dir) == 0 and get_last_action() == "REMOVED"
    assert run("reinstate", "--since=2025-01-01", "--data", data_dir) == 0
    assert get_last_action() == "REINSTATED"
