"""Tests that concurrent writers to one root never lose log entries or overwrite newer versions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from masterloom import storage
from masterloom.layout import MASTER
from masterloom.schemas import InputError
from masterloom.sinks import ledger
from masterloom.sinks.journal import Journal
from masterloom.sinks.versions import Version, VersionStore
from tests.support import collect_sorted, table

EARLY_MAY = Version("2025-05", "EUR", datetime(2025, 5, 5), 1)
LATE_MAY = Version("2025-05", "EUR", datetime(2025, 5, 20))
JUNE = Version("2025-06", "EUR", datetime(2025, 6, 1), 2)


def master(spark, article):
    return table(spark, MASTER, [{"supplier_aid": article}])


def count_on(stored):
    return stored.selectExpr("count(*) + 1 AS n")


def inject_race(monkeypatch, target, concurrent_write):
    """Simulate a race by running ``concurrent_write`` after the first existence check on ``target``."""
    original_exists = storage.exists
    pending_writes = [concurrent_write]

    def exists_with_race(spark, path):
        path_exists = original_exists(spark, path)
        if path.endswith(target) and pending_writes:
            pending_writes.pop()()
        return path_exists

    monkeypatch.setattr(storage, "exists", exists_with_race)


@pytest.mark.parametrize("is_close", [False, True])
def test_second_move_to_same_target_fails_and_preserves_source(
    spark, tmp_path, monkeypatch, is_close
):
    def move(name):
        storage.move(spark, f"{tmp_path}/{name}", f"{tmp_path}/target")

    for name in ("first", "second"):
        Path(tmp_path, name).mkdir()
        Path(tmp_path, name, f"{name}.txt").touch()
    if is_close:
        inject_race(monkeypatch, "target", lambda: move("first"))
    else:
        move("first")
    with pytest.raises(FileExistsError):
        move("second")
    files = sorted(str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.txt"))
    assert files == ["second/second.txt", "target/first.txt"]


def test_move_handles_subdirectory_with_same_name(spark, tmp_path):
    Path(tmp_path, "july", "july").mkdir(parents=True)
    storage.move(spark, f"{tmp_path}/july", f"{tmp_path}/kept/copy")
    assert Path(tmp_path, "kept", "copy", "july").is_dir()


def test_conflicting_append_retries_with_next_sequence_number(spark, root, monkeypatch):
    journal = Journal(spark, root, "log", {"n": "bigint"})
    inject_race(monkeypatch, "append=1", lambda: journal.extend(count_on))
    journal.extend(count_on)
    assert collect_sorted(journal.read()) == [(1, 1), (2, 2)]


def test_concurrent_appends_are_serializable(spark, root):
    journal = Journal(spark, root, "log", {"n": "bigint"})
    with ThreadPoolExecutor() as pool:
        list(pool.map(journal.extend, [count_on] * 4))
    assert collect_sorted(journal.read()) == [(n, n) for n in range(1, 5)]


def test_backfill_skips_only_versions_superseded_by_concurrent_run(spark, root):
    store = VersionStore(spark, root)
    pending_versions = store.pending([EARLY_MAY, JUNE])
    store.publish(master(spark, "newer"), LATE_MAY)
    backfill_df = master(spark, "backfilled").withColumn(
        "delivery_id", F.explode(F.lit([1, 2]))
    )
    assert store.publish_all(backfill_df, pending_versions) == [JUNE]
    expected = [("2025-05", "newer"), ("2025-06", "backfilled")]
    assert collect_sorted(store.read(), "period", "supplier_aid") == expected

    ledger.append_run_ledger(store.runs(pending_versions), root)
    latest_df = ledger.get_latest_entries(ledger.read_ledger(spark, root))
    assert collect_sorted(latest_df, "published_run_at") == [
        (LATE_MAY.run_at,),
        (JUNE.run_at,),
    ]


def test_older_run_replaces_newer_run_only_after_withdrawal(spark, root):
    store = VersionStore(spark, root)
    store.publish(master(spark, "newer"), LATE_MAY)
    with pytest.raises(InputError, match="a more recent run"):
        store.publish(master(spark, "older"), EARLY_MAY)
    assert store.published() == [LATE_MAY]

    store.decide(store.runs([LATE_MAY]), withdrawn=True)
    store.publish(master(spark, "older"), EARLY_MAY)
    assert collect_sorted(store.read(), "supplier_aid") == [("older",)]
