"""Tests for sink round trips, idempotent writes and failure recovery."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from masterloom import storage
from masterloom.layout import EXPORT, MASTER
from masterloom.sinks import sheet
from masterloom.sinks.merge_table import MergeTable
from masterloom.sinks.versions import Version, VersionStore
from tests.support import as_dict, fail_once, collect_sorted, table

COUNTS_SCHEMA = {"key": "string", "count": "bigint"}
JANUARY = Version("2025-01", "EUR", datetime(2025, 1, 1, 8, 0, 0, 5), -3)
JANUARY_RERUN = Version("2025-01", "EUR", JANUARY.run_at, 0)
FEBRUARY = Version("2025-02", "EUR", datetime(2025, 2, 1))


def master(spark, *article_ids):
    return table(
        spark, MASTER, [{"supplier_aid": article_id} for article_id in article_ids]
    )


def make_counts_table(spark, root, **options):
    def sum_counts(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    return MergeTable(spark, root, COUNTS_SCHEMA, ["key"], sum_counts, **options)


def test_csv_export_round_trips_edge_case_strings(spark, root):
    values = [
        "007",
        " padded ",
        'a "b", \\"c\\',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\t",
        "#x",
        "𝛽",
        "null",
    ]
    folder = sheet.export_sheet(master(spark, *values), root, "july")
    exported_df = sheet.read_sheet(spark, folder)
    assert exported_df.columns == list(EXPORT)
    assert collect_sorted(exported_df, "SUPPLIER_AID", "UNSPSCCODE") == [
        (value, None) for value in sorted(values)
    ]


def test_export_formats_prices_without_scientific_notation(spark, root):
    folder = sheet.export_sheet(table(spark, MASTER, [{"price": 1.25e7}]), root, "july")
    assert collect_sorted(sheet.read_sheet(spark, folder), "PREIS") == [
        ("12500000.00",)
    ]


def test_overwrite_backs_up_previous_export(spark, root):
    sheet.export_sheet(master(spark, "old"), root, "july")
    folder = sheet.export_sheet(master(spark, "new"), root, "july")
    (backup_folder,) = Path(root, "_replaced", "exports", "july").iterdir()
    assert collect_sorted(sheet.read_sheet(spark, folder), "SUPPLIER_AID") == [("new",)]
    assert collect_sorted(
        sheet.read_sheet(spark, str(backup_folder)), "SUPPLIER_AID"
    ) == [("old",)]


@pytest.mark.parametrize("name", ["", "../.."])
def test_export_rejects_empty_name_and_path_traversal(spark, root, name):
    with pytest.raises(ValueError, match="does not name a folder"):
        sheet.export_sheet(master(spark), root, name)


def test_publish_overwrites_only_target_version(spark, root):
    store = VersionStore(spark, root)
    store.publish(master(spark, "A", "B"), JANUARY)
    store.publish(master(spark, "F"), FEBRUARY)
    february_files = set(Path(root, FEBRUARY.location).iterdir())
    assert store.pending([JANUARY, JANUARY_RERUN, FEBRUARY]) == [JANUARY_RERUN]

    store.publish(master(spark, "C"), JANUARY_RERUN)
    assert collect_sorted(store.read(), "delivery_id", "supplier_aid") == [
        (None, "F"),
        (0, "C"),
    ]
    assert store.pending([JANUARY, JANUARY_RERUN]) == []
    assert set(Path(root, FEBRUARY.location).iterdir()) == february_files
    assert spark.read.parquet(f"{root}/{JANUARY.location}").dtypes == list(
        EXPORT.items()
    )


def test_empty_version_replaces_previous_version(spark, root):
    store = VersionStore(spark, root)
    store.publish(master(spark, "A"), JANUARY)
    store.publish(master(spark), JANUARY_RERUN)
    assert store.published() == [JANUARY_RERUN] and store.read().isEmpty()


def test_failed_build_preserves_previous_version(spark, root):
    store = VersionStore(spark, root)
    store.publish(master(spark, "A"), JANUARY)
    failing_df = (
        master(spark, "B")
        .repartition(1)
        .withColumn("price", F.expr("double(supplier_aid)"))
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        store.publish(failing_df, JANUARY_RERUN)
    assert collect_sorted(store.read(), "delivery_id", "supplier_aid") == [(-3, "A")]


@pytest.mark.parametrize(
    ("step", "after"), [("make_marker", 0), ("move", 0), ("move", 1)]
)
def test_interrupted_publish_preserves_previous_version(
    spark, root, monkeypatch, step, after
):
    store = VersionStore(spark, root)
    store.publish(master(spark, "A"), JANUARY)
    with fail_once(monkeypatch, storage, step, after):
        store.publish(master(spark, "B"), JANUARY_RERUN)
    assert store.pending([JANUARY_RERUN]) == [JANUARY_RERUN]
    assert collect_sorted(store.read(), "supplier_aid") == [("A",)]

    store.publish(master(spark, "B"), JANUARY_RERUN)
    assert collect_sorted(store.read(), "supplier_aid") == [("B",)]
    store.withdraw(JANUARY.location)
    assert store.published() == []


@pytest.mark.parametrize("size", [1, 5000])
def test_merge_is_idempotent_and_compaction_skips_large_base(spark, root, size):
    unchanged_counts = {f"key {n}": n for n in range(size)}
    counts = make_counts_table(spark, root, max_parts=2)
    base_df = table(spark, COUNTS_SCHEMA, [*unchanged_counts.items(), (None, 10)])
    counts.load(base_df.coalesce(1))
    base_files = set(counts.read().inputFiles())
    for batch_id in (1, 1, 2, 3, 2, 4):
        counts.merge(
            table(spark, COUNTS_SCHEMA, [(None, 1), (None, 1), ("new", batch_id)]),
            batch_id,
        )
    counts.load(base_df.repartition(3))

    assert as_dict(counts.read(), "key", "count") == {
        **unchanged_counts,
        None: 18,
        "new": 10,
    }
    assert as_dict(counts.read(before=3), "key", "count") == {
        **unchanged_counts,
        None: 14,
        "new": 3,
    }
    current_files = set(counts.read().inputFiles())
    assert len({Path(path).parent for path in current_files}) <= 2
    assert (base_files <= current_files) == (size > 1)


def test_interrupted_merge_leaves_table_unchanged(spark, root, monkeypatch):
    counts = make_counts_table(spark, root)
    batch_df = table(spark, COUNTS_SCHEMA, [("a", 1)])
    with fail_once(monkeypatch, storage, "make_marker"):
        counts.merge(batch_df, 1)
    assert counts.read().isEmpty()
    counts.merge(batch_df, 1)
    assert collect_sorted(counts.read()) == [("a", 1)]


def test_loading_different_base_resets_table_and_keeps_backup(spark, root):
    counts = make_counts_table(spark, f"{root}/counts")
    counts.load(table(spark, COUNTS_SCHEMA, [("a", None)]))
    counts.merge(table(spark, COUNTS_SCHEMA, [("a", 1)]))
    counts.load(table(spark, COUNTS_SCHEMA, [("b", 2)]))
    assert collect_sorted(counts.read()) == [("b", 2)] and counts.next_batch() == 1
    assert list(Path(root, "_replaced", "counts").glob("*/*/*.parquet"))


def test_lookup_returns_only_resolved_rows(spark, root):
    def get_max_counts(df):
        return df.groupBy("key").agg(F.max("count").alias("count"))

    counts = MergeTable(spark, root, COUNTS_SCHEMA, ["key"], get_max_counts)
    counts.load(table(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1), (None, 5)]))
    counts.merge(table(spark, COUNTS_SCHEMA, [("a", 2)]))
    keys_df = table(spark, {"key": "string"}, [("a",), (None,), ("z",)])
    assert collect_sorted(counts.look_up(keys_df)) == [(None, 5), ("a", 2)]
    assert collect_sorted(counts.look_up(keys_df, before=1)) == [(None, 5), ("a", 1)]
    assert collect_sorted(
        counts.look_up(table(spark, {"count": "bigint"}, [(1,)]))
    ) == [("b", 1)]
