"""Tests comparing the generic operators with plain Python equivalents on skewed data."""

import hashlib
import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from masterloom.operators import imputation, joins, ordering, profiling
from masterloom.operators.changes import describe_changes, pair_consecutive_versions
from masterloom.operators.dedupe import keep_first
from masterloom.operators.sampling import draw_sample
from tests.support import as_dict, physical_plan, collect_sorted, table

SCHEMA = {"key": "string", "position": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def skewed():
    """Return rows with two hot keys, one of them null, that each span several slices."""
    rng = random.Random(0)
    positions = rng.sample(range(-(2**40), 2**40), 1500)
    return [
        (rng.choice([None, "k5", f"k{rng.randrange(200)}"]), p, p % 997)
        for p in positions
    ]


def sorted_groups(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_keep_first_keeps_whole_rows(spark):
    rows = [("a", 2, 7), ("a", 1, None), (None, 4, 1), (None, 3, 2)]
    deduped_df = keep_first(table(spark, SCHEMA, rows), ["key"], ["position"])
    assert collect_sorted(deduped_df) == [(None, 3, 2), ("a", 1, None)]
    assert collect_sorted(
        keep_first(deduped_df, ["key"], ["position"])
    ) == collect_sorted(deduped_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_attach_uses_null_safe_join(any_spark, skewed, how):
    names = {None: "unknown", "k5": "hot", "k7": "cold", "unused": "x"}
    lookup = table(any_spark, {"key": "string", "name": "string"}, names.items())
    expected = {
        "left": [(*row, names.get(row[0])) for row in skewed],
        "inner": [(*row, names[row[0]]) for row in skewed if row[0] in names],
        "semi": [row for row in skewed if row[0] in names],
        "anti": [row for row in skewed if row[0] not in names],
    }
    joined = joins.attach(table(any_spark, SCHEMA, skewed), lookup, ["key"], how)
    assert Counter(collect_sorted(joined)) == Counter(expected[how])


def test_attach_broadcasts_by_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_LIMIT_SETTING, "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for width, is_salted in ((10, False), (5000, True)):
        lookup = session.range(3).withColumn("text", F.repeat(F.lit("x"), width))
        joined = joins.attach(session.range(100), lookup, ["id"])
        assert ("_salt" in physical_plan(joined)) == is_salted


@pytest.mark.parametrize("payload", ["id", "'exact copy'"])
def test_salted_join_spreads_hot_key_across_partitions(spark_at_scale, payload):
    ids = spark_at_scale.range(40_000, numPartitions=40)
    skewed_df = ids.selectExpr(f"{payload} AS payload", "if(id < 36000, 0, id) AS key")
    lookup = spark_at_scale.range(40_000).selectExpr("id AS key", "-id AS name")
    sizes = partition_sizes(joins.salted_join(skewed_df, lookup, ["key"]))
    assert sum(sizes) == 40_000 and max(sizes) < 20_000


def test_forward_fill_crosses_slice_boundaries(any_spark, skewed):
    sparse_value = F.expr("if(pmod(position, 150) = 7, position, NULL)")
    df = table(any_spark, SCHEMA, skewed).withColumn("value", sparse_value)
    expected = []
    for group in sorted_groups(skewed).values():
        latest = None
        for key, position, _ in group:
            latest = position if position % 150 == 7 else latest
            expected.append((key, position, latest))
    filled = ordering.forward_fill(df, ["key"], ["position"], "value")
    assert Counter(collect_sorted(filled)) == Counter(expected)


def test_running_total_and_group_total(any_spark, skewed):
    df = table(any_spark, SCHEMA, skewed)
    totals = ordering.running_total(
        df, ["key"], ["position"], F.col("value"), "so_far", "total"
    )
    expected = [
        (*row, running_sum, sum(value for *_, value in group))
        for group in sorted_groups(skewed).values()
        for row, running_sum in zip(group, accumulate(value for *_, value in group))
    ]
    assert Counter(collect_sorted(totals)) == Counter(expected)


def test_number_rows_splits_large_group_across_partitions(spark_at_scale):
    numbered = ordering.number_rows(
        spark_at_scale.range(20_000), [], ["id"], "number", start=201
    )
    assert numbered.filter("number <> id + 201").isEmpty()
    assert len(partition_sizes(numbered.filter("number > 0"))) > 1


def test_with_neighbours_crosses_slice_boundaries(any_spark, skewed):
    df = ordering.with_neighbours(
        table(any_spark, SCHEMA, skewed), ["key"], ["position"], []
    )
    expected = []
    for group in sorted_groups(skewed).values():
        positions = [position for _, position, _ in group]
        expected += zip(
            positions,
            [positions[0]] * len(positions),
            [None, *positions],
            [*positions[1:], None],
        )
    actual = collect_sorted(
        df, "position", "first.position", "previous.position", "next.position"
    )
    assert actual == sorted(expected)


def test_lower_median_is_exact(any_spark, skewed):
    rng = random.Random(1)
    rows = skewed + [("large", 0, rng.randrange(10**9)) for _ in range(120_000)]
    medians = ordering.lower_median(
        table(any_spark, SCHEMA, [*rows, ("void", 0, None)]), ["key"], "value", "median"
    )
    groups = sorted_groups(rows).items()
    expected = {
        key: statistics.median_low(row[2] for row in group) for key, group in groups
    }
    assert as_dict(medians, "key", "median") == expected


def test_mode_imputation_ignores_nulls_and_breaks_ties_by_smallest_value(any_spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, 4),
        ("a", 3, None),
        ("b", 4, None),
        (None, 5, 9),
        (None, 6, None),
    ]
    df = table(any_spark, SCHEMA, rows)
    group_imputed_df = imputation.impute_group_mode(df, ["value"], ["key"])
    assert list(as_dict(group_imputed_df, "position", "value").values()) == [
        9,
        4,
        4,
        None,
        9,
        9,
    ]
    global_imputed_df = imputation.impute_global_mode(df, ["value"])
    assert list(as_dict(global_imputed_df, "position", "value").values()) == [
        9,
        4,
        9,
        9,
        9,
        9,
    ]


def test_null_profile_counts_nan_but_not_empty_strings(spark):
    df = table(
        spark, {"text": "string", "real": "double"}, [("", math.nan), (None, None)]
    )
    assert collect_sorted(profiling.null_profile(df)) == [("real", 2), ("text", 1)]


@pytest.mark.parametrize("population", [999, 1000, 70_000])
def test_sample_takes_first_rows_in_hash_order(spark, population):
    df = spark.range(population).selectExpr("string(id) AS key")
    sample_df = draw_sample(df, "key", lambda size: F.floor(size / 1000) * 200, seed=7)
    hashes = {
        str(n): hashlib.md5(f"7:{n}".encode()).hexdigest() for n in range(population)
    }
    expected = sorted(hashes, key=hashes.get)[: population // 1000 * 200]
    assert collect_sorted(sample_df, "draw", "key") == list(
        enumerate(expected, start=1)
    )


def test_describe_changes_reports_added_changed_removed_and_readded_rows(spark):
    rows = [(None, 1, None), (None, 2, None), (None, 3, 5), (None, 5, 5)]
    pairs = pair_consecutive_versions(
        table(spark, SCHEMA, rows), ["key"], "position", ["value"]
    )
    assert collect_sorted(
        describe_changes(pairs, ["value"]), "position", "change_type"
    ) == [
        (1, "added"),
        (3, "changed"),
        (4, "removed"),
        (5, "added"),
        (6, "removed"),
    ]


def test_renumber_contiguously_crosses_word_page_and_run_boundaries(any_spark):
    indexes = [*range(130), 191, 192, 4095, 4096, 4160, 2**40]
    rows = [
        (run, index, 0)
        for run in (None, "a", "b")
        for index in indexes
        if run or index % 3
    ]
    numbered = ordering.renumber_contiguously(
        table(any_spark, SCHEMA, rows[::-1]), "key", "position", "nth"
    )
    assert collect_sorted(numbered) == [
        (*row, row_num) for row_num, row in enumerate(rows, start=1)
    ]
