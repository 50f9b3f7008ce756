"""Tests for filtering by a key set that exceeds the broadcast limit."""

from masterloom.operators.joins import filter_by_keys
from tests.support import session_with_broadcast_limit, recorded_work, collect_sorted


def test_filter_by_keys_shuffles_few_unmatched_rows(spark):
    df = session_with_broadcast_limit(spark, 20_000).range(50_000)
    df = df.selectExpr("id", "string(nullif(id, 0)) AS key")
    with recorded_work(spark) as stages:
        actual = collect_sorted(
            filter_by_keys(df, df.filter("id % 50 = 0").select("key"), ["key"]), "id"
        )
    assert actual == [(n,) for n in range(0, 50_000, 50)]
    assert max(max(stage.shuffled, stage.written) for stage in stages) < 3 * len(actual)


def test_filter_by_keys_matches_int_keys_to_bigint_column(spark):
    session = session_with_broadcast_limit(spark, 1000)
    keys_df = session.range(100).selectExpr("int(id) AS id")
    assert collect_sorted(filter_by_keys(session.range(500), keys_df, ["id"])) == [
        (n,) for n in range(100)
    ]
