"""Regression tests for the physical plan properties required at scale."""

import re

import pytest

from masterloom.operators.articles import get_sellable_articles
from masterloom.operators.joins import salted_join
from masterloom.queries import articles, audits, catalog, versions
from masterloom.sources.tables import Tables
from masterloom.streaming.catalog import CatalogEditsJob
from masterloom.streaming.trade_codes import TradeCodesJob
from masterloom.workspace import stage
from tests.support import physical_plan, recorded_work


@pytest.fixture(scope="module")
def measuring(spark):
    """Return a session that mimics large tables: only the library's size checks trigger broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, sample_dir
):
    plan = physical_plan(articles.sellable_articles(spark, sample_dir))
    assert shuffle_keys(plan) == ["article_key"]
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*, 1, Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(articles.article_descriptions(spark, sample_dir))
    assert scanned_columns(plan) == [
        {"src_row", "partnum", "ptitle", "qtyamount", "volumeprice"}
    ]
    assert re.search(r"PushedFilters: \[.*\(qtyamount,1\)", plan)


def test_reconciliation_reuses_deduplication_shuffles(spark_at_scale, sample_dir):
    plan = physical_plan(audits.reconcile_all_prices(spark_at_scale, sample_dir))
    assert "SortMergeJoin" in plan and shuffle_keys(plan) == ["article_key"] * 2


def test_profiling_queries_use_single_scan(spark, sample_dir):
    for query in (catalog.catalog_null_profile, catalog.approx_frequent_values):
        assert len(scanned_columns(physical_plan(query(spark, sample_dir)))) == 1


def test_chained_salted_joins_do_not_recompute_upstream_joins(spark_at_scale):
    df = stage(spark_at_scale.range(1000).selectExpr("id % 7 AS key")).rows
    with recorded_work(spark_at_scale) as stages:
        for num_keys in (6, 5, 4):
            df = salted_join(
                df, spark_at_scale.range(num_keys).toDF("key"), ["key"], "inner"
            )
        assert df.count() == 572
    assert [metrics.scanned for metrics in stages].count(1000) == 2


def test_audit_shuffles_only_readings_for_sampled_articles(measuring, sample_dir):
    with recorded_work(measuring) as stages:
        sample_size = len(audits.audit_worklist(measuring, sample_dir).collect())
    num_readings = Tables(measuring, sample_dir).readings.count()
    (scan,) = (metrics for metrics in stages if metrics.scanned == num_readings)
    assert 0 < scan.shuffled <= sample_size


@pytest.mark.parametrize(
    "query", [versions.pending_catalog_changes, versions.redelivery_impact]
)
def test_delivery_filter_is_pushed_down_to_history_scan(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*(In|EqualTo)\(delivery_id", plan)


@pytest.mark.parametrize("source", ["edits", "items"])
def test_small_batch_does_not_shuffle_stored_table(measuring, sample_dir, root, source):
    tables = Tables(measuring, sample_dir)
    if source == "edits":
        job = CatalogEditsJob(tables.catalog, root)
        predicate = "partnum <> 'CUSTOM-1'"
    else:
        job = TradeCodesJob(get_sellable_articles(tables.catalog), root)
        predicate = "item_number <> 'CUSTOM-1'"
    batch = stage(getattr(tables, source).filter(predicate).limit(10)).rows
    with recorded_work(measuring) as stages:
        job.process(batch, 1)
    assert 0 < sum(metrics.shuffled + metrics.written for metrics in stages) < 500
