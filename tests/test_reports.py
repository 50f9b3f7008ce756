"""Tests for reports against hand-computed results, covering ties, nulls and boundary values."""

import gzip
from datetime import datetime

import pytest

from masterloom.config import AuditRules
from masterloom.queries import get_available_queries
from masterloom.sinks.sheet import read_sheet
from tests.support import make_offers, collect_sorted, write_tables


def at(month, day, hour=0):
    return datetime(2025, month, day, hour)


def make_deliveries(*deliveries):
    """Build the delivery and history tables from ``(run_at, *rows)`` tuples, with IDs from 1."""
    numbered = list(enumerate(deliveries, start=1))
    rows = [
        {"delivery_id": n, **row} for n, (_, *records) in numbered for row in records
    ]
    return {
        "catalog_deliveries": [(n, run_at) for n, (run_at, *_) in numbered],
        "catalog_history": make_offers(*rows),
    }


def make_priced_rows(curr="Euro", **prices):
    return [
        {"partnum": name, "volumeprice": price, "curr": curr}
        for name, price in prices.items()
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, options=None, **tables):
        return get_available_queries()[name](
            spark, write_tables(tmp_path / "in", **tables), **options or {}
        )

    return run_query


def test_reading_is_audited_against_price_effective_at_its_timestamp(run):
    deliveries = make_deliveries(
        (at(3, 1, 8), *make_priced_rows(A=1.0)),
        (at(3, 1, 12), *make_priced_rows(A=2.0)),
        (at(3, 1, 12), *make_priced_rows(A=3.0, B=None)),
        (at(7, 1), *make_priced_rows(A=4.0)),
    )
    readings = [
        (1, "A", "EUR", 1.0, at(3, 1, 7)),
        (2, "A", "EUR", 1.004, at(3, 1, 8)),
        (2, "A", "EUR", 1.004, at(3, 1, 8)),
        (3, "A", "EUR", 2.0, at(3, 1, 12)),
        (4, "B", "EUR", 2.0, at(6, 30)),
        (5, None, "EUR", 2.0, at(6, 30)),
        (6, "A", None, 3.0, at(6, 30)),
        (7, "A", "EUR", 5.0, at(7, 1)),
    ]
    tables = {
        "price_catalog": make_offers(*make_priced_rows(A=5.0)),
        "shop_prices": readings,
        **deliveries,
    }
    assert collect_sorted(run("audit_against_price_in_force", **tables)) == [
        (1, None, None, None, "no_version"),
        (2, 1, at(3, 1, 8), 1.0, "match"),
        (3, 3, at(3, 1, 12), 3.0, "mismatch"),
        (4, 3, at(3, 1, 12), None, "missing"),
        (5, 3, at(3, 1, 12), None, "not_listed"),
        (6, None, None, None, "no_version"),
        (7, None, at(7, 1), 5.0, "match"),
    ]


def test_mismatch_episode_ends_only_on_matching_reading(run):
    observations = [
        (7.0, at(6, 30)),
        (8.0, at(7, 1)),
        (None, at(7, 2)),
        (9.0, at(7, 3)),
    ]
    observations += [(10.004, at(7, 4)), (8.0, at(7, 4))]
    readings = [(n, "A", "EUR", *reading) for n, reading in enumerate(observations)]
    catalog = make_offers({"partnum": "A"})
    episodes = run(
        "price_mismatch_episodes", price_catalog=catalog, shop_prices=readings * 2
    )
    assert collect_sorted(episodes) == [
        ("A", 1, at(7, 1), at(7, 3), 2, at(7, 4)),
        ("A", 2, at(7, 4), at(7, 4), 1, None),
    ]


def test_price_validity_spans_missing_month_but_ends_when_article_is_absent(run):
    deliveries = make_deliveries(
        (at(1, 1), *make_priced_rows(A=1.0, B=None, C=5.0)),
        (at(3, 1), *make_priced_rows(A=9.0)),
        (at(3, 2), *make_priced_rows(A=1.0, B=None)),
        (at(4, 1), *make_priced_rows(A=2.0, B=None, C=5.0)),
    )
    assert collect_sorted(
        run("price_validity_history", **deliveries).drop("currency")
    ) == [
        ("A", "2025-01", "2025-04", 1.0, 2),
        ("A", "2025-04", None, 2.0, 1),
        ("B", "2025-01", None, None, 3),
        ("C", "2025-01", "2025-03", 5.0, 1),
        ("C", "2025-04", None, 5.0, 1),
    ]


def test_quality_gate_passes_delivery_exactly_at_thresholds(run):
    def make_rows(num_rows, num_nulls):
        return [{"level3": None if n < num_nulls else "Posts"} for n in range(num_rows)]

    deliveries = make_deliveries(
        (at(1, 1), *make_rows(10, 2)),
        (at(3, 1), *make_rows(8, 0)),
        (at(3, 2), *make_rows(7, 0)),
        (at(3, 3), *make_rows(10, 3)),
        (at(3, 4), *make_rows(100, 31)),
    )
    assert collect_sorted(run("delivery_quality_gate", **deliveries)) == [
        (1, None, 10, 0, 2, False, False, True),
        (2, 1, 8, 0, 0, False, False, True),
        (3, 1, 7, 0, 0, True, False, False),
        (4, 1, 10, 0, 3, False, False, True),
        (5, 1, 100, 0, 31, False, True, False),
    ]


def test_conversion_rate_exactly_five_percent_from_lower_median_is_not_outlier(run):
    usd_prices = {
        "A": 94.0,
        "B": 95.0,
        "C": 100.0,
        "D": 101.0,
        "E": 105.0,
        "F": 106.0,
        "G": -1.0,
    }
    deliveries = make_deliveries(
        (at(1, 1), *make_priced_rows(**dict.fromkeys(usd_prices, 100.0))),
        (at(1, 1), *make_priced_rows("Dollar", **usd_prices)),
        (at(2, 1), *make_priced_rows("Dollar", A=1.0, B=50.0)),
    )
    assert collect_sorted(run("cross_currency_outliers", **deliveries)) == [
        ("2025-01", "USD", "A", 94.0, 100.0, 0.94, 1.0),
        ("2025-01", "USD", "F", 106.0, 100.0, 1.06, 1.0),
    ]


def test_backtest_recovers_held_out_code_only_if_it_remains_group_mode(run):
    groups = {
        "first wins tie": "AAB",
        "second loses tie": "ABB",
        "even": "AABB",
        None: "A",
    }
    codes = [
        (level2, code) for level2, group_codes in groups.items() for code in group_codes
    ]
    articles = [
        {"partnum": str(n), "level2": level2} for n, (level2, _) in enumerate(codes)
    ]
    items = [(n, str(n), None, code) for n, (_, code) in enumerate(codes)]
    result = run(
        "trade_code_fill_backtest",
        price_catalog=make_offers(*articles),
        item_master=items,
    )
    assert collect_sorted(result) == [
        ("eccn", None, 1, 0, 0.0),
        ("eccn", "even", 4, 0, 0.0),
        ("eccn", "first wins tie", 3, 2, 2 / 3),
        ("eccn", "second loses tie", 3, 0, 0.0),
    ]


def test_mismatch_is_assigned_first_applicable_cause(run):
    catalog = make_offers(
        *make_priced_rows(A=10.0, B=10.0, C=10.0, D=10.0),
        {"partnum": "A", "qtyamount": 5, "volumeprice": 1.0},
        {"partnum": "A", "volumeprice": 1.004},
        {"partnum": "B", "qtyamount": 5, "volumeprice": 1.0},
        {"partnum": "D", "qtyamount": 0, "volumeprice": 0.01},
    )
    shop_prices = {"A": 1.0, "B": 1.0, "C": 1000.0, "D": 0.01}
    readings = [
        (ord(name), name, "EUR", price, at(7, 1)) for name, price in shop_prices.items()
    ]
    causes_df = run(
        "explain_price_mismatches", price_catalog=catalog, shop_prices=readings
    )
    assert collect_sorted(causes_df) == [
        ("A", 10.0, 1.0, "duplicate_row", 6),
        ("B", 10.0, 1.0, "bulk_tier", 7),
        ("C", 10.0, 1000.0, "decimal_shift", None),
        ("D", 10.0, 0.01, "unexplained", None),
    ]


def test_stable_group_ids_are_ordered_by_run_time_then_delivery_id(run):
    deliveries = make_deliveries(
        (at(2, 1), {"level2": "Posts"}, {"level2": None}),
        (at(1, 1), {"level2": None, "qtyamount": 9}),
        (at(1, 1), {"level2": "posts"}),
    )
    deliveries["catalog_history"].append(
        {"src_row": 0, "delivery_id": 9, "level2": "Unknown"}
    )
    assert collect_sorted(run("stable_group_ids", **deliveries)) == [
        (1, None, 202, 201),
        (1, "Posts", 201, 203),
        (2, None, 201, 201),
        (3, "posts", 201, 202),
    ]


def test_audit_writes_worklist(run, spark, root):
    options = {"root": root, "audit_rules": AuditRules(one_in=1, shop_url="shop/")}
    catalog = make_offers(*make_priced_rows(A=10.0))
    readings = [(1, "A", "EUR", 11.0, at(7, 1))]
    summary_df = run(
        "audit_prices", options, price_catalog=catalog, shop_prices=readings
    )
    assert collect_sorted(summary_df) == [(1, 1, "A", False)]
    worklist = spark.read.parquet(f"{root}/reports/audit_worklist")
    assert collect_sorted(worklist) == [(1, "A", 10.0, "shop/A", 11.0, "mismatch")]


def test_load_crosswalk_reports_dropped_rows(run, spark, root):
    rows = [("v5_1", "v6_0"), ("01234567", "123"), (None, "01234567")]
    loaded = run("load_crosswalk", {"root": root}, eclass_crosswalk=rows)
    assert collect_sorted(loaded, "v5_1", "missing_targets", "malformed_targets") == [
        ("01234567", 5, 1)
    ]
    dropped = spark.read.parquet(f"{root}/reports/dropped_crosswalk_rows")
    assert collect_sorted(dropped, "v5_1", "v6_0") == [
        (None, "01234567"),
        ("v5_1", "v6_0"),
    ]
