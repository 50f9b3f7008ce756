"""Test that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from masterloom.queries import audits, catalog
from tests.support import run_sql_definition, collect_sorted


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    groups = defaultdict(
        list, {(True, None): run_sql_definition(data_dir, "catalog_rows")}
    )
    for row in groups[True, None]:
        groups[False, row["level2"]].append(row)
    estimates = catalog.approx_catalog_cardinalities(spark, data_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(groups))
    for estimate in estimates:
        rows = groups[estimate[:2]]
        assert estimate.row_count == len(rows)
        for column, name in catalog.COUNTED_COLUMNS.items():
            exact = len({row[column] for row in rows} - {None})
            assert estimate[name] == pytest.approx(exact, rel=0.05)


def test_frequent_values_respect_one_percent_threshold_within_tolerance(
    spark, data_dir
):
    rows = run_sql_definition(data_dir, "catalog_rows")
    estimates = catalog.approx_frequent_values(spark, data_dir).collect()
    for column in catalog.KEY_COLUMNS:
        counts = Counter(row[column] for row in rows if row[column] is not None)
        total = counts.total()
        reported = {
            row.frequent_value: row for row in estimates if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= total / 100
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= total / 200 and row.non_null_rows == total
            assert abs(row.estimated_rows - counts[value]) <= total / 200


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    prices_by_category = defaultdict(list)
    for row in run_sql_definition(data_dir, "articles"):
        if row["price"] is not None:
            prices_by_category[row["level2"]].append(row["price"])
    quantiles = collect_sorted(catalog.approx_price_quantiles(spark, data_dir))
    assert len(quantiles) == len(prices_by_category) * len(catalog.PRICE_PERCENTILES)
    for category, percentile, row_count, price in quantiles:
        sorted_prices = sorted(prices_by_category[category])
        assert row_count == len(sorted_prices) and price in sorted_prices
        assert (
            bisect_left(sorted_prices, price) <= (percentile + 1) * row_count / 100 + 1
        )
        assert (
            bisect_right(sorted_prices, price) >= (percentile - 1) * row_count / 100 - 1
        )


def test_error_rate_is_within_tolerance_and_exact_for_small_inputs(spark, data_dir):
    status_counts = Counter(
        row["status"] for row in run_sql_definition(data_dir, "reconcile_all_prices")
    )
    total = status_counts.total()
    tolerance = 0.025 if total > 10_000 else 1e-12
    assert collect_sorted(audits.estimate_price_error_rate(spark, data_dir)) == [
        (
            status,
            total,
            min(total, 10_000),
            (
                pytest.approx(status_counts[status] / total, abs=tolerance)
                if total
                else None
            ),
        )
        for status in ("match", "mismatch", "missing")
    ]
