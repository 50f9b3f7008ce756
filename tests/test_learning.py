"""Tests for model quality on holdout articles and handling of edge cases and missing data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path
from shutil import copyfile

import pytest

from masterloom.learning.codes import predict_commodity_codes
from masterloom.queries import proposals
from tests.support import (
    session_with_broadcast_limit,
    run_sql_definition,
    make_offers,
    recorded_work,
    collect_sorted,
    write_tables,
)


def collect_holdout_rows(predictions):
    return [row for row in predictions.collect() if row.subset == "holdout"]


def quality(spark, root, model):
    return spark.read.parquet(f"{root}/reports/{model}_quality").collect()


def test_catalog_class_accuracy_beats_group_mode_baseline(spark, sample_dir, root):
    rows = collect_holdout_rows(
        proposals.learn_catalog_classes(spark, sample_dir, root)
    )
    reports = quality(spark, root, "catalog_classes")
    assert len(reports) == 3
    for report in reports:
        column_rows = [row for row in rows if row.column_name == report.column_name]
        matches = [row.actual == row.predicted for row in column_rows]
        assert report.accuracy == pytest.approx(statistics.mean(matches))
        assert report.accuracy > max(0.85, report.group_mode_accuracy)


def test_commodity_code_accuracy_exceeds_threshold(spark, sample_dir):
    rows = collect_holdout_rows(proposals.learn_commodity_codes(spark, sample_dir))
    assert statistics.mean(row.actual == row.predicted for row in rows) > 0.85


def test_export_control_risk_auc_exceeds_threshold(spark, sample_dir, root):
    rows = collect_holdout_rows(
        proposals.learn_export_control_risk(spark, sample_dir, root)
    )
    negatives = sorted(row.risk for row in rows if not row.controlled)
    auc = statistics.mean(
        (bisect_left(negatives, row.risk) + bisect_right(negatives, row.risk))
        / 2
        / len(negatives)
        for row in rows
        if row.controlled
    )
    assert auc > 0.93 and all(0 <= row.risk <= 1 for row in rows)
    assert quality(spark, root, "export_control_risk") == [
        (len(rows), pytest.approx(auc))
    ]


def test_expected_price_median_log_error_is_below_threshold(spark, sample_dir, root):
    rows = collect_holdout_rows(
        proposals.learn_expected_prices(spark, sample_dir, root)
    )
    error = statistics.median(
        abs(math.log(row.expected_price / row.price)) for row in rows
    )
    assert error < 0.25
    assert quality(spark, root, "expected_prices") == [
        (len(rows), pytest.approx(error, abs=0.01))
    ]


def test_proposals_cover_expected_articles_for_any_partitioning(
    spark, spark_at_scale, awkward_dir
):
    actual = collect_sorted(proposals.learn_commodity_codes(spark, awkward_dir))
    assert actual == collect_sorted(
        proposals.learn_commodity_codes(spark_at_scale, awkward_dir)
    )
    expected, training_labels = set(), set()
    for row in run_sql_definition(awkward_dir, "coded_articles"):
        if row["commodity"] is None:
            expected.add((row["partnum"], "unlabelled", None))
        elif row["src_row"] % 5 == 0:
            expected.add((row["partnum"], "holdout", row["commodity"]))
        else:
            training_labels.add(row["commodity"])
    assert {row[:3] for row in actual} == expected and len(actual) == len(expected)
    assert {row[3] for row in actual} <= training_labels


def test_expected_prices_are_valid_for_any_partitioning(
    spark, spark_at_scale, awkward_dir
):
    prices, prices_at_scale = (
        [
            row[-1]
            for row in collect_sorted(
                proposals.learn_expected_prices(session, awkward_dir)
            )
        ]
        for session in (spark, spark_at_scale)
    )
    assert len(prices) == len(run_sql_definition(awkward_dir, "articles"))
    assert all(0 < price < math.inf for price in prices)
    assert prices == pytest.approx(prices_at_scale, rel=1e-7)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    articles = [{"partnum": "T", "src_row": 1, "volumeprice": 2.0}]
    articles += [
        {"partnum": f"H{n}", "src_row": 5 * n, "ptitle": "Secret Post"}
        for n in range(9)
    ]
    items = [
        (0, "T", "taught", "NCL00"),
        *((n + 1, f"H{n}", "secret", "8K417") for n in range(9)),
    ]
    data_dir = write_tables(
        tmp_path, price_catalog=make_offers(*articles), item_master=items
    )
    codes = collect_holdout_rows(proposals.learn_commodity_codes(spark, data_dir))
    assert {row.predicted for row in codes} == {"taught"}
    risks = collect_holdout_rows(proposals.learn_export_control_risk(spark, data_dir))
    assert all(row.risk < 0.5 for row in risks)
    prices = collect_holdout_rows(proposals.learn_expected_prices(spark, data_dir))
    assert [row.expected_price for row in prices] == pytest.approx([2.0] * 9)


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, price_catalog=make_offers({"partnum": "A", "volumeprice": None})
    )
    unlabelled = ("A", "unlabelled", None)
    assert collect_sorted(proposals.learn_commodity_codes(spark, data_dir)) == [
        (*unlabelled, None)
    ]
    assert collect_sorted(proposals.learn_export_control_risk(spark, data_dir)) == [
        (*unlabelled, 0.5)
    ]
    assert collect_sorted(proposals.learn_expected_prices(spark, data_dir)) == [
        (*unlabelled, None)
    ]
    assert proposals.flag_suspect_trade_codes(spark, data_dir).isEmpty()


def test_flags_injected_code_errors_but_not_formatting_differences(spark, tmp_path):
    products = [
        ("Steel Post", "07318150", "NCL00"),
        ("Laser Diode", "85414100", "6K255"),
    ]
    articles = [{"partnum": f"P{n}", "ptitle": products[n % 2][0]} for n in range(200)]
    items = [(n, f"P{n}", *products[n % 2][1:]) for n in range(200)]
    items[0] = (0, "P0", "85414100", "NCL00")
    items[1] = (1, "P1", "85414100", "NCL00")
    items[2] = (2, "P2", "731.8150", "ncl00 ")
    items[4] = (4, "P4", "07318150", "9Z999")
    # Unlike the other posts, every article in this small product line is export-controlled.
    articles += [
        {"partnum": f"P{n}", "ptitle": f"Sealed Steel Post, {n}"}
        for n in range(200, 210)
    ]
    items += [(n, f"P{n}", "07318150", "7P234") for n in range(200, 210)]
    data_dir = write_tables(
        tmp_path, price_catalog=make_offers(*articles), item_master=items
    )
    assert collect_sorted(
        proposals.flag_suspect_trade_codes(spark, data_dir).drop("probability")
    ) == [
        ("commodity", 1, "P0", "85414100", "07318150", False),
        ("eccn", 1, "P1", "NCL00", "6K255", True),
        ("eccn", 2, "P4", "9Z999", "NCL00", False),
    ]


def test_detects_injected_code_errors_in_sample_catalog(spark, sample_dir, tmp_path):
    products = defaultdict(list)
    for article in sorted(
        run_sql_definition(sample_dir, "coded_articles"), key=lambda a: a["src_row"]
    ):
        if article["ptitle"] and article["commodity"] and article["eccn"]:
            products[article["level3"], article["ptitle"].split(",")[0]].append(article)

    # Use each product's modal codes as ground truth, then randomly relabel about 5% of articles.
    kinds, truth = ("commodity", "eccn"), {}
    for group in (articles for articles in products.values() if len(articles) >= 4):
        modes = [
            Counter(article[kind] for article in group).most_common(1)[0][0]
            for kind in kinds
        ]
        truth.update({article["partnum"]: modes for article in group})
    rng = random.Random(1)
    code_pool = list(truth.values())
    noisy_codes = {
        n: rng.choice(code_pool) if rng.random() < 0.05 else truth[n] for n in truth
    }
    injected = {
        (kinds[i], n) for n in truth for i in (0, 1) if noisy_codes[n][i] != truth[n][i]
    }

    items = [
        (src_row, partnum, *codes)
        for src_row, (partnum, codes) in enumerate(noisy_codes.items())
    ]
    data_dir = write_tables(tmp_path, item_master=items)
    copyfile(
        Path(sample_dir, "price_catalog.parquet"),
        Path(data_dir, "price_catalog.parquet"),
    )
    flags = set(
        collect_sorted(
            proposals.flag_suspect_trade_codes(spark, data_dir), "code_kind", "partnum"
        )
    )
    assert len(flags & injected) > 0.95 * len(flags) and len(
        flags & injected
    ) > 0.8 * len(injected)


def test_frequent_tokens_are_not_shuffled_when_rules_exceed_broadcast_limit(spark):
    session = session_with_broadcast_limit(spark, 20_000)
    articles_df = session.range(8000).selectExpr(
        "id AS src_row",
        "string(id) AS partnum",
        "if(id % 2 = 0, 'Long Round Sealed Steel Post', 'Tiny Red Pulsed Laser Diode') AS ptitle",
        "'Parts' AS level2",
        "if(id < 200, string(id % 50), NULL) AS level3",
        "string(id % 2) AS commodity",
    )
    with recorded_work(spark) as stages:
        actual = collect_sorted(
            predict_commodity_codes(articles_df).predictions, "src_row", "predicted"
        )
    assert actual == [(n, str(n % 2)) for n in range(0, 8000, 5)]
    assert (
        max(max(stage.shuffled, stage.written) for stage in stages)
        <= articles_df.count()
    )
