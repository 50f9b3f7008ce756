"""Tests that a monthly run avoids unnecessary per-row and per-cell work."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from masterloom.layout import MASTER
from masterloom.queries import articles
from masterloom.sinks.versions import Version, VersionStore
from tests.support import (
    as_dict,
    make_offers,
    recorded_work,
    collect_sorted,
    table,
    write_tables,
)


def column_chunks(data_dir):
    footers = [pq.read_metadata(path) for path in data_dir.rglob("*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    return [
        row_group.column(n)
        for row_group in row_groups
        for n in range(row_group.num_columns)
    ]


def test_filters_on_stored_master_return_all_matching_rows(spark, root):
    rows = [
        {"supplier_aid": "A", "price": 2.0},
        {"supplier_aid": "B", "keyword": "Posts"},
    ]
    store = VersionStore(spark, root)
    store.publish(
        table(spark, MASTER, rows), Version("2025-01", "EUR", datetime(2025, 1, 1))
    )
    for condition in (
        "price IS NULL",
        "keyword = 'Posts'",
        "supplier_aid > 'A' AND keyword > ''",
    ):
        assert collect_sorted(store.read().filter(condition), "supplier_aid") == [
            ("B",)
        ]


def test_article_keywords_shuffles_sellable_rows_only_once(spark, tmp_path):
    rows = make_offers(
        {"partnum": "P0", "level2": "Bulk", "qtyamount": 10},
        {"partnum": "P1", "level2": "Withheld", "volumeprice": 0.0},
        {"partnum": "P2", "qtyamount": None},
        *({"partnum": f"P{n}", "level2": "Posts"} for n in range(100)),
        {"partnum": "P3", "level2": "Later", "qtyamount": 10},
    )
    data_dir = write_tables(tmp_path, price_catalog=rows)
    with recorded_work(spark) as stages:
        actual = as_dict(
            articles.article_keywords(spark, data_dir), "partnum", "keyword"
        )
    unsellable_keywords = {"P0": "Bulk", "P1": "Withheld", "P2": ""}
    assert actual == {f"P{n}": "Posts" for n in range(100)} | unsellable_keywords
    assert sum(stage.shuffled for stage in stages) < 1.2 * len(rows)
