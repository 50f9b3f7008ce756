"""Tests for the current and legacy master business rules on handcrafted catalogs."""

import pytest

from masterloom import schemas
from masterloom.config import MasterRules
from masterloom.layout import MASTER
from masterloom.plans import legacy
from masterloom.plans.master import build_master
from masterloom.schemas import InputError
from masterloom.sources.crosswalk import load_crosswalk
from tests.support import as_dict, catalog, collect_sorted, table

CROSSWALK_ROW = ("01000001", "60", "62", "70", "71", "1001", None)
CROSSWALK_HEADER = ("code", "a", "b", "c", "d", "e", "f")
HTML_TEXT = "Film<sup>&reg;</sup>"
IMAGE_URL = "http://www.shop.example/images/small/prism-sm.jpg"


@pytest.fixture(scope="module")
def lookups(spark):
    items = [
        (1, "A", None, None),
        (2, "A", "1", "LATE"),
        (3, "B", "007", "EAR99"),
        (4, None, "9", "N"),
    ]
    crosswalk = table(spark, schemas.CROSSWALK, [CROSSWALK_HEADER, CROSSWALK_ROW])
    return table(spark, schemas.ITEM_MASTER, items), load_crosswalk(crosswalk)


@pytest.fixture(scope="module")
def rows(spark):
    return catalog(
        spark,
        {"partnum": "X", "level2": "Retired", "volumeprice": 0.0, "unspsccode": "41"},
        {
            "partnum": "A",
            "level2": "Posts",
            "level3": "Bulk &amp; Sets",
            "qtyamount": 10,
        },
        {"partnum": "A", "level2": "Posts", "level3": "Steel", "volumeprice": 0.0},
        {
            "partnum": "A",
            "level2": "Posts",
            "level3": "Steel",
            "volumeprice": 7.0,
            "eclass": "1",
        },
        {"partnum": "A", "level2": "Posts", "level3": "Steel", "volumeprice": 6.0},
        {"partnum": "B", "level2": "Posts", "volumeprice": None, "eclass": "01000001"},
        {
            "ptitle": HTML_TEXT,
            "units": "Roll",
            "productimage": IMAGE_URL,
            "eclass": "code",
        },
    )


@pytest.fixture(scope="module")
def master(rows, lookups):
    return {row.supplier_aid: row for row in build_master(rows, *lookups).collect()}


def column(master, name):
    return {article: row[name] for article, row in master.items()}


def test_rows_are_filtered_before_deduplication(master):
    assert column(master, "price") == {"A": 7.0, "B": None, None: 10.0}


def test_unsellable_rows_contribute_to_group_ids_imputation_and_keywords(master):
    assert column(master, "catalog_group_id") == {"A": 202, "B": 202, None: 203}
    assert column(master, "unspsc") == {"A": "41", "B": "41", None: "41"}
    keywords = {"A": "Posts, Bulk & Sets", "B": "Posts, Steel", None: "Steel"}
    assert column(master, "keyword") == keywords


def test_first_item_row_is_kept_and_null_codes_are_imputed_from_category(master):
    assert column(master, "eccn_fvalue") == {"A": "EAR99", "B": "EAR99", None: "N"}
    assert column(master, "commodity_group_id") == {"A": "007", "B": "007", None: "9"}


def test_unmapped_classes_keep_source_code_and_system_labels(master):
    assert column(master, "eclass_5_1_fvalue") == {
        "A": "1",
        "B": "01000001",
        None: "code",
    }
    assert column(master, "eclass_10_0_1_fvalue") == {
        "A": None,
        "B": "1001",
        None: None,
    }
    assert set(column(master, "eclass_10_0_1_system").values()) == {"ECLASS-10.0.1"}


def test_rules_are_configurable(rows, lookups):
    rules = MasterRules(
        manufacturer="Other",
        first_group_id=1,
        short_description_length=2,
        order_units={"ROLL": "RO"},
    )
    master_df = build_master(rows, *lookups, rules)
    assert master_df.dtypes == list(MASTER.items()) and len(MASTER) == 62
    columns = (
        "manufacturer_name",
        "catalog_group_id",
        "description_short",
        "order_unit",
    )
    assert collect_sorted(master_df.filter("supplier_aid IS NULL"), *columns) == [
        ("Other", 3, "Fi", "RO")
    ]


def test_input_error_lists_missing_columns(rows, lookups):
    items, crosswalk = lookups
    with pytest.raises(
        InputError, match="catalog lacks required columns: level4, keywords"
    ):
        build_master(rows.drop("keywords", "level4"), items, crosswalk)
    with pytest.raises(InputError, match="item master lacks required columns: eccn"):
        build_master(rows, items.drop("eccn"), crosswalk)


def test_crosswalk_is_validated(spark, lookups):
    assert collect_sorted(lookups[1].dropped) == [CROSSWALK_HEADER]
    duplicates_df = table(spark, schemas.CROSSWALK, [CROSSWALK_ROW] * 2)
    with pytest.raises(InputError, match="repeats the 5.1 code 01000001"):
        load_crosswalk(duplicates_df)
    with pytest.raises(InputError, match="lacks required columns: v7_0"):
        load_crosswalk(duplicates_df.drop("v7_0"))


def test_legacy_title_parsing_preserves_known_bugs(spark, lookups):
    expected = {
        "Post": ("C62", 1),
        "Post, Pack of 10 pcs": ("PK", 10),
        "Post, Pack of 1000 pcs": ("PK", 1000),
        "Post, Pack of 25": ("C62", 25),
        "Post, Pack\xa0of\xa025": ("C62", 25),
        "Post, Pack of 50": ("C62", 5),
        "Post, Pack of 200": ("C62", 20),
        "Post, Pack of 100": ("C62", 1),
        "Post, 25 Pack  steel": ("C62", 5),
        "Wipes, Package of 12": ("PK", 1),
        "Gel, 10 Packets": ("C62", 10),
        "Lens Pair": ("C62", 1),
        "Lens Pair , Pack of 4 sets": ("PR", 4),
    }
    catalog_df = catalog(
        spark, *({"partnum": t, "ptitle": t, "units": "Each"} for t in expected)
    )
    master_df = legacy.build_legacy_master(catalog_df, *lookups)
    packs = master_df.selectExpr(
        "supplier_aid", "struct(content_unit, pack_quantity) AS pack"
    )
    assert as_dict(packs, "supplier_aid", "pack") == expected


def test_legacy_diff_reports_legacy_and_current_values(rows, lookups):
    differences = legacy.diff_against_legacy(rows.fillna("Post", "ptitle"), *lookups)
    actual = collect_sorted(
        differences, "supplier_aid", "column_name", "legacy_value", "current_value"
    )
    assert [row for row in actual if not row[1].startswith("eclass")] == [
        (None, "description_long", HTML_TEXT, "Film"),
        (None, "description_short", HTML_TEXT, "Film"),
        (None, "image_large", "prilrg-lrg.jpg", "prism-lrg.jpg"),
        (
            None,
            "image_large_url",
            "http://www.shop.example/images/large/prilrg-lrg.jpg",
            "http://www.shop.example/images/large/prism-lrg.jpg",
        ),
        (None, "keyword", "nan, nan", "Steel"),
        (None, "unspsc", None, "41"),
        ("A", "keyword", "Posts, Bulk &amp; Sets", "Posts, Bulk & Sets"),
    ]
    assert (None, "eclass_6_0_fvalue", "a", None) in actual


def test_legacy_diff_reports_cells_that_fail_legacy_run(spark, lookups):
    untitled_df = catalog(spark, {"partnum": "Z", "level2": "Posts", "level3": "Steel"})
    differences = legacy.diff_against_legacy(untitled_df, *lookups)
    assert set(collect_sorted(differences, "legacy_value", "cause")) == {
        (None, legacy.LEGACY_RUN_FAILURE)
    }
    assert as_dict(differences, "column_name", "current_value") == {
        "content_unit": None,
        "pack_quantity": "1",
        "eccn_group_id": None,
        "eccn_fvalue": None,
        "commodity_group_id": None,
        "commodity_fvalue": None,
    }
