"""Test column functions against manually verified cases."""

import csv
import io
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from masterloom.functions import (
    identifiers,
    media,
    prices,
    records,
    text,
    units,
    versions,
)
from tests.support import table


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_column(column_fn, values, dtype="string"):
        df = table(spark, {"value": dtype}, [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate_column


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(column_fn, cases, dtype="string"):
        assert dict(zip(cases, evaluate(column_fn, cases, dtype))) == cases

    return assert_cases


def test_content_unit_and_pack_quantity(check):
    cases = {
        None: ("C62", 1),
        "Post": ("C62", 1),
        "Post, Pack of 50": ("PK", 50),
        "Post, pAcK  oF 1000 pcs": ("PK", 1000),
        "Wipes, Package of 12": ("PK", 12),
        "Gel, 10 Packets": ("PK", 10),
        "Gel, 48Pack": ("PK", 48),
        "2 Packs, Pack of 10": ("PK", 10),
        "Pack of 0": ("PK", 0),
        "3 Packs, Pack of 2147483648": ("PK", 3),
        "Lens Pair": ("PR", 1),
        "Lens Pair , Pack of 4 sets": ("PR", 4),
        "Repair kit, Paired": ("C62", 1),
        "Backpack of 3 Pockets, M6 Pack": ("C62", 1),
        "Ø5 Pack": ("PK", 5),
    }
    check(
        lambda c: F.struct(units.content_unit(c, F.lit("C62")), units.pack_quantity(c)),
        cases,
    )


def test_order_unit_and_alias(check):
    cases = {
        None: (None, None),
        "each": ("C62", "PCE"),
        "c62": ("C62", "PCE"),
        "Meter": ("MTR", "MTR"),
        "Each ": ("EACH ", "EACH "),
        "Stück": ("STÜCK", "STÜCK"),
    }
    check(
        lambda c: F.struct(
            units.order_unit(c), units.map_unit_alias(units.order_unit(c))
        ),
        cases,
    )


def test_recode_does_not_chain_mappings(check):
    check(
        lambda c: units.recode(c, {"a": "b", "b": "c"}), {"a": "b", "b": "c", "c": "c"}
    )
    check(lambda c: units.recode(c, {}), {"a": "a"})


def test_title_markup_is_stripped(check):
    cases = {
        None: None,
        "": "",
        " plain ": "plain",
        "Film<sup>&reg;</sup> tape": "Film tape",
        '4 mm<sup style="font-size:6pt;">2</sup>/s': "4 mm 2 s",
        "a\xa0b\r\n\tc  d": "a b c d",
        "<SUP>x</SUP> &amp; y": "<SUP>x</SUP> &amp; y",
    }
    check(text.strip_title_markup, cases)


def test_truncation_counts_code_points(check):
    check(lambda c: text.description(c, 80), {"𝛽" * 81: "𝛽" * 80})
    check(text.description, {"x" * 9000: "x" * 9000})
    check(text.cap_keyword, {"𝛽" * 51: "𝛽" * 50})


def test_keyword_skips_nulls_and_decodes_once(check):
    cases = {None: "Steel", "A &amp; B": "A & B, Steel", "&amp;amp;": "&amp;, Steel"}
    check(
        lambda c: text.decode_ampersand(text.join_category_levels(c, F.lit("Steel"))),
        cases,
    )


def test_large_image_url_replaces_only_size_markers(check):
    cases = {
        None: None,
        "h/small/prism-sm.jpg": "h/large/prism-lrg.jpg",
        "h/small/smallbore_sm.PNG": "h/large/smallbore_lrg.PNG",
        "h/prism.jpg": "h/prism.jpg",
        "h/a-sm.jpg?v=2": "h/a-sm.jpg?v=2",
        "h/a-sm.jpg\n": "h/a-sm.jpg\n",
    }
    check(media.large_image_url, cases)


def test_url_helpers(check):
    check(
        lambda c: media.extract_media_file_name(c, "h.x/"),
        {"h.x/a.jpg": "a.jpg", "h-x/a": "h-x/a"},
    )
    check(media.is_jpeg, {"a.JPEG?x.png": True, "a.png?x.jpg": False, "ajpg": False})
    check(
        lambda c: media.build_product_check_url(c, "h?p="),
        {"A/B +": "h?p=A/B +", None: None},
    )


def test_round_price_uses_floating_point_half_even_rounding(check):
    cases = {
        0.125: 0.12,
        1.015: 1.01,
        8.345: 8.35,
        0.004: 0.0,
        math.nan: None,
        None: None,
    }
    check(prices.round_price, cases, "double")


def test_price_status_with_and_without_tolerance(check):
    exact_cases = {1.0: "match", 1.01: "mismatch", None: "missing"}
    check(lambda c: prices.price_status(F.lit(1.0), c), exact_cases, "double")
    tolerance_cases = {1.01: "match", 0.99: "match", 1.02: "mismatch"}
    check(
        lambda c: prices.price_status(F.lit(1.0), c, tolerance=0.01),
        tolerance_cases,
        "double",
    )


def test_article_keys_are_non_null_and_distinct(evaluate):
    keys = evaluate(identifiers.article_key, [None, "", ".", " ", "a", "a.", "A"])
    assert None not in keys and len(set(keys)) == 7


def test_identifier_normalization_and_validation(check):
    check(identifiers.match_key, {" ab-1/m ": "AB1M", "ß": ""})
    eight_digit_cases = {
        "01234567": True,
        "1234567": False,
        "01234567\n": False,
        None: False,
    }
    check(identifiers.is_eight_digits, eight_digit_cases)
    trade_code_cases = {"123.4567": "01234567", "ncl00 ": "NCL00", " ": None}
    check(identifiers.standard_trade_code, trade_code_cases)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (["Euro", "Euro", "Dollar"], "USD"),
        (["GBPound", "Euro", None], "EUR"),
        (["GBPound", "dollar"], "GBP"),
        (["Yen"], "SEK"),
        ([], "SEK"),
    ],
)
def test_file_currency_uses_highest_priority_label(evaluate, labels, expected):
    assert evaluate(versions.file_currency, labels) == [expected]


def test_version_labels(check):
    cases = {datetime(2024, 12, 31, 23, 59): ("2024-12", "DEC 2024", "2024USD-DEC")}
    labels = versions.build_version_labels(F.col("value"), F.lit("USD"))
    check(lambda _: F.struct(*labels.values()), cases, "timestamp_ntz")


def test_split_record_returns_null_for_malformed_quoting(evaluate):
    # These malformed records are synthetic.
    malformed = ['"open', 'a,b"c', '"a"b', ' "a"', '"a""']
    assert evaluate(records.split_record, malformed) == [None] * len(malformed)


def test_split_record_handles_large_records(evaluate):
    line = '"' + 'x""' * 100_000 + '"' + ",y" * 20_000
    assert evaluate(records.split_record, [line]) == [['x"' * 100_000] + ["y"] * 20_000]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' ,"\\\na𝛽', max_size=6), min_size=1, max_size=5), max_size=20
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_records_round_trip(evaluate, rows, quoting):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(records.split_record, map(to_csv_record, rows)) == rows
