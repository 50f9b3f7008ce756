"""Generate small input tables that cover the edge cases their schemas allow.

All values are synthetic, including the corrupted text. They are drawn from small pools, so ties,
duplicates and nulls are common, and the data is skewed: one part number has a third of all rows.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from masterloom.schemas import CATALOG_FIELDS, ECLASS_TARGETS

HOT_PART_NUMBER = "HOT-1"
EDGE_CASE_PART_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "--",
    "p1",
    "P1 ",
    "P-1",
    "P1.",
    "Ü7",
    "𝛽2",
    "a/b#c+",
    "42",
]
EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.0,
    0.004,
    -3.0,
    0.125,
    1.015,
    8.345,
    1e9,
]
COMMON_PRICES = [1.0, 10.0, 10.0, 10.5, 100.0]
TITLES = [
    None,
    "",
    " \t\u00a0",
    "Post",
    "Post, Pack of 25",
    "Post, PACK\u00a0 OF 0",
    "Gel, 10 Packets, Pack of 99999999999",
    "Lens Pair, Pack of 4",
    "Repair kit, Backpack of 3",
    "épair 5Packé",
    "Pack of ５",
    "Film<sup>&reg;</sup>/ tape <SUP>x</SUP> &amp; <sup",
    'Clamp, 1/4" \\ "wide"\r\nsecond line',
    "𝛽" * 80,
    "𝛽" * 80 + " left",
    "𝛽" * 80 + " right",
    "e\u0301" * 3000 + " 6 pack",
]
IMAGE_BASE = "http://www.shop.example/images/small/"
EDGE_CASE_IMAGES = [
    None,
    "",
    f"{IMAGE_BASE}noimage-sm.jpg",
    f"{IMAGE_BASE}prism_sm.PNG",
    f"{IMAGE_BASE}a-sm.jpg\n",
    f"{IMAGE_BASE}a-sm.JPEG?v=2",
    "https://cdn.example/small/small/b-sm.jpg",
]
CODES = [f"0{n:07d}" for n in range(40)]
MALFORMED_CODES = [None, "", "1234567", "00000001\n", "０0000001", "ECLASS5_1"]
VALUE_POOLS = {
    "ptitle": TITLES,
    "units": [None, "", "Each", "each", "Each ", "METER", "c62", "Roll", "Maß", "a\rb"],
    "level2": [
        None,
        "",
        "Posts",
        "Posts",
        "Posts",
        "posts",
        "R&amp;amp;D " * 6,
        "\uffee",
        "𝛽",
    ],
    "level3": [None, None, "", "Steel", "Brass", " Brass", "\uffee", "𝛽"],
    "level4": [None, "", "A", "B"],
    "productweight": [None, math.nan, 0.5],
    "unspsccode": [None, *CODES[:3], *MALFORMED_CODES],
    "eclass": [*CODES, *MALFORMED_CODES],
    "keywords": [None, "", "a; b"],
}
RUN_DATE = datetime(2025, 7, 1)

# Delivery ID, run time, currency label and row count. Covers tied timestamps, a missing month,
# a month with no euro delivery, an empty file, and files with a single unsellable row.
DELIVERIES = [
    (9, datetime(2024, 12, 31, 23, 59, 59, 999999), "Euro", 90),
    (3, datetime(2025, 1, 1), "Euro", 90),
    (-4, datetime(2025, 1, 1), "Euro", 72),
    (5, datetime(2025, 1, 2, 8), "Dollar", 90),
    (0, datetime(2025, 1, 2, 9), "Krona", 90),
    (6, datetime(2025, 3, 9, 2, 30), "Dollar", 71),
    (7, datetime(2025, 3, 9, 14), "GBPound", 90),
    (8, datetime(2025, 4, 1), "Euro", 90),
    (10, datetime(2025, 4, 2), "Euro", 1),
    (11, datetime(2025, 5, 1), "Euro", 90),
    (12, datetime(2025, 5, 1), "Dollar", 1),
    (13, datetime(2025, 5, 2), "Krona", 90),
    (14, datetime(2025, 5, 3), "Krona", 0),
    (2**40, RUN_DATE, "Euro", 90),
    (15, RUN_DATE + timedelta(days=2), "Euro", 90),
]
UNKNOWN_DELIVERY = (99, None, "Dollar", 20)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    catalog = _assign_row_positions(
        rng, [_random_catalog_row(rng, 9000) for _ in range(7000)]
    )
    history = _assign_row_positions(rng, list(_generate_history(rng)))
    return {
        "price_catalog": catalog,
        "item_master": _assign_row_positions(
            rng, [_random_item(rng, 9000) for _ in range(6000)]
        ),
        "eclass_crosswalk": [
            _random_crosswalk_row(rng, code)
            for code in CODES[:34] + MALFORMED_CODES[1:]
        ],
        "catalog_deliveries": [delivery[:2] for delivery in DELIVERIES],
        "catalog_history": history,
        "catalog_edits": _with_duplicates(
            rng, [_random_edit(rng, n, catalog) for n in range(400)]
        ),
        "shop_prices": _with_duplicates(
            rng, [_random_reading(rng, n) for n in range(6000)]
        ),
        "buyer_unit_names": [
            ("007", "C62", "PK"),
            ("007", "PK", "box"),
            ("007", "PR", None),
            ("", "", "blank"),
            ("a/b=c ü", "MTR", ""),
        ],
        "sheet_lines": list(_generate_sheet_lines(rng)),
    }


def _random_part_number(rng: random.Random, key_cardinality: int) -> str | None:
    common = f"P{rng.randrange(40)}"
    rare = f"P{rng.randrange(key_cardinality)}"
    choices = [HOT_PART_NUMBER, rng.choice(EDGE_CASE_PART_NUMBERS), common, rare]
    return rng.choices(choices, weights=[33, 4, 8, 55])[0]


def _random_price(rng: random.Random) -> float | None:
    return rng.choice(EDGE_CASE_PRICES if rng.random() < 0.25 else COMMON_PRICES)


def _random_catalog_row(
    rng: random.Random, key_cardinality: int, currency_label: str = "Euro"
) -> dict:
    image_url = f"{IMAGE_BASE}{rng.randrange(3000)}-sm.jpg"
    return {
        **{name: rng.choice(pool) for name, pool in VALUE_POOLS.items()},
        "partnum": _random_part_number(rng, key_cardinality),
        "qtyamount": rng.choice(
            [*[1] * 14, None, 0, -1, 2**31 - 1, rng.randrange(2, 500)]
        ),
        "volumeprice": _random_price(rng),
        "curr": rng.choice([currency_label] * 8 + [None, "dollar", "Euro "]),
        "productimage": (
            rng.choice(EDGE_CASE_IMAGES) if rng.random() < 0.1 else image_url
        ),
        "pagelink": rng.choice(
            [None, "", image_url, *[f" page {rng.randrange(1500)} "] * 5]
        ),
    }


def _random_item(rng: random.Random, key_cardinality: int) -> dict:
    return {
        "item_number": _random_part_number(rng, key_cardinality),
        "commodity": rng.choice(
            [None, "", "01234567", "1234567", "0123.4567", "76543210"]
        ),
        "eccn": rng.choice([*[None] * 9, "", "NCL00", "ncl00 ", "8K417"]),
    }


def _random_crosswalk_row(rng: random.Random, code: str) -> tuple:
    shared_codes = (f"{rng.randrange(60):08d}" for _ in ECLASS_TARGETS)
    return code, *(
        rng.choice([None, "12", shared_code, *[code] * 9])
        for shared_code in shared_codes
    )


def _generate_history(rng: random.Random):
    for delivery_id, _, currency_label, row_count in [*DELIVERIES, UNKNOWN_DELIVERY]:
        unsellable_overrides = (
            {"volumeprice": 0.0, "curr": currency_label} if row_count == 1 else {}
        )
        for _ in range(row_count):
            yield {
                "delivery_id": delivery_id,
                **_random_catalog_row(rng, 40, currency_label),
                **unsellable_overrides,
            }


def _random_edit(rng: random.Random, edit_id: int, catalog: list[dict]) -> dict:
    is_delete = rng.random() < 0.3
    min_src_row = min(row["src_row"] for row in catalog[:: rng.randrange(1, 9)])
    return {
        "edit_id": edit_id,
        "edited_at": RUN_DATE + timedelta(hours=rng.randrange(3)),
        "is_delete": is_delete,
        "src_row": rng.choice(
            [min_src_row, rng.choice(catalog[:90])["src_row"], rng.randrange(30)]
        ),
        **({} if is_delete else _random_catalog_row(rng, 9000)),
    }


def _random_reading(rng: random.Random, reading_id: int) -> dict:
    base_time = rng.choice(DELIVERIES)[1] if rng.random() < 0.3 else RUN_DATE
    delay = timedelta(hours=rng.randrange(99))
    offset = rng.choice([timedelta(microseconds=-1), timedelta(), delay])
    return {
        "reading_id": reading_id,
        "partnum": _random_part_number(rng, 9000),
        "currency": rng.choice([*["EUR"] * 8, "USD", "GBP", "SEK", "eur", None]),
        "observed_price": _random_price(rng),
        "observed_at": base_time + offset,
    }


def _generate_sheet_lines(rng: random.Random):
    headers = [name.upper() for name in CATALOG_FIELDS]
    shuffled_headers = rng.sample([*headers, "Remark, internal"], k=len(headers) + 1)
    item_headers = ["Site", "Item Number", "Commodity", "ECCN "]
    files = {
        "catalog/b.csv": _generate_sheet(rng, headers),
        "catalog/B.csv": _generate_sheet(
            rng, [f" {name} " for name in shuffled_headers], "\ufeff", csv.QUOTE_ALL
        ),
        "catalog/𝛽.csv": _generate_sheet(rng, [*headers, "PTITLE"], "\ufeff"),
        "catalog/\uffee.csv": _generate_sheet(rng, shuffled_headers),
        "catalog/lower.csv": _generate_sheet(rng, ["partnum", *headers[1:-1]]),
        "catalog/broken.csv": _generate_sheet(rng, headers, '"'),
        "catalog/bare.csv": [",".join(headers)],
        "items/a.csv": ['a "broken banner', *_generate_sheet(rng, item_headers)],
        "items/b.csv": [
            "",
            *_generate_sheet(rng, item_headers[::-1], quoting=csv.QUOTE_ALL),
        ],
        "items/no banner.csv": _generate_sheet(rng, item_headers),
        "items/banner only.csv": ["Item list"],
        "catalogs/other.csv": _generate_sheet(rng, headers),
    }
    for name, lines in files.items():
        yield from (
            (name, line_no, line) for line_no, line in enumerate(lines, start=1)
        )
    yield "catalog/headless.csv", 2**40, "a,b"


def _generate_sheet(
    rng: random.Random,
    headers: list[str],
    header_prefix: str = "",
    quoting=csv.QUOTE_MINIMAL,
):
    def to_csv_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [header_prefix + to_csv_line(headers)]
    for _ in range(80):
        row = {**_random_catalog_row(rng, 60), **_random_item(rng, 60)}
        line = to_csv_line(
            [row.pop(h.strip().lower().replace(" ", "_"), "x,y") for h in headers]
        )
        decimal_comma_line = line.replace(",0.5,", ',"0,5",')
        malformed_lines = [
            "",
            " ",
            line + ",",
            line + '"',
            '"' + line,
            line[:-9],
            decimal_comma_line,
        ]
        lines.append(rng.choice(malformed_lines) if rng.random() < 0.15 else line)
    return lines


def _assign_row_positions(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign ``src_row`` values that have gaps, exceed 32 bits and don't follow storage order."""
    positions = rng.sample(range(-(2**34), 2**40), len(rows))
    return [{**row, "src_row": position} for row, position in zip(rows, positions)]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
