"""Tests for file readers: row order, banner rows, quoting and input validation."""

import csv
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from masterloom import schemas
from masterloom.plans.uploads import ingest_sheets, recover_export
from masterloom.schemas import InputError
from masterloom.sources import files
from masterloom.sources.sheets import CATALOG_SHEET_LAYOUT, ITEM_SHEET_LAYOUT
from masterloom.sources.tables import read_table
from tests.support import make_arrow_table, recorded_work, collect_sorted

HEADERS = [column.header for column in CATALOG_SHEET_LAYOUT.columns]


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits even small test files into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.maxPartitionNum", "12")
    return session


def write_sheet(path, headers, rows, encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as csv_file:
        writer = csv.DictWriter(csv_file, headers)
        writer.writeheader()
        writer.writerows(rows)


def test_csv_catalog_preserves_order_across_files_and_partitions(splitting, tmp_path):
    titles = [
        f' "{n}",\n\nsecond line ' if n % 7 == 0 else f"Post {n}" for n in range(300)
    ]
    rows = [{"PARTNUM": f"{n:05d}", "PTITLE": title} for n, title in enumerate(titles)]
    write_sheet(tmp_path / "b.csv", HEADERS[::-1], rows[200:])
    write_sheet(tmp_path / "a.csv", HEADERS, rows[:200], encoding="utf-8-sig")
    catalog_df = files.read_catalog(splitting, str(tmp_path), "csv")
    assert catalog_df.dtypes == list(schemas.CATALOG.items())
    actual = collect_sorted(catalog_df, "src_row", "partnum", "ptitle")
    assert [row[1:] for row in actual] == [tuple(row.values()) for row in rows]
    assert len({row[0] for row in actual}) == 300


def test_csv_item_master_skips_banner_rows(spark, tmp_path):
    (tmp_path / "i.csv").write_text(
        'All "sites\n\nECCN ,Site,Commodity,Item Number\nN,x,007,A\n'
    )
    items_df = files.read_item_master(spark, str(tmp_path), "csv", skip_rows=2)
    assert collect_sorted(items_df) == [(1, "A", "007", "N")]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("", "holds no lines"),
        ("Items\rItem Number,Commodity,ECCN\rA,1,N\r", "without a line feed"),
        ("Items\nItem Number,Commodity\nA,1\n", "lacks required columns: ECCN"),
        ("Items\nItem Number,Commodity,ECCN\nA,1,N\nB,1\n", "unreadable at line 4"),
    ],
)
def test_rejects_empty_or_malformed_csv(spark, tmp_path, text, message):
    (tmp_path / "i.csv").write_text(text)
    with pytest.raises(InputError, match=message):
        files.read_item_master(spark, str(tmp_path), "csv")


def test_preserves_valid_lines_between_stray_quotes(spark, tmp_path, root):
    # The malformed lines are synthetic test data.
    csv_path = tmp_path / "i.csv"
    csv_path.write_text(
        'Items\nItem Number,Commodity,ECCN\n1/4",1,N\nB,2,N\n1/2",3,N\nC,4\n'
    )
    ingested = ingest_sheets(
        files.read_records(spark, str(csv_path), ITEM_SHEET_LAYOUT),
        ITEM_SHEET_LAYOUT,
        root,
    )
    assert collect_sorted(ingested.rows, "line_no", "item_number") == [(4, "B")]
    assert collect_sorted(ingested.quarantine, "line_no", "reason") == [
        (3, "broken_quoting"),
        (5, "broken_quoting"),
        (6, "wrong_field_count"),
    ]
    assert collect_sorted(ingested.receipts, "accepted", "data_lines", "bad_lines") == [
        (True, 4, 3)
    ]
    assert spark.read.parquet(f"{root}/ingested/items/status=quarantined").count() == 3


def parse_sequentially(lines):
    """Parse lines in order and return (line number, text) for each record or malformed line."""
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
    record_pattern = re.compile(
        rf"{field_pattern},{field_pattern},{field_pattern}(?=\n|\Z)"
    )
    records, line_index = [], 0
    while line_index < len(lines):
        match = record_pattern.match("\n".join(lines[line_index:]))
        records.append((line_index + 3, match[0] if match else lines[line_index]))
        line_index += 1 + records[-1][1].count("\n")
    return records


def read_item_records(spark, path, *lines):
    path.write_bytes(
        "\n".join(["Items", "Item Number,Commodity,ECCN", *lines, ""]).encode()
    )
    records_df = files.read_records(spark, str(path), ITEM_SHEET_LAYOUT)
    return collect_sorted(records_df.filter("line_no > 2"), "line_no", "line_text")


def test_stray_or_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    # The malformed lines are synthetic test data.
    stray = '1/4",1,N'
    unclosed = 'X,"cut'
    valid = '"two\r\nlines, ""quoted""",1,N'
    records = [
        stray,
        valid,
        valid,
        unclosed,
        "B,2,N",
        valid,
        stray,
        valid,
        unclosed,
        "C,3,N",
    ]
    actual = read_item_records(
        spark, tmp_path / "i.csv", *(f"{text}\r" for text in records)
    )
    assert [text for _, text in actual] == records


def test_multiline_record_has_no_line_limit(splitting, tmp_path):
    long_record = '"' + "A,1,N\n" * 10_000 + '",2,N'
    actual = read_item_records(splitting, tmp_path / "i.csv", long_record, "B,3,N")
    assert actual == [(3, long_record), (10_004, "B,3,N")]


def test_parallel_read_matches_sequential_parser(splitting, tmp_path):
    # Some of these synthetic lines are ambiguous: they close one record but could also open the next.
    choices = [
        "a,b,c",
        'a,"b',
        '",c',
        '"',
        'x","y',
        ',",',
        'a,b,"',
        '""',
        "",
        'b"',
        '"a",b,c',
    ]
    lines = random.Random(5).choices(choices, k=1500) + [',",'] * 7
    assert read_item_records(
        splitting, tmp_path / "i.csv", *lines
    ) == parse_sequentially(lines)


def test_parquet_without_src_row_is_ordered_by_file_and_row(spark, tmp_path):
    for file_stem, part_numbers in (("2", "yb"), ("1", "zam")):
        arrow_table = make_arrow_table(
            schemas.CATALOG_FIELDS, [{"partnum": partnum} for partnum in part_numbers]
        )
        pq.write_table(arrow_table, tmp_path / f"{file_stem}.parquet", row_group_size=2)
    catalog_df = files.read_catalog(spark, str(tmp_path))
    assert collect_sorted(catalog_df, "src_row", "partnum") == list(
        enumerate("zamyb", start=1)
    )


def test_read_table_validates_schema_and_converts_nan_to_null(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    pq.write_table(
        make_arrow_table({"PRICE": "double", "extra": "int"}, [(math.nan, 1)]), path
    )
    assert read_table(spark, path, {"price": "double"}).first().asDict() == {
        "price": None
    }
    with pytest.raises(InputError, match="lacks required columns: partnum"):
        read_table(spark, path, {"partnum": "string"})


def test_export_recovery_avoids_extra_shuffle_of_valid_lines(spark, tmp_path, root):
    # The malformed line is synthetic test data.
    lines = [f'"P,{n}",1,N' for n in range(5000)]
    lines[1020], lines[2043] = '"two\nlines",1,N', 'X,"cut'
    csv_path = tmp_path / "i.csv"
    csv_path.write_text("\n".join(["Items", "Item Number,Commodity,ECCN", *lines, ""]))
    with recorded_work(spark) as stages:
        recovered_df = recover_export(spark, str(csv_path), ITEM_SHEET_LAYOUT, root)
        actual = collect_sorted(recovered_df, "position", "item_number", "broken_line")
    expected = [(n + 1, f"P,{n}", None) for n in range(5000)]
    expected[1020], expected[2043] = (1021, "two\nlines", None), (2044, None, 'X,"cut')
    assert actual == expected
    assert sum(stage.shuffled for stage in stages) < 1.5 * len(lines)
