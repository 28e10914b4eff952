"""Tests for CSV ingestion. All file contents, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.csv_text import split_fields, unquote
from tallyhouse.sources import csv_splits
from tallyhouse.sources.csv_records import CsvRecords
from tallyhouse.sources.discovery import discover_files, filter_sales_files
from tallyhouse.sources.ingest import NULL_TOKENS, read_files
from tests.builders import march_date, table, write_files

NON_NULL_VALUES = [" n/a", "none", "nan", "#N/A", "Null", " "]
FILES = {
    "reordered": "\N{BYTE ORDER MARK}region,order_id\r\nEast,a\r\n\r\n \t\nWest,b",
    "quoted": 'order_id,"product_name"\na,"1,5"" pan\n\n lid"\nb,back\\slash\nc,12" pan\n',
    "nulls": "order_id,qty\n"
    + "".join(f'{x},"{x}"\n' for x in [*NULL_TOKENS, *NON_NULL_VALUES]),
    "drift": "qty,Region,qty,channel,source_file,Region\n1,North,2,web,fake.csv,South\n3\n",
    "empty": "",
    "blank": "\n \n",
    "header": "order_id,qty\n",
    "wide": "order_id,qty\na,1\nb,2,\nc\n",
    "unclosed": 'order_id,qty\na,1\nb,"2\nc,3\n',
    "late_arrivals/_[a] {b}*+ 5%é": "order_id\na\n",
}
FILE_NAME = "sales_2025-03-04.csv"


@pytest.fixture(scope="module")
def ingest(spark, tmp_path_factory):
    files = {f"{folder}/{FILE_NAME}": text for folder, text in FILES.items()}
    folder = write_files(tmp_path_factory.mktemp("ingest") / "drop [1]+é", files)
    return read_files(discover_files(spark, folder), folder)


@pytest.fixture(scope="module")
def rows(ingest):
    """Return the ingested rows grouped by folder and sorted by row number."""
    sorted_rows = sorted(
        ingest.rows().collect(), key=lambda row: row.row_number_in_file
    )
    return {
        folder: [
            row for row in sorted_rows if row.source_path == f"{folder}/{FILE_NAME}"
        ]
        for folder in FILES
    }


def test_maps_fields_by_file_header_and_skips_blank_lines(rows):
    actual = [
        (r.row_number_in_file, r.order_id, r.region, r.qty) for r in rows["reordered"]
    ]
    assert actual == [(1, "a", "East", None), (2, "b", "West", None)]


def test_quoted_fields_can_contain_commas_quotes_and_newlines(rows):
    actual = [(row.row_number_in_file, row.product_name) for row in rows["quoted"]]
    assert actual == [(1, '1,5" pan\n\n lid'), (2, "back\\slash"), (3, '12" pan')]


def test_only_exact_null_tokens_parse_as_null_regardless_of_quoting(rows):
    expected = [None] * len(NULL_TOKENS) + NON_NULL_VALUES
    assert [row.order_id for row in rows["nulls"]] == expected
    assert [row.qty for row in rows["nulls"]] == expected


def test_unknown_columns_are_kept_without_shadowing_known_ones(rows):
    full_row, short_row = rows["drift"]
    assert (full_row.qty, full_row.region, full_row.channel, full_row.source_file) == (
        "1",
        None,
        "web",
        FILE_NAME,
    )
    assert full_row.other_columns == {"Region": "North", "source_file": "fake.csv"}
    assert (short_row.qty, short_row.channel) == ("3", None)


def test_rows_include_source_metadata(ingest, rows):
    (row,) = rows["late_arrivals/_[a] {b}*+ 5%é"]
    assert (row.business_date, row.is_late_arrival) == (march_date(4), True)
    assert row.ingested_at == ingest.ingested_at
    assert ingest.rows().schema.simpleString() == schemas.INGESTED_ROWS.simpleString()


def test_malformed_file_is_reported_and_yields_no_rows(ingest, rows):
    status_columns = [
        "read_status",
        "failed",
        "header_fields",
        "records",
        "short_records",
        "wide_records",
    ]
    files = ingest.files.select("file_path", *status_columns).collect()
    status = {file.file_path.rpartition("/")[0]: file[1:] for file in files}
    assert status["empty"] == status["blank"] == ("empty", True, 0, 0, 0, 0)
    assert status["header"] == ("header_only", False, 2, 0, 0, 0)
    assert status["wide"] == ("too_wide", True, 2, 3, 1, 1)
    assert status["drift"] == ("ok", False, 6, 2, 1, 0)
    assert status["unclosed"][:2] == ("unclosed_quote", True)
    assert rows["wide"] == rows["unclosed"] == []


def test_folder_without_sales_files_yields_no_rows(spark, tmp_path):
    folder = write_files(tmp_path, {"notes.txt": "hello"})
    assert read_files(discover_files(spark, folder), folder).rows().count() == 0


def test_folder_names_can_contain_uri_reserved_characters(spark, tmp_path):
    path = f"export 02:00 #1;a=b&c/{FILE_NAME}"
    folder = write_files(tmp_path, {path: "order_id\na\n"})
    (row,) = read_files(discover_files(spark, folder), folder).rows().collect()
    assert (row.source_path, row.order_id) == (path, "a")


def test_very_long_and_very_wide_records_are_not_truncated(spark, tmp_path):
    long_name = 'a "quoted", line\n' * 30_000
    escaped_name = long_name.replace('"', '""')
    files = {
        f"long/{FILE_NAME}": f'product_name,qty\n"{escaped_name}",1\n',
        f"wide/{FILE_NAME}": "qty\n" + '"1",' * 50_000,
    }
    ingest = read_files(
        discover_files(spark, write_files(tmp_path, files)), str(tmp_path)
    )
    assert ingest.rows().select("product_name", "qty").collect() == [(long_name, "1")]
    assert ingest.files.filter("failed").first().read_status == "too_wide"


def test_non_utf8_file_fails_without_affecting_other_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {f"{shop}/{FILE_NAME}": "region\nSüd\n" for shop in ("new", "old")}
    )
    (tmp_path / "old" / FILE_NAME).write_text(
        'region\nNord\n"Süd\n"\n', encoding="latin-1"
    )
    ingest = read_files(discover_files(spark, folder), folder)
    status = dict(ingest.files.select("file_path", "read_status").collect())
    assert status == {f"new/{FILE_NAME}": "ok", f"old/{FILE_NAME}": "not_utf8"}
    assert [row.region for row in ingest.rows().collect()] == ["Süd"]


def test_unreadable_file_fails_without_affecting_other_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {f"good: [1]/{FILE_NAME}": "qty\n1\n", f"folder/{FILE_NAME}/x": ""}
    )
    (tmp_path / "loop").mkdir()
    (tmp_path / "loop" / FILE_NAME).symlink_to(FILE_NAME)
    statuses = {
        "folder": "unreadable",
        "good: [1]": "ok",
        "loop": "gone",
        "nowhere": "gone",
    }
    listing_df = table(
        spark,
        schemas.FILE_LISTING,
        [{"file_path": f"{subdir}/{FILE_NAME}"} for subdir in statuses],
    )
    ingest = read_files(filter_sales_files(listing_df), folder)
    actual = [file.read_status for file in ingest.files.orderBy("file_path").collect()]
    assert actual == list(statuses.values())
    assert [row.qty for row in ingest.rows().collect()] == ["1"]


def test_changed_file_raises_instead_of_using_stale_header(spark, tmp_path):
    folder = write_files(tmp_path, {FILE_NAME: "qty\n1\n"})
    ingest = read_files(discover_files(spark, folder), folder)
    write_files(tmp_path, {FILE_NAME: "region\nEast\n"})
    with pytest.raises(PythonException, match="has changed"):
        ingest.rows().collect()


def test_detects_headers_and_failures_across_split_boundaries(
    spark, tmp_path, split_csv_every
):
    files = {
        f"a/{FILE_NAME}": "\n" * 40
        + 'qty,"a long\nand broken\nname",order_id\n1,x,a\n2,y,b\n',
        f"b/{FILE_NAME}": "order_id\n" + "a\n" * 30 + '"b\n' + "c\n" * 30,
        f"c/{FILE_NAME}": "order_id\n" + "a\n" * 30 + '"' + "b\n" * 30 + '",\n',
    }
    split_csv_every(16)
    ingest = read_files(
        discover_files(spark, write_files(tmp_path, files)), str(tmp_path)
    )
    statuses = [
        file.read_status for file in ingest.files.orderBy("file_path").collect()
    ]
    assert statuses == ["ok", "unclosed_quote", "too_wide"]
    rows_df = ingest.rows().select(
        "row_number_in_file", "order_id", F.explode("other_columns")
    )
    column_name = "a long\nand broken\nname"
    assert sorted(rows_df.collect()) == [
        (1, "a", column_name, "x"),
        (2, "b", column_name, "y"),
    ]


@pytest.mark.parametrize(
    ("split_bytes", "block_bytes"),
    [(23, 999), (150, 999), (400, 30), (10**6, 1), (10**6, 10**6)],
)
def test_records_match_python_csv_reader_across_split_boundaries(
    spark, tmp_path, monkeypatch, split_csv_every, split_bytes, block_bytes
):
    rng = random.Random(split_bytes)
    fields = [
        "",
        "x",
        "é🌿",
        '5" pan',
        '""',
        '"a,b"',
        '"a""\n""b"',
        '"\n\n\n"',
        '"a"tail',
        '",\n,"',
    ]
    fields.append('"' + "a long, long text\n" * 6 + '"')
    file_contents = {
        name: "".join(
            f"{n},{','.join(rng.choices(fields, k=3))}\n\n" for n in range(25)
        )
        for name in ("one.csv", "two.csv")
    }
    split_csv_every(split_bytes)
    monkeypatch.setattr(csv_splits, "BLOCK_BYTES", block_bytes)
    files_df = table(
        spark, schemas.FILE_LISTING, [{"file_path": name} for name in file_contents]
    )
    records = CsvRecords.survey(files_df, write_files(tmp_path, file_contents))
    assert (
        records.splits.count()
        >= sum(map(len, file_contents.values())) / split_bytes / 2
    )
    fields = F.transform(split_fields(F.col("text")), unquote)
    actual = (
        records.rows(files_df, "file_path")
        .select("file_path", "record_number", fields)
        .collect()
    )
    expected = [
        (name, record_number, record)
        for name, text in file_contents.items()
        for record_number, record in enumerate(
            filter(None, csv.reader(io.StringIO(text)))
        )
    ]
    assert sorted(map(tuple, actual)) == expected
    widths = (
        records.splits.select(F.inline("widths"))
        .groupBy("width")
        .sum("count")
        .collect()
    )
    assert widths == [(4, len(expected))]
