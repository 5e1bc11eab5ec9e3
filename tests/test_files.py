"""Saved pages, CSV snapshots and location files: odd files are read exactly and imported repeatably."""

import csv
import datetime as dt
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import rows_of
from pages import  ts

from staytables.queries import imports
from staytables.sources import files
from staytables.sources.tables import Tables


@pytest.fixture
def folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="staytables-test-"))


@pytest.fixture(scope="module")
def catalog(spark):
    """A small catalog, made up for the test, as the tables that the imports read."""
    root = tempfile.mkdtemp(prefix="staytables-test-")
    tables = {
        "locations": ([(1, "Harbor--X", "harbor"), (2, "Harbor-Old--X", "harbor_old"), (3, "Seven--X", "007")], "position int, slug string, location_alias string"),
        "search_filters": ([("", ""), ("super_hosts", "superhost=true")], "search_filter string, query string"),
        "amenity_vocabulary": ([(1, "Wifi", "wifi_bool"), (2, "Hair dryer", "hair_dryer_bool"), (3, "Dryer", "dryer_bool")], "position int, amenity string, column_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return Tables(spark, root)


def test_saved_pages_keep_every_character_and_report_what_does_not_match(spark, folder):
    texts = {"a b+c%.html": " x\r\n\ty\n\n", "é#1.html": "", "long.html": "ü" * 300_000, "stray.html": "no entry"}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    (folder / "broken.html").write_bytes(b"a\xffb")
    names = ["a b+c%.html", "é#1.html", "long.html", "broken.html", "gone.html"]
    manifest = spark.createDataFrame(
        [(i, "harbor", "", 1, f"u{i}", ts("2024-03-01"), name) for i, name in enumerate(names)],
        "page_id long, location_alias string, search_filter string, page_no int, page_url string, ds timestamp_ntz, file_name string",
    )
    reports = str(folder) + "-reports"
    pages = imports.import_saved_pages(spark, str(folder), manifest, reports)
    found = {r.page_id: r.html for r in pages.collect()}
    assert found == {0: texts["a b+c%.html"], 1: "", 2: texts["long.html"], 3: "a�b", 4: None}
    assert [r.search_filter for r in pages.collect()] == [""] * 5
    assert [r.file_name for r in spark.read.parquet(f"{reports}/missing_files").collect()] == ["gone.html"]
    assert [r.file_name for r in spark.read.parquet(f"{reports}/unlisted_files").collect()] == ["stray.html"]


def write_csv(path: Path, columns: str, rows: list[list]) -> None:
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, quoting=csv.QUOTE_NOTNULL).writerows([list(columns) if len(columns) < 9 else columns.split(), *rows])


def test_snapshot_columns_are_found_by_name_and_lines_numbered(spark, folder):
    write_csv(folder / "harbor_2023-07-01.csv", "bag", [[' He said "hi",\r\nleft ', "u1", None], ["", "u2", "g"], ["", "u2", "g"]])
    (folder / "harbor_2023-07-02.csv").write_text("")
    (folder / "harbor_2023-07-03.csv").write_bytes("﻿x,a\n1,u3\n\n2,u4\n".encode())
    rows = {(r.file_name[-6:-4], r.line_no): r for r in files.read_snapshot_files(spark, str(folder)).collect()}
    assert sorted(rows) == [("01", 1), ("01", 2), ("01", 3), ("03", 1), ("03", 2)]
    assert (rows["01", 1].a, rows["01", 1].b, rows["01", 1].g, rows["01", 1].h) == ("u1", ' He said "hi",\r\nleft ', None, None)
    assert rows["01", 2].b == "" and rows["03", 2].a == "u4" and rows["03", 2].room_info is None


def test_snapshot_import_replaces_a_search_and_keeps_the_others(spark, folder, catalog):
    card = ["https://example.com/rooms/5", "Loft - null - X", "Entire loft in A in B", "2 guests · 1 bed", "$1,250 / night", "Wifi·Hairdryer", None, None]
    write_csv(folder / "harbor_2023-07-01.csv", "abcdefgh", [card, card])
    write_csv(folder / "harbor_old_super_hosts_2023-07-01.csv", "abcdefgh", [card])
    listed = [*card[:3], None, card[4], None, None, None, "['Studio']", "['Wifi', 'Hair dryer']"]
    write_csv(folder / "harbor_super_hosts_2023-07-01.csv", "a b c d e f g h room_info basic_facilities", [listed])
    table = f"{folder}-table"
    rows = imports.import_snapshot_files(spark, str(folder), catalog, table)
    assert sorted((r.location_alias, r.search_filter) for r in rows.collect()) == [("harbor", ""), ("harbor", ""), ("harbor", "super_hosts"), ("harbor_old", "super_hosts")]
    for r in rows.collect():
        assert (r.price, r.location, r.ds.date(), r.ds_date) == (1250.0, "A in B", dt.date(2023, 7, 1), dt.date(2023, 7, 1))
        assert (r.wifi_bool, r.hair_dryer_bool, r.dryer_bool) == (True, True, False)
    before = rows_of(rows.collect())
    assert rows_of(imports.import_snapshot_files(spark, str(folder), catalog, table).collect()) == before

    again = Path(tempfile.mkdtemp(prefix="staytables-test-"))
    write_csv(again / "harbor_2023-07-01.csv", "abcdefgh", [["https://example.com/rooms/6", *card[1:]]])
    found = imports.import_snapshot_files(spark, str(again), catalog, table).collect()
    assert sorted(r.url[-1] for r in found if r.search_filter == "") == ["6"] and len(found) == 3


def test_location_files_with_other_columns_come_in_any_order(spark, folder, catalog):
    base = {"ds": ["2024-01-02 10:00:00.000001", "2024-01-03 10:00:00"], "search_filter": ["", "x"], "url": ["u1", "u1"], "price": [1.0, None]}
    pq.write_table(pa.table({**base, "wifi_bool": [True, None]}), folder / "007.parquet")
    pq.write_table(pa.table({"wifi_bool": [False, True], "dryer_bool": [True, True], **base}), folder / "st john's & é 5%.parquet")
    table = f"{folder}-table"
    for _ in range(2):
        found = imports.import_location_files(spark, str(folder), catalog, table).collect()
        assert sorted((r.location_alias, r.ds.day, r.wifi_bool, r.dryer_bool, r.hair_dryer_bool) for r in found) == [
            ("007", 2, True, False, False), ("007", 3, False, False, False),
            ("st john's & é 5%", 2, False, True, False), ("st john's & é 5%", 3, True, True, False),
        ]
        assert {r.ds.microsecond for r in found if r.ds.day == 2} == {1} and {r.search_filter for r in found} == {"", "x"}


def test_location_files_are_single_sorted_and_replaced(spark, folder):
    flags = ["wifi_bool"]
    rows = [(f"2024-01-{d:02d} 00:00:00.000000", a, d % 2 == 0) for a in ("007", "a b/c") for d in range(28, 0, -1)]
    frame = spark.createDataFrame(rows, "ds string, location_alias string, wifi_bool boolean").repartition(5)
    full = frame.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in files.stored_schema([]).fields if f.name != "ds"])
    target = folder / "out"
    files.write_location_files(full.where("location_alias = '007'"), str(target), flags)
    for _ in range(2):
        files.write_location_files(full.where("location_alias = '007'"), str(target), flags)
        found = pq.ParquetFile(target / "007.parquet").read()
        assert found.column_names == files.stored_schema(flags).fieldNames()
        assert found["ds"].to_pylist() == sorted(r[0] for r in rows if r[1] == "007")
    assert [p.name for p in target.iterdir() if not p.name.startswith(".")] == ["007.parquet"]
    assert [p.name for p in folder.iterdir()] == ["out"]


def test_flags_share_numbers_while_location_files_are_sorted(spark):
    flags = [f"f{i}_bool" for i in range(70)]
    rows = [tuple((None, False, True)[(i + shift) % 3] for i in range(70)) for shift in range(3)]
    table = spark.createDataFrame(rows, ", ".join(f"{flag} boolean" for flag in flags))
    packed = table.select(*files.pack_flags(flags))
    assert packed.dtypes == [("_flags0", "bigint"), ("_flags1", "bigint"), ("_flags2", "bigint")]
    assert [tuple(r) for r in packed.select(*files.unpack_flags(flags)).collect()] == rows
