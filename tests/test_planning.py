"""Search planning: banners, page counts, next-page URLs and missing pages."""

import datetime as dt

import pytest
from pages import card_html, page_html, pages_frame, ts
from pyspark.sql import functions as F

from staytables.plans import planning as P


@pytest.mark.parametrize(
    "banner,pages",
    [
        ("281 – 300 of 300+ places to stay", 15),
        ("1 – 20 of 41 places to stay", 3),
        ("1 – 20 of 40 places to stay", 2),
        ("1 – 20 of 20 places to stay", 1),
        ("0 – 0 of 0 places to stay", 0),
        ("1 – 20 of 200+ places to stay", 1),
        ("1 – 20 of 1,200 places to stay", 1),
        ("No results", 1),
        (None, 1),
    ],
)
def test_page_counts(spark, banner, pages):
    df = spark.createDataFrame([(1, banner)], "page_id bigint, banner_text string")
    assert P.page_counts(df).first()["n_pages"] == pages


def test_result_counts(spark):
    df = spark.createDataFrame(
        [(1, "281 – 300 of 300+ places to stay"), (2, "1 – 20 of 41 places to stay"), (3, "1 – 20 of 1,024 places to stay"),
         (4, "No results"), (5, None)],
        "page_id bigint, banner_text string",
    )
    got = {r[0]: tuple(r[1:]) for r in P.result_counts(df).collect()}
    assert got[1] == (281, 300, 300, True)
    assert got[2] == (1, 20, 41, False)
    assert got[3] == (1, 20, None, None)
    assert got[4] == (None, None, None, None) and got[5] == (None, None, None, None)


def test_page_urls(spark):
    df = spark.createDataFrame(
        [(1, "https://www.example.com/s/X/homes", 3), (2, "https://www.example.com/s/X/homes?superhost=true", 15),
         (3, "https://www.example.com/s/X/homes", 1), (4, "https://www.example.com/s/X/homes", 0)],
        "page_id bigint, page_url string, n_pages int",
    )
    rows = P.page_urls(df).collect()
    one = sorted((r.page_no, r.items_offset, r.page_url) for r in rows if r.page_id == 1)
    assert one == [
        (2, 20, "https://www.example.com/s/X/homes?items_offset=20"),
        (3, 40, "https://www.example.com/s/X/homes?items_offset=40"),
    ]
    two = sorted(r.page_no for r in rows if r.page_id == 2)
    assert two == list(range(2, 16))
    assert all(r.page_url.startswith("https://www.example.com/s/X/homes?superhost=true&items_offset=") for r in rows if r.page_id == 2)
    assert not [r for r in rows if r.page_id in (3, 4)]


def test_search_plan_and_catalog(spark):
    locations = spark.createDataFrame(
        [(1, "Port-d'Aval--Kestria", "port_daval"), (2, "Norland", "norland")], "position int, slug string, location_alias string"
    )
    filters = spark.createDataFrame([("", ""), ("entire_homes", "room_types[]=Entire home")], "search_filter string, query string")
    plan = {(r.location_alias, r.search_filter): (r.page_url, r.search_alias) for r in P.search_plan(locations, filters).collect()}
    assert plan[("port_daval", "")] == ("https://www.example.com/s/Port-d'Aval--Kestria/homes", "port_daval")
    assert plan[("norland", "entire_homes")] == (
        "https://www.example.com/s/Norland/homes?room_types[]=Entire home",
        "norland_entire_homes",
    )
    cat = {r.location_alias: r.display_name for r in P.location_catalog(locations).collect()}
    assert cat == {"port_daval": "Port-d'Aval", "norland": "Norland"}


def test_missing_pages_against_brute_force(spark):
    base = "https://www.example.com/s/X/homes"
    first = page_html([card_html(1)], banner="1 – 20 of 61 places to stay")
    rows = [
        (1, "x", "", 1, base, ts("2024-03-01", 10), first),
        (2, "x", "", 2, base + "?items_offset=20", ts("2024-03-01", 11), page_html([card_html(2)])),
        # page 3 captured too late (more than 6 hours after the first page)
        (3, "x", "", 3, base + "?items_offset=40", ts("2024-03-01", 17), page_html([card_html(3)])),
    ]
    pages = pages_frame(spark, rows)
    from staytables.operators.extract import extract_page_facts

    first_pages = P.page_counts(extract_page_facts(pages.where(F.col("page_no") == 1), keep=["location_alias", "search_filter", "page_url", "ds"]))
    missing = [(r.page_id, r.page_no, r.page_url) for r in P.missing_pages(first_pages, pages).collect()]
    assert missing == [(1, 4, base + "?items_offset=60"), (1, 3, base + "?items_offset=40")] or sorted(missing) == [
        (1, 3, base + "?items_offset=40"),
        (1, 4, base + "?items_offset=60"),
    ]


def test_due_locations(spark):
    locations = spark.createDataFrame([(1, "s", "a"), (2, "s", "b"), (3, "s", "c")], "position int, slug string, location_alias string")
    days = spark.createDataFrame(
        [("a", dt.date(2024, 3, 1)), ("a", dt.date(2024, 3, 2)), ("b", dt.date(2024, 3, 1))], "location_alias string, ds_date date"
    )
    run = dt.date(2024, 3, 2)
    due = {r.location_alias: r.last_date for r in P.due_locations(locations, P.last_capture(days), P.captured_on(days, run)).collect()}
    assert due == {"b": dt.date(2024, 3, 1), "c": None}
