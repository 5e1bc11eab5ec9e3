"""Card and banner extraction from HTML."""

import duckdb
from pyspark.sql import functions as F
from html_reference import reference_parse_page
from pages import card_html, page_html, pages_frame, ts

from staytables.operators.extract import BANNER_SELECTOR, Selector, extract_cards, extract_page_facts, parse_page


def fields(html):
    cards, _ = parse_page(html)
    return cards


def test_fields_of_one_card():
    (card,) = fields(page_html([card_html()]))
    href, title, top, room, amen, price, rating, legacy, legacy_reviews = card
    assert href == "/rooms/17?source_impression_id=x17"
    assert title == "Quiet loft & patio - null - Harbor"
    assert top == "Entire loft in Harbor"
    assert room == "4 guests · 2 bedrooms · 3 beds · 1.5 baths"
    assert amen == "Wifi · Hair dryer"
    assert price == "Price:$1,250 / night"
    assert rating == "4.85\xa0(120)"
    assert legacy == "Rating 4.85 out of 5;4.85120 reviews\xa0(120)"
    assert legacy_reviews == "120 reviews"


def test_cards_in_document_order_with_extra_classes():
    html = page_html([card_html(1), card_html(2, classes="foo _8ssblpx bar"), card_html(3)])
    assert [c[0].split("?")[0] for c in fields(html)] == ["/rooms/1", "/rooms/2", "/rooms/3"]


def test_class_must_be_a_whole_token():
    html = page_html([card_html(1, classes="_8ssblpx2"), card_html(2)])
    assert [c[0] for c in fields(html)] == ["/rooms/2?source_impression_id=x2"]


def test_absent_elements_are_null():
    (card,) = fields(page_html([card_html(top=None, amenities=None, rating=None, price=None)]))
    assert card[2] is None and card[5] is None and card[6] is None and card[7] is None and card[8] is None
    # With no amenity block the single room block is the first and only one.
    assert card[3] is not None and card[4] is None


def test_markup_in_scripts_and_comments_is_not_parsed():
    fake = card_html(99)
    html = page_html([card_html(1)], script=f"var s = '{fake}';").replace("<main>", f"<main><!-- {fake} -->")
    assert [c[0].split("?")[0] for c in fields(html)] == ["/rooms/1"]


def test_null_empty_and_cardless_pages_give_no_cards():
    assert fields(None) == [] and fields("") == []
    assert fields("<html><body><h1>Checking your browser</h1></body></html>") == []


def test_truncated_page_keeps_complete_cards():
    html = page_html([card_html(1), card_html(2)])
    cut = html[: html.index("/rooms/2") + 20]
    cards = fields(cut)
    assert cards[0][0].startswith("/rooms/1")
    assert len(cards) in (1, 2)


def test_unclosed_and_stray_tags():
    html = '<div class="_8ssblpx"><p>open<div class="_1tanv1h">Room in <b>Harbor</div></span></div><div class="_8ssblpx"><a href="/rooms/5"></a></div>'
    cards = fields(html)
    assert len(cards) == 2
    assert cards[0][2] == "Room in Harbor"
    assert cards[1][0] == "/rooms/5"


def test_entities_in_text_and_attributes():
    html = '<div class="_8ssblpx"><meta content="Caf&eacute; &quot;Nook&quot; &amp; more - null - X"><div class="_1tanv1h">Loft in S&atilde;o&#33;</div></div>'
    (card,) = fields(html)
    assert card[1] == 'Café "Nook" & more - null - X'
    assert card[2] == "Loft in São!"


def test_banner_is_first_matching_div():
    _, (banner,) = parse_page(page_html([card_html()], banner="281 – 300 of 300+ places to stay"), page_fields=[BANNER_SELECTOR])
    assert banner == "281 – 300 of 300+ places to stay"
    _, (none,) = parse_page(page_html([card_html()], banner=None), page_fields=[BANNER_SELECTOR])
    assert none is None


def test_custom_selectors():
    html = '<div class="ad"><a href="/x">A</a></div><div class="ad"><a href="/y">B</a></div>'
    cards, _ = parse_page(html, Selector("div", "ad"), [Selector("a", None, 1, "href"), Selector("a")])
    assert cards == [["/x", "A"], ["/y", "B"]]


def test_same_result_as_standard_library_parser(sf001):
    rows = duckdb.connect().execute(f"SELECT html FROM read_parquet('{sf001}/captured_pages.parquet')").fetchall()
    for (html,) in rows:
        assert parse_page(html, page_fields=[BANNER_SELECTOR]) == reference_parse_page(html, page_fields=[BANNER_SELECTOR])


def test_spark_extraction_dedupes_copies_and_numbers_cards(spark):
    page = page_html([card_html(1), card_html(2), card_html(3)])
    rows = [
        (10, "harbor", "", 1, "u", ts("2024-03-01"), page),
        (10, "harbor", "", 1, "u", ts("2024-03-01"), page),  # exact copy of page 10
        (11, "harbor", "", 2, "u2", ts("2024-03-01"), None),
        (12, "harbor", "", 3, "u3", ts("2024-03-01"), ""),
        (13, "harbor", "", 4, "u4", ts("2024-03-01"), page_html([card_html(4)])),
    ]
    cards = extract_cards(pages_frame(spark, rows), keep=["location_alias"]).collect()
    got = sorted((r.page_id, r.card_pos, r.href.split("?")[0]) for r in cards)
    assert got == [(10, 0, "/rooms/1"), (10, 1, "/rooms/2"), (10, 2, "/rooms/3"), (13, 0, "/rooms/4")]
    facts = {r.page_id: (r.banner_text, r.n_cards) for r in extract_page_facts(pages_frame(spark, rows)).collect()}
    assert facts[10] == ("1 – 20 of 41 places to stay", 3)
    assert facts[11] == (None, 0) and facts[12] == (None, 0)


def test_copies_and_asked_partitions_do_not_change_cards(spark, odd, tmp_path):
    """Copies in other files are dropped, and dealing pages out gives the same cards."""
    from staytables.operators.extract import PAGE_PARTITIONS
    from staytables.sources.tables import read_pages

    one_file = read_pages(spark, f"{odd}/captured_pages.parquet")
    many = str(tmp_path / "pages")
    one_file.repartition(24).write.parquet(many)
    want = sorted(map(tuple, extract_cards(one_file, keep=["location_alias", "page_no"]).collect()), key=repr)
    assert len(want) == len({(r[0], r[3]) for r in want})
    spark.conf.set(PAGE_PARTITIONS, "5")
    try:
        got = extract_cards(read_pages(spark, many), keep=["location_alias", "page_no"]).collect()
    finally:
        spark.conf.unset(PAGE_PARTITIONS)
    assert sorted(map(tuple, got), key=repr) == want


def test_class_is_read_from_its_own_attribute_only():
    from staytables.operators.extract import parse_page

    cards, _ = parse_page('<div data-class="z" class="_8ssblpx"><a href="/rooms/5"></a></div><div data-class="_8ssblpx"></div>')
    assert [c[0] for c in cards] == ["/rooms/5"]


def test_html_is_read_before_the_first_shuffle(spark, odd, capsys):
    from staytables.sources.tables import read_pages

    extract_cards(read_pages(spark, f"{odd}/captured_pages.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("BatchEvalPython") and plan.count("Exchange") == 1


def test_pages_reach_python_a_few_at_a_time(spark, odd, capsys):
    """Arrow batches would hold thousands of pages in every worker."""
    from staytables.sources.tables import read_pages

    pages = read_pages(spark, f"{odd}/captured_pages.parquet")
    for found in (extract_cards(pages), extract_page_facts(pages)):
        found.explain()
        plan = capsys.readouterr().out
        assert plan.count("BatchEvalPython") == 1 and "InArrow" not in plan and "ArrowEvalPython" not in plan
