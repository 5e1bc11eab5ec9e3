"""Changes between days, the price index, the recapture plan and card reports against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pages import card_html, page_html, pages_frame, ts

from staytables.operators import analytics as AN
from staytables.operators import cards as C
from staytables.operators import snapshots as N
from staytables.operators.extract import extract_page_facts
from staytables.plans import planning as P
from staytables.schema import SNAPSHOT_ROWS_SCHEMA

CELLS = "bcdefgh"


def plain_changes(rows):
    """Links added, removed or changed between a search's files, by two dictionaries a pair of days."""
    days = defaultdict(lambda: defaultdict(dict))
    for name, line, a, *cells in sorted(rows, key=lambda r: r[:2]):
        days[name[:-15]][dt.date.fromisoformat(name[-14:-4])].setdefault(a, cells[:7])
    found = []
    for alias, by_day in days.items():
        order = sorted(by_day)
        for before, day in zip(order, order[1:]):
            old, new = by_day[before], by_day[day]
            for a in old.keys() | new.keys():
                differing = [c for c, x, y in zip(CELLS, old.get(a, []), new.get(a, [])) if x != y]
                change = "added" if a not in old else "removed" if a not in new else "changed" if differing else None
                if change:
                    found.append((alias, day, before, a, change, differing or None))
    return found


def test_snapshot_changes_match_plain_dictionaries(spark):
    rng = random.Random(2)
    rows = []
    for alias in ("harbor", "harbor_super_hosts", "cove"):
        for day in (1, 2, 5, 9)[: 1 if alias == "cove" else 4]:
            for line in range(1, 30):
                cells = ["t", "c", None, rng.choice(["$1", "$2", None]), rng.choice(["", None, "f"]), "g", "h", None, None]
                rows.append((f"{alias}_2023-05-{day:02d}.csv", line, f"u{rng.randrange(25)}", *cells))
    rows += rows[:40]
    found = N.snapshot_changes(spark.createDataFrame(rows, SNAPSHOT_ROWS_SCHEMA).repartition(6)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(plain_changes(rows), key=key)
    assert {r.change for r in found} == {"added", "removed", "changed"}


def plain_index(rows):
    prices = defaultdict(lambda: defaultdict(dict))
    for location, day, listing, price in rows:
        if None not in (location, day, listing, price) and price > 0:
            known = prices[location][day]
            known[listing] = min(price, known.get(listing, price))
    found = {}
    for location, days in prices.items():
        index, before = 100.0, {}
        for day in sorted(days):
            both = before.keys() & days[day].keys()
            ratio = math.exp(sum(math.log(days[day][x] / before[x]) for x in both) / len(both)) if both else None
            index *= ratio or 1
            found[location, day] = (len(both), ratio, index)
            before = days[day]
    return found


def test_price_index_matches_a_plain_loop(spark):
    rng = random.Random(3)
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(d)
    rows = [(rng.choice("ab"), day(rng.randrange(12) * 3), rng.randrange(9), float(rng.choice([0, 80, 95, 120, 300]))) for _ in range(150)]
    rows += [("a", day(1), 77, 50.0), ("a", day(2), 78, 60.0), ("a", day(2), None, 5.0), (None, day(2), 78, 5.0), ("a", day(2), 78, None), ("c", day(4), 1, 9.0), ("c", day(5), 1, 0.0)]
    found = AN.price_index(spark.createDataFrame(rows, "location_alias string, ds_date date, listing_id long, price double")).collect()
    expected = plain_index(rows)
    assert {(r.location_alias, r.ds_date) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        matched, ratio, index = expected[r.location_alias, r.ds_date]
        assert r.matched == matched and (r.ratio is None) == (ratio is None)
        assert r.price_index == pytest.approx(index) and (ratio is None or r.ratio == pytest.approx(ratio))


def test_recapture_plan_settles_once_its_pages_are_captured(spark):
    locations = spark.createDataFrame([(1, "Harbor--X", "harbor"), (2, "Cove--X", "cove")], "position int, slug string, location_alias string")
    filters = spark.createDataFrame([("", ""), ("super_hosts", "superhost=true")], "search_filter string, query string")
    full, check = page_html([card_html(1)], "1 – 20 of 55 places to stay"), "<html><body>Are you a person?</body></html>"
    rows = [
        (1, "harbor", "", 1, "u", ts("2024-03-01", 9), page_html([card_html(1)], "1 – 20 of 300+ places to stay")),
        (2, "harbor", "", 1, "u", ts("2024-03-01", 10), full),
        (3, "harbor", "", 1, "u", ts("2024-03-01", 11), check),
        (4, "harbor", "", 2, "u", ts("2024-03-01", 10), None),
        (5, "harbor", "", 3, "u", ts("2024-03-01", 10), page_html([card_html(2)], None)),
        (6, "harbor", "super_hosts", 1, "u", ts("2024-03-01", 10), ""),
        (7, "cove", "", 1, "u", ts("2024-03-01", 10), page_html([], "No results")),
    ]

    def planned():
        facts = extract_page_facts(pages_frame(spark, rows), keep=["location_alias", "search_filter", "page_no", "ds"])
        return sorted(map(tuple, P.recapture_plan(facts, P.search_plan(locations, filters)).collect()))

    site = "https://www.example.com/s"
    assert planned() == [
        ("cove", "super_hosts", 1, f"{site}/Cove--X/homes?superhost=true"),
        ("harbor", "", 2, f"{site}/Harbor--X/homes?items_offset=20"),
        ("harbor", "super_hosts", 1, f"{site}/Harbor--X/homes?superhost=true"),
    ]
    rounds = 0
    while todo := planned():
        rows += [(100 + len(rows) + i, a, f, n, url, ts("2024-03-01", 12), full) for i, (a, f, n, url) in enumerate(todo)]
        rounds += 1
    assert rounds == 2


@pytest.fixture(scope="module")
def cards(spark):
    found = [
        card_html(1, amenities="Wifi · Sauna · sauna · Sauna"),
        card_html(2, top="Entire loft", room="4 guests · odd · 1 bed", price="€9", amenities="Sauna", rating="new&nbsp;(x)"),
        card_html(3, room=None, amenities=None, price=None),
        card_html(4, room="Studio · 1 bath", amenities="Wifi"),
    ]
    return C.extract_page_cards(pages_frame(spark, [(1, "harbor", "", 1, "u", ts("2024-03-01"), page_html(found))])).cache()


def test_every_problem_of_a_card_is_reported_once(cards):
    found = defaultdict(set)
    for r in C.card_rejects(cards).collect():
        assert r.reason not in found[r.card_pos]
        found[r.card_pos].add(r.reason)
    assert found == {1: {"room_token", "no_bedrooms", "no_location", "no_price", "bad_rating"}, 2: {"no_bedrooms", "no_price", "missing_field"}}
    counts = {r.reason: r.cards for r in C.reject_reason_counts(C.card_rejects(cards)).collect()}
    assert counts == {"room_token": 1, "no_bedrooms": 2, "no_location": 1, "no_price": 2, "bad_rating": 1, "missing_field": 1}


def test_unknown_labels_are_counted_by_card(cards):
    found = sorted(map(tuple, C.unknown_amenities(cards, [("Wifi", "wifi_bool")]).collect()))
    assert found == [("Sauna", 2, "https://example.com/rooms/1"), ("sauna", 1, "https://example.com/rooms/1")]
