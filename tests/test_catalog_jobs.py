"""Values of the vocabulary, search-label and room-type jobs on small made-up rows."""

import datetime as dt

from staytables.operators import analytics as AN
from staytables.operators import observations as O


def test_search_labels_follow_what_was_sent(spark):
    rows = [
        ("2023-08-03 20:00:00", "shared_rooms", "x", 1.0),
        ("2023-08-03 20:00:00", "shared_rooms", "x", 1.0),
        ("2023-08-03 20:01:00.5", "shared_rooms", "x", 2.0),
        ("2023-08-04 09:00:00", "shared_rooms", "x", 3.0),
        ("2023-08-03 20:05:00", "private_room_super_hosts", None, 4.0),
        ("2023-08-03 20:07:00", "hotel_rooms", "x", 5.0),
        ("2023-08-03 20:08:00", "", "x", 6.0),
    ]
    stored = spark.createDataFrame(rows, "ds string, search_filter string, location_alias string, price double")
    got = sorted((r.price, r.stored_filter, r.search_filter) for r in O.repair_search_labels(stored).collect())
    assert got == [
        (1.0, "shared_rooms", "private_rooms"),
        (1.0, "shared_rooms", "private_rooms"),
        (2.0, "shared_rooms", ""),
        (3.0, "shared_rooms", "private_rooms"),
        (4.0, "private_room_super_hosts", "shared_room_super_hosts"),
        (5.0, "hotel_rooms", "hotel_rooms"),
        (6.0, "", ""),
    ]


def test_types_that_contradict_their_search(spark):
    filters = spark.createDataFrame(
        [("", ""), ("hosts", "superhost=true"), ("homes", "room_types[]=Entire home&superhost=true"), ("hotels", "room_types[]=Hotel room")],
        "search_filter string, query string",
    )
    types = ["Entire loft", " ENTIRE", "Private room in hut", "private rooms", "Hotel room", "Boat", None, "Entirely new"]
    rows = [("a", search, 7, t) for search in ("", "hosts", "homes", "hotels") for t in types]
    rows += [("a", "homes", None, "Hotel room"), ("a", "homes", 7, "Hotel room")]
    obs = spark.createDataFrame(rows, "location_alias string, search_filter string, listing_id long, type string")
    got = {(r.search_filter, r.type): r.observations for r in AN.filter_contradictions(obs, filters).collect()}
    assert got == {
        ("homes", "Private room in hut"): 1,
        ("homes", "Hotel room"): 2,
        ("hotels", "Entire loft"): 1,
        ("hotels", " ENTIRE"): 1,
        ("hotels", "Private room in hut"): 1,
    }
