"""Golden cases of the cleaning expressions, in default and compat mode."""

import pytest
from pyspark.sql import functions as F

from staytables.functions import amenities as A
from staytables.functions import fields as X
from staytables.functions import rooms as R

NB = "\xa0"

# (room text, compat result, default result) as
# (guests, bedrooms, beds, is_studio, baths, half_baths, shared_baths).
ROOM_CASES = [
    ("4 guests · 2 bedrooms · 3 beds · 1.5 baths", (3, 2, 3, False, 1.5, None, None), (4, 2, 3, False, 1.5, None, None)),
    ("2 guests · Studio · 1 bed · 1 bath", (None, 0, None, True, 1, None, None), (2, 0, 1, True, 1, None, None)),
    ("3 guests · 1 bedroom · 2 beds · 2.5 shared baths", (2, 1, 2, False, None, None, 2.5), (3, 1, 2, False, None, None, 2.5)),
    ("1 guest · 1 bedroom · 1 bed · 1 shared bath", (None, 1, None, False, None, None, None), (1, 1, 1, False, None, None, 1)),
    ("2 guests · 1 bedroom · 2 beds · Half-bath", (2, 1, 2, False, None, 0, None), (2, 1, 2, False, None, 1, None)),
    ("6 guests · 3 total bedrooms · 1 private bath", (None, None, None, False, None, None, None), (6, 3, None, False, 1, None, None)),
    ("8 guests · 4 total rooms available · 5 beds", (5, 4, 5, False, None, None, None), (8, 4, 5, False, None, None, None)),
    ("16+ guests · 5 bedrooms · 9 beds · 4 baths", (9, 5, 9, False, 4, None, None), (16, 5, 9, False, 4, None, None)),
    ("2 guests · 1 bedroom · 1 bed · Shared half-bath", (None, 1, None, False, None, None, None), (2, 1, 1, False, None, 1, None)),
    (None, (None, None, None, False, None, None, None), (None, None, None, False, None, None, None)),
]


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()


@pytest.mark.parametrize("text,compat,default", ROOM_CASES)
def test_room_columns(spark, text, compat, default):
    for mode, want in ((True, compat), (False, default)):
        cols = R.room_columns(F.col("t"), compat=mode)
        got = one(spark, [c.alias(n) for n, c in cols.items()], text)
        assert tuple(got) == tuple(None if w is None else (w if isinstance(w, bool) else float(w)) for w in want), (mode, text)


def test_room_tokens_keys(spark):
    tokens = R.room_tokens(F.col("t"))
    text = "4 guests · Studio · Shared half-bath · 3 total bedrooms · 1.5 shared baths · 4 total rooms available · Boat · "
    got = [tuple(r) for r in one(spark, tokens.alias("x"), text)[0]]
    assert got == [
        ("4 guests", "guests", "4"),
        ("Studio", "Studio", "0"),
        ("Shared half-bath", "Half-bath", "1"),
        ("3 total bedrooms", "bedrooms", "3"),
        ("1.5 shared baths", "shared-baths", "1.5"),
        ("4 total rooms available", "bedrooms", "4"),
        ("Boat", None, None),
        ("", None, None),
    ]


@pytest.mark.parametrize(
    "text,price",
    [
        ("Price:$1,250 / night", 1250.0),
        ("$85/ night", 85.0),
        ("$85/night", 85.0),
        ("Price:$99.50 / night", 99.5),
        ("Was $120, now $99", 120.0),
        ("€85 / night", None),
        (None, None),
    ],
)
def test_clean_price(spark, text, price):
    assert one(spark, X.clean_price(F.col("t")), text)[0] == price


@pytest.mark.parametrize(
    "text,avg,count",
    [(f"4.85{NB}(120)", 4.85, 120.0), (f"4.9{NB}(1,024)", 4.9, 1024.0), ("4.9 (7)", 4.9, 7.0), ("New", None, None), (None, None, None)],
)
def test_clean_rating(spark, text, avg, count):
    a, c = X.rating_parts(F.col("t"))
    assert tuple(one(spark, [a, c], text)) == (avg, count)


@pytest.mark.parametrize(
    "text,default,compat",
    [
        ("Rating 4.67 out of 5;4.67333 reviews (333)", (4.67, 333.0), (None, None)),
        (f"Rating 4.67 out of 5;4.67333 reviews{NB}(333)", (4.67, 333.0), (4.67333, 333.0)),
        ("Rating 4.9 out of 5;4.91,024 reviews (1,024)", (4.9, 1024.0), (None, None)),
        ("garbage", (None, None), (None, None)),
        (None, (None, None), (None, None)),
    ],
)
def test_legacy_ratings(spark, text, default, compat):
    for mode, want in ((False, default), (True, compat)):
        a, c = X.legacy_rating_parts(F.col("t"), compat=mode)
        assert tuple(one(spark, [a, c], text)) == want


def test_titles_top_rows_and_urls(spark):
    df = spark.createDataFrame(
        [("Quiet loft - null - Harbor - null - X", "Room in hotel in Harbor", "/rooms/17?source_impression_id=x1"),
         ("No separator", "Boat", "/help"),
         (None, None, None)],
        "title string, top string, href string",
    )
    url = X.clean_url(F.col("href"), "https://example.com")
    rows = df.select(
        X.clean_title(F.col("title")), X.listing_type(F.col("top")), X.listing_location(F.col("top")),
        X.location_compat(F.col("top")), url, X.listing_id(url),
    ).collect()
    assert tuple(rows[0]) == ("Quiet loft", "Room", "hotel in Harbor", "hotel", "https://example.com/rooms/17", 17)
    assert tuple(rows[1]) == ("No separator", "Boat", None, None, "https://example.com/help", None)
    assert tuple(rows[2]) == (None, None, None, None, None, None)


def test_amenities_split_flags_and_names(spark):
    df = spark.createDataFrame([("Wifi · Hair dryer · wifi",), (None,)], "t string")
    labels = A.split_amenities(F.col("t"))
    rows = df.select(labels, A.amenity_flag(labels, "Wifi"), A.amenity_flag(labels, "Dryer")).collect()
    assert tuple(rows[0]) == (["Wifi", "Hair dryer", "wifi"], True, False)
    assert tuple(rows[1]) == ([], False, False)
    names = spark.createDataFrame([("Chef's kitchen",), ("Ski-in/Ski-out",), ("ÉTÉ Pool",)], "a string")
    assert [r[0] for r in names.select(A.column_name(F.col("a"))).collect()] == [
        "chefs_kitchen_bool", "ski_in_ski_out_bool", "été_pool_bool",
    ]


def test_decode_list_literals(spark):
    df = spark.createDataFrame([("['Wifi', \"Chef's kitchen\"]",), ("[]",), (None,), ("not a list",)], "t string")
    assert [r[0] for r in df.select(X.decode_list(F.col("t"))).collect()] == [["Wifi", "Chef's kitchen"], [], None, None]


def test_lists_that_are_no_literal_give_null(spark):
    from pyspark.sql import functions as F

    from staytables.functions.fields import decode_list

    cells = ["['Wifi', \"Chef's kitchen\"]", "[]", "['a',]", "[1, 2]", "['a'] junk", "['a' 'b']", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    got = {r.i: r.x for r in rows.select("i", decode_list(F.col("cell")).alias("x")).collect()}
    assert got[0] == ["Wifi", "Chef's kitchen"] and got[1] == [] and got[2] == ["a"]
    assert [got[i] for i in (3, 4, 5, 6)] == [None] * 4


def test_ratings_with_a_line_break_behind_are_refused(spark):
    from pyspark.sql import functions as F

    from staytables.functions.fields import rating_parts

    rows = spark.createDataFrame([("4.85 (1,024)",), ("4.85 (1,024)\n",)], "text string")
    got = [tuple(r) for r in rows.select(*rating_parts(F.col("text"))).collect()]
    assert got == [(4.85, 1024.0), (None, None)]
