"""Declared schemas of the inputs and of the listing observation table."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of a captured search-result page.
PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("location_alias", T.StringType()),
        T.StructField("search_filter", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]
)

# Raw text fields taken from each listing card, in output order.
CARD_FIELDS = [
    "href",
    "title_text",
    "top_row_text",
    "room_text",
    "amenity_text",
    "price_text",
    "rating_text",
    "legacy_rating_text",
    "legacy_reviews_text",
]

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("slug", T.StringType()),
        T.StructField("location_alias", T.StringType()),
    ]
)

SEARCH_FILTERS_SCHEMA = T.StructType(
    [T.StructField("search_filter", T.StringType()), T.StructField("query", T.StringType())]
)

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("amenity", T.StringType()),
        T.StructField("column_name", T.StringType()),
    ]
)

APPROVED_SCHEMA = T.StructType(
    [
        T.StructField("amenity", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("approved_at", T.TimestampNTZType()),
    ]
)

# Raw CSV snapshot columns: a link, b title, c top row, d room text, e price,
# f amenities, g legacy rating, h legacy reviews, then the list-valued cells.
SNAPSHOT_TEXT_COLUMNS = ["a", "b", "c", "d", "e", "f", "g", "h"]
SNAPSHOT_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in SNAPSHOT_TEXT_COLUMNS + ["room_info", "basic_facilities"]]
)

# The 16 leading columns of a listing observation.
BASE_COLUMNS = [
    ("ds", T.TimestampNTZType()),
    ("search_filter", T.StringType()),
    ("url", T.StringType()),
    ("title", T.StringType()),
    ("type", T.StringType()),
    ("location", T.StringType()),
    ("guests", T.DoubleType()),
    ("bedrooms", T.DoubleType()),
    ("beds", T.DoubleType()),
    ("is_studio", T.BooleanType()),
    ("baths", T.DoubleType()),
    ("half_baths", T.DoubleType()),
    ("shared_baths", T.DoubleType()),
    ("price", T.DoubleType()),
    ("avg_rating", T.DoubleType()),
    ("n_reviews", T.DoubleType()),
]

# Columns that follow the amenity flags.
TAIL_COLUMNS = [
    ("location_alias", T.StringType()),
    ("ds_date", T.DateType()),
    ("page_no", T.IntegerType()),
    ("card_pos", T.IntegerType()),
]

ROOM_COLUMNS = ["guests", "bedrooms", "beds", "is_studio", "baths", "half_baths", "shared_baths"]


def observation_schema(flag_columns: list[str]) -> T.StructType:
    """The observation table: 16 base columns, one flag per amenity, 4 tail columns."""
    fields = [T.StructField(n, t) for n, t in BASE_COLUMNS]
    fields += [T.StructField(c, T.BooleanType()) for c in flag_columns]
    fields += [T.StructField(n, t) for n, t in TAIL_COLUMNS]
    return T.StructType(fields)
