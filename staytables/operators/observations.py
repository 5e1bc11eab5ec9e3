"""Listing observations: assembling typed rows from cards, conforming stored
history, and the union of both that the analytics read.

An observation row has the declared 56 columns (see
:func:`staytables.schema.observation_schema`). Internally the rows also
carry ``page_id`` and ``listing_id``, which several analytics use as keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytables import schema as S
from staytables.functions import amenities as A
from staytables.functions import fields as X
from staytables.functions import rooms as R
from staytables.operators.cards import LISTING_SITE

# Extra key columns kept next to the declared ones.
KEY_COLUMNS = ["page_id", "listing_id"]


def flag_columns(vocabulary: list[tuple[str, str]]) -> list[str]:
    return [col for _, col in vocabulary]


def listing_rows(cards: DataFrame, vocabulary: list[tuple[str, str]], site: str = LISTING_SITE, compat: bool = False) -> DataFrame:
    """Typed observation rows of cards, stamped with their page's time and filter.

    Two projections over the cards, no shuffle: the first parses each card's
    amenity labels and room tokens once, the second derives the flags and
    room columns from them (the optimizer keeps the shared arrays instead of
    re-parsing them per column).
    """
    top = F.col("top_row_text")
    parsed = cards.select(
        "*",
        X.clean_url(F.col("href"), site).alias("_url"),
        A.split_amenities(F.col("amenity_text")).alias("_labels"),
        R.parse_tokens(R.split_room_text(F.col("room_text")), compat).alias("_tokens"),
    )
    rooms = R.columns_of_tokens(F.col("_tokens"), compat)
    avg, count = X.rating_parts(F.col("rating_text"))
    location = X.location_compat(top) if compat else X.listing_location(top)
    values: dict[str, Column] = {
        "ds": F.col("ds"),
        "search_filter": F.col("search_filter"),
        "url": F.col("_url"),
        "title": X.clean_title(F.col("title_text")),
        "type": X.listing_type(top),
        "location": location,
        **rooms,
        "price": X.clean_price(F.col("price_text")),
        "avg_rating": avg,
        "n_reviews": count,
    }
    for label, col in vocabulary:
        values[col] = A.amenity_flag(F.col("_labels"), label)
    values["location_alias"] = F.col("location_alias")
    values["ds_date"] = F.to_date(F.col("ds"))
    values["page_no"] = F.col("page_no")
    values["card_pos"] = F.col("card_pos")
    return parsed.select(
        *[c.alias(n) for n, c in values.items()], F.col("page_id"), X.listing_id(F.col("_url")).alias("listing_id")
    )


def conform(df: DataFrame, flags: list[str], keep_keys: bool = False) -> DataFrame:
    """Declared column order and types; missing columns added; flags never null."""
    schema = S.observation_schema(flags)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        if field.name in flags:
            col = F.coalesce(col, F.lit(False))
        cols.append(col.alias(field.name))
    if keep_keys:
        for key, dtype in (("page_id", T.LongType()), ("listing_id", T.LongType())):
            cols.append((F.col(key).cast(dtype) if key in present else F.lit(None).cast(dtype)).alias(key))
    return df.select(*cols)


def parse_ds(ds: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' text to a zone-less timestamp; null if unparseable."""
    return ds.try_cast(T.TimestampNTZType())


def ds_text(ds: Column) -> Column:
    """A zone-less timestamp as 'yyyy-MM-dd HH:mm:ss.ffffff', always with six decimals."""
    text = ds.cast(T.TimestampNTZType()).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def conform_history(history: DataFrame, vocabulary: list[tuple[str, str]], keep_keys: bool = False) -> DataFrame:
    """Stored history in the declared schema: ds parsed, flags never null.

    Stored values are kept as stored (their known quirks included); the old
    tables have no page_no or card_pos.
    """
    df = history
    if df.schema["ds"].dataType == T.StringType():
        df = df.withColumn("ds", parse_ds(F.col("ds")))
    df = df.withColumn("ds_date", F.to_date(F.col("ds")))
    if keep_keys:
        df = df.withColumn("listing_id", X.listing_id(F.col("url")))
        if "page_id" not in df.columns:
            df = df.withColumn("page_id", F.lit(None).cast("bigint"))
    return conform(df, flag_columns(vocabulary), keep_keys=keep_keys)


def append_observations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union by column name keeping every row; a side's missing columns are null."""
    return old.unionByName(new, allowMissingColumns=True)


#: Searches that the first scraper really sent under two of its labels.
SENT_SEARCHES = {"shared_rooms": "private_rooms", "private_room_super_hosts": "shared_room_super_hosts"}


def repair_search_labels(stored: DataFrame) -> DataFrame:
    """Early observations with the search that returned them; the stored label moves to ``stored_filter``.

    Only a search's first page, its earliest ``ds`` of the day, came from a
    filtered search; all later pages came from the unfiltered one.
    """
    rows = stored.withColumnRenamed("search_filter", "stored_filter").withColumn("_at", parse_ds(F.col("ds")))
    keys = ["location_alias", "stored_filter", "_day"]
    rows = rows.withColumn("_day", F.to_date("_at"))
    starts = rows.groupBy(*keys).agg(F.min("_at").alias("first"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    joined = rows.alias("r").join(starts.alias("s"), same)
    sent = F.col("r.stored_filter")
    for label, search in SENT_SEARCHES.items():
        sent = F.when(F.col("r.stored_filter") == label, search).otherwise(sent)
    label = F.when(F.col("r._at") > F.col("s.first"), "").otherwise(sent)
    return joined.select(*[F.col(f"r.{c}") for c in rows.columns if c not in ("_at", "_day")], label.alias("search_filter"))
