"""Card-level operators: one output row per listing card (or per card and token).

All of them start from the cards table of :func:`extract_page_cards` and
are single projections or explodes, so they pipeline with the extraction
into one stage; only the card dedupe and the reject counts shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytables.functions import amenities as A
from staytables.functions import fields as X
from staytables.functions import rooms as R
from staytables.operators.extract import FIELD_SELECTORS, extract_cards

# Host that card links are resolved against.
LISTING_SITE = "https://example.com"
# Page columns carried onto every card.
PAGE_COLUMNS = ["location_alias", "search_filter", "page_no", "ds"]


def extract_page_cards(pages: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Cards of every distinct page, with the page columns in ``keep`` and the card fields in ``fields``.

    The optimizer can't see into the extraction, so a job that needs few fields
    names them, and only these are extracted and shuffled. By default all are.
    """
    wanted = None if fields is None else {name: FIELD_SELECTORS[name] for name in fields}
    return extract_cards(pages, keep=PAGE_COLUMNS if keep is None else keep, fields=wanted)


def clean_urls(cards: DataFrame, site: str = LISTING_SITE) -> DataFrame:
    url = X.clean_url(F.col("href"), site)
    return cards.select("page_id", "card_pos", url.alias("url"), X.listing_id(url).alias("listing_id"))


def clean_titles(cards: DataFrame) -> DataFrame:
    return cards.select("page_id", "card_pos", X.clean_title(F.col("title_text")).alias("title"))


def split_top_row(cards: DataFrame) -> DataFrame:
    top = F.col("top_row_text")
    return cards.select("page_id", "card_pos", X.listing_type(top).alias("type"), X.listing_location(top).alias("location"))


def room_tokens(cards: DataFrame) -> DataFrame:
    """Long form: one row per card and room token, with its key and value."""
    tokens = R.room_tokens(F.col("room_text"))
    return cards.select("page_id", "card_pos", F.posexplode(tokens).alias("token_pos", "t")).select(
        "page_id",
        "card_pos",
        F.col("token_pos").cast("int").alias("token_pos"),
        F.col("t.token").alias("token"),
        F.col("t.key").alias("key"),
        F.col("t.value").alias("value"),
    )


def room_columns(cards: DataFrame, compat: bool = False) -> DataFrame:
    """The seven room columns; tokens are parsed once per card, then read per column."""
    parsed = cards.select("page_id", "card_pos", R.room_tokens(F.col("room_text"), compat).alias("_tokens"))
    cols = R.columns_of_tokens(F.col("_tokens"), compat)
    return parsed.select("page_id", "card_pos", *[c.alias(n) for n, c in cols.items()])


def clean_prices(cards: DataFrame) -> DataFrame:
    return cards.select("page_id", "card_pos", X.clean_price(F.col("price_text")).alias("price"))


def clean_ratings(cards: DataFrame) -> DataFrame:
    avg, count = X.rating_parts(F.col("rating_text"))
    return cards.select("page_id", "card_pos", avg.alias("avg_rating"), count.alias("n_reviews"))


def split_amenities(cards: DataFrame) -> DataFrame:
    return cards.select("page_id", "card_pos", A.split_amenities(F.col("amenity_text")).alias("amenities"))


def encode_amenities(cards: DataFrame, vocabulary: list[tuple[str, str]]) -> DataFrame:
    """One never-null flag column per vocabulary label, in vocabulary order."""
    parsed = cards.select("page_id", "card_pos", A.split_amenities(F.col("amenity_text")).alias("_labels"))
    flags = [A.amenity_flag(F.col("_labels"), label).alias(col) for label, col in vocabulary]
    return parsed.select("page_id", "card_pos", *flags)


def raw_snapshot_view(cards: DataFrame, site: str = LISTING_SITE, keep: list[str] | None = None) -> DataFrame:
    """The 8 raw text columns a..h of the daily CSV snapshots."""
    keep = keep or []
    return cards.select(
        "page_id",
        "card_pos",
        *keep,
        X.clean_url(F.col("href"), site).alias("a"),
        F.col("title_text").alias("b"),
        F.col("top_row_text").alias("c"),
        F.col("room_text").alias("d"),
        X.price_after_label(F.col("price_text")).alias("e"),
        F.coalesce(X.strip_spaces(F.col("amenity_text")), F.lit("[]")).alias("f"),
        F.col("legacy_rating_text").alias("g"),
        F.col("legacy_reviews_text").alias("h"),
    )


# Problems a card can have while cleaning, in reporting order.
REJECT_REASONS = ["room_token", "no_bedrooms", "no_location", "no_price", "bad_rating", "missing_field"]
# Fields a card must have; a null one is a 'missing_field' problem.
CHECKED_FIELDS = ["href", "title_text", "top_row_text", "room_text", "price_text"]


def card_rejects(cards: DataFrame) -> DataFrame:
    """One row per card and problem; each reason at most once per card.

    Room tokens are parsed once per card in an inner projection; the checks
    read that array.
    """
    parsed = cards.select(
        "page_id",
        "card_pos",
        *CHECKED_FIELDS,
        "rating_text",
        R.room_tokens(F.col("room_text")).alias("_tokens"),
    )
    rooms = R.columns_of_tokens(F.col("_tokens"))
    avg, _ = X.rating_parts(F.col("rating_text"))
    missing = F.lit(False)
    for c in CHECKED_FIELDS:
        missing = missing | F.col(c).isNull()
    checks = {
        "room_token": F.coalesce(F.exists(F.col("_tokens"), lambda t: t["key"].isNull()), F.lit(False)),
        "no_bedrooms": rooms["bedrooms"].isNull(),
        "no_location": X.listing_location(F.col("top_row_text")).isNull(),
        "no_price": X.clean_price(F.col("price_text")).isNull(),
        "bad_rating": F.col("rating_text").isNotNull() & avg.isNull(),
        "missing_field": missing,
    }
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return parsed.select("page_id", "card_pos", F.explode(reasons).alias("reason"))


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("cards"))


def unknown_amenities(cards: DataFrame, vocabulary: list[tuple[str, str]], site: str = LISTING_SITE) -> DataFrame:
    """Labels outside the vocabulary, with the number of cards showing them and one example link.

    The vocabulary is a bounded dimension already on the driver, so the
    membership test is an ``IN`` set, not a join.
    """
    labels = [label for label, _ in vocabulary]
    exploded = cards.select(
        "page_id",
        "card_pos",
        X.clean_url(F.col("href"), site).alias("url"),
        F.explode(A.split_amenities(F.col("amenity_text"))).alias("amenity"),
    ).where(~F.col("amenity").isin(labels))
    per_card = exploded.dropDuplicates(["amenity", "page_id", "card_pos"])
    return per_card.groupBy("amenity").agg(
        F.count(F.lit(1)).alias("cards"),
        F.min("url").alias("example_url"),
    )
