"""Jobs that clean every card of every captured page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables import schema as S
from staytables.operators import cards as C
from staytables.operators import observations as O
from staytables.operators.extract import extract_page_facts
from staytables.queries.common import cards as _cards
from staytables.queries.common import page_listing_rows
from staytables.sources.tables import Tables


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing card of each distinct page with its raw text fields."""
    return _cards(spark, root, keep=[]).select("page_id", "card_pos", *S.CARD_FIELDS)


def extract_banners(spark: SparkSession, root: str) -> DataFrame:
    """Result-banner text of every distinct page (null when absent)."""
    facts = extract_page_facts(Tables(spark, root).pages())
    return facts.dropDuplicates(["page_id"]).select("page_id", "banner_text")


def raw_snapshot_view(spark: SparkSession, root: str) -> DataFrame:
    return C.raw_snapshot_view(_cards(spark, root, keep=[]))


def clean_urls(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_urls(_cards(spark, root, keep=[], fields=["href"]))


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_titles(_cards(spark, root, keep=[], fields=["title_text"]))


def split_top_row(spark: SparkSession, root: str) -> DataFrame:
    return C.split_top_row(_cards(spark, root, keep=[], fields=["top_row_text"]))


def room_tokens(spark: SparkSession, root: str) -> DataFrame:
    return C.room_tokens(_cards(spark, root, keep=[], fields=["room_text"]))


def room_columns(spark: SparkSession, root: str) -> DataFrame:
    return C.room_columns(_cards(spark, root, keep=[], fields=["room_text"]))


def room_columns_compat(spark: SparkSession, root: str) -> DataFrame:
    return C.room_columns(_cards(spark, root, keep=[], fields=["room_text"]), compat=True)


def clean_prices(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_prices(_cards(spark, root, keep=[], fields=["price_text"]))


def clean_ratings(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_ratings(_cards(spark, root, keep=[], fields=["rating_text"]))


def split_amenities(spark: SparkSession, root: str) -> DataFrame:
    return C.split_amenities(_cards(spark, root, keep=[], fields=["amenity_text"]))


def encode_amenities(spark: SparkSession, root: str) -> DataFrame:
    return C.encode_amenities(_cards(spark, root, keep=[], fields=["amenity_text"]), Tables(spark, root).vocabulary_list())


def card_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.card_rejects(_cards(spark, root, keep=[]))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.reject_reason_counts(C.card_rejects(_cards(spark, root, keep=[])))


def unknown_amenities(spark: SparkSession, root: str) -> DataFrame:
    return C.unknown_amenities(_cards(spark, root, keep=[], fields=["href", "amenity_text"]), Tables(spark, root).vocabulary_list())


def listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """The full typed observation row of every card, without writing it."""
    return page_listing_rows(spark, root, keep_keys=False)


def studio_listings(spark: SparkSession, root: str) -> DataFrame:
    """Studios that were captured, with their nightly price and rating."""
    rows = page_listing_rows(spark, root)
    return rows.where(F.col("is_studio")).select(
        "page_id", "card_pos", "ds", "location_alias", "url", "title", "price", "avg_rating", "n_reviews"
    )


def search_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Position of each listing in each captured search result."""
    from staytables.functions.fields import clean_url, listing_id

    cards = _cards(spark, root, keep=["location_alias", "search_filter", "page_no", "ds"], fields=["href"])
    rank = ((F.col("page_no") - 1) * 20 + F.col("card_pos") + 1).cast("int")
    return cards.select(
        "page_id",
        "card_pos",
        "location_alias",
        "search_filter",
        "ds",
        listing_id(clean_url(F.col("href"), C.LISTING_SITE)).alias("listing_id"),
        rank.alias("rank"),
    )
