"""Analytics jobs over all observations: rows built from captured pages
unioned with the conformed stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables.functions import fields as X
from staytables.operators import analytics as AN
from staytables.operators import graph
from staytables.operators import snapshots as N
from staytables.plans import planning as P
from staytables.queries.common import early_rows, history_rows, observations, page_listing_rows
from staytables.queries.snapshots import all_snapshot_rows
from staytables.session import fresh_dir
from staytables.sources.tables import Tables


def _searches(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Listings seen in the named searches; pages of other searches are not read."""
    return observations(spark, root, lambda table: table.where(F.col("search_filter").isin(names)), fields=["href"])


def price_by_location_day(spark: SparkSession, root: str) -> DataFrame:
    return AN.price_by_location_day(observations(spark, root, fields=["price_text"]))


def price_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    """Price level of each listing type per location and month."""
    return AN.price_by_room_type(observations(spark, root, fields=["href", "top_row_text", "price_text"]))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_price_quantiles(observations(spark, root, fields=["price_text"]))


def distinct_listings_per_location(spark: SparkSession, root: str) -> DataFrame:
    return AN.distinct_listings_per_location(observations(spark, root, fields=["href"]))


def listing_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each listing was first and last captured in each location, to size listing churn."""
    return AN.listing_first_seen(observations(spark, root, fields=["href"]))


def approx_distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    return AN.approx_distinct_listings(observations(spark, root, fields=["href"]))


def amenity_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return AN.amenity_prevalence(observations(spark, root, fields=["href", "amenity_text"]), Tables(spark, root).vocabulary_list())


def amenity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return AN.amenity_cooccurrence(observations(spark, root, fields=["href", "amenity_text"]), Tables(spark, root).vocabulary_list())


def listing_presence_changes(spark: SparkSession, root: str) -> DataFrame:
    return AN.presence_changes(_searches(spark, root, [""]))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return AN.price_changes(observations(spark, root, fields=["href", "price_text"]))


def review_growth(spark: SparkSession, root: str) -> DataFrame:
    return AN.review_growth(observations(spark, root, fields=["href", "rating_text"]))


def latest_listings(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every listing: the history's latest state, then the page rows merged in.

    Both versions of the state table are written under the shared
    checkpoint folder; the merged version is returned.
    """
    base = fresh_dir(spark, "latest-listings")
    AN.latest_state(history_rows(spark, root)).write.parquet(f"{base}/v0")
    state = spark.read.parquet(f"{base}/v0")
    AN.merge_latest(state, AN.latest_state(page_listing_rows(spark, root))).write.parquet(f"{base}/v1")
    merged = spark.read.parquet(f"{base}/v1")
    return merged.select("listing_id", *AN.LATEST_COLUMNS)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return AN.latest_state(observations(spark, root))


def top_reviewed_listings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed listings of each location by their latest state."""
    latest = _latest(spark, root).where(F.col("n_reviews").isNotNull())
    top = AN.top_k_per_group(
        latest, ["location_alias"], [F.col("n_reviews").desc(), F.col("listing_id").asc()], k, salt_key="listing_id"
    )
    return top.select("location_alias", F.col("rank").cast("int"), "listing_id", "n_reviews", "avg_rating")


def room_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return AN.room_type_mix(_latest(spark, root))


def cross_location_listings(spark: SparkSession, root: str) -> DataFrame:
    return AN.cross_location_listings(observations(spark, root, fields=["href"]))


def location_overlap_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.location_overlap_groups(Tables(spark, root).locations(), observations(spark, root, fields=["href"]))


def superhost_share(spark: SparkSession, root: str) -> DataFrame:
    return AN.superhost_share(_searches(spark, root, AN.SUPERHOST_SEARCHES))


def filter_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Listings found by a room-type search whose type names another room type."""
    rows = observations(spark, root, fields=["href", "top_row_text"]).unionByName(early_rows(spark, root))
    return AN.filter_contradictions(rows, Tables(spark, root).search_filters())


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with location, day and price from every source: pages, stored history and raw snapshots."""
    t = Tables(spark, root)
    columns = ["location_alias", "ds_date", "listing_id", "price"]
    stored = observations(spark, root, fields=["href", "price_text"]).select(*columns).unionByName(early_rows(spark, root).select(*columns))
    raw = all_snapshot_rows(spark, root).select(
        N.file_search_alias(F.col("file_name")).alias("search_alias"),
        N.file_date(F.col("file_name")).alias("ds_date"),
        X.listing_id(F.col("a")).alias("listing_id"),
        X.clean_price(F.col("e")).alias("price"),
    )
    return stored.unionByName(N.resolve_search_alias(raw, P.search_plan(t.locations(), t.search_filters())).select(*columns))


def location_price_index(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved in each location over the whole record, whatever listings came and went."""
    return AN.price_index(_sightings(spark, root))
