"""Each keyed job returns one row per key, also on tables with repeated rows and keys."""

import pytest
from pyspark.sql import functions as F

from staytables.queries import analytics, cards, history, planning, snapshots, streams

KEYS = {
    cards.extract_cards: ["page_id", "card_pos"],
    cards.raw_snapshot_view: ["page_id", "card_pos"],
    cards.clean_urls: ["page_id", "card_pos"],
    cards.room_tokens: ["page_id", "card_pos", "token_pos"],
    cards.room_columns: ["page_id", "card_pos"],
    cards.encode_amenities: ["page_id", "card_pos"],
    cards.card_rejects: ["page_id", "card_pos", "reason"],
    cards.reject_reason_counts: ["reason"],
    cards.unknown_amenities: ["amenity"],
    cards.studio_listings: ["page_id", "card_pos"],
    cards.search_rank_history: ["page_id", "card_pos"],
    cards.extract_banners: ["page_id"],
    planning.page_counts: ["page_id"],
    planning.result_counts: ["page_id"],
    planning.page_urls: ["page_id", "page_no"],
    planning.plan_next_pages: ["page_id", "page_no"],
    planning.missing_pages: ["page_id", "page_no"],
    planning.search_coverage: ["location_alias", "ds_date"],
    planning.duplicate_page_captures: ["location_alias", "search_filter", "page_url", "ds_date"],
    planning.plan_first_pages: ["location_alias", "search_filter"],
    planning.due_locations: ["position"],
    planning.last_capture: ["location_alias"],
    snapshots.discover_vocabulary: ["position"],
    # A refused approval may repeat an existing entry's label and column name.
    snapshots.extend_amenity_flags: ["amenity", "column_name", "accepted"],
    snapshots.snapshot_sizes: ["file_name", "page"],
    snapshots.match_counts: ["column"],
    snapshots.compare_capture_days: ["line_no", "column"],
    analytics.price_by_location_day: ["location_alias", "search_filter", "ds_date"],
    analytics.listing_first_seen: ["location_alias", "listing_id"],
    analytics.price_by_room_type: ["location_alias", "month", "type"],
    analytics.approx_price_quantiles: ["location_alias", "month"],
    analytics.distinct_listings_per_location: ["location_alias", "ds_date"],
    analytics.amenity_prevalence: ["location_alias", "amenity"],
    analytics.listing_presence_changes: ["location_alias", "ds_date", "listing_id"],
    analytics.price_changes: ["listing_id", "ds_date"],
    analytics.review_growth: ["listing_id"],
    analytics.latest_listings: ["listing_id"],
    analytics.top_reviewed_listings: ["location_alias", "rank"],
    analytics.room_type_mix: ["location_alias", "type"],
    analytics.cross_location_listings: ["listing_id"],
    analytics.location_overlap_groups: ["location_alias"],
    analytics.amenity_cooccurrence: ["amenity_a", "amenity_b"],
    analytics.superhost_share: ["location_alias", "ds_date"],
    streams.capture_counts_stream: ["location_alias", "ds_date"],
    streams.latest_listings_stream: ["listing_id"],
}


@pytest.mark.parametrize("job", list(KEYS), ids=lambda j: j.__name__)
def test_one_row_per_key(spark, odd, job):
    df = job(spark, odd)
    key = KEYS[job]
    dupes = df.groupBy(*key).count().where(F.col("count") > 1).limit(5).collect()
    assert dupes == []


def test_history_jobs_keep_every_row(spark, odd):
    rows = spark.read.parquet(f"{odd}/listing_history.parquet").count()
    assert history.conform_history(spark, odd).count() == rows
    assert history.history_quirk_fix(spark, odd).count() == rows
    assert history.append_observations(spark, odd).count() == rows + cards.listing_rows(spark, odd).count()
