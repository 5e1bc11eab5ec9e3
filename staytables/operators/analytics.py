"""Analytics over listing observations (rows from pages and stored history).

All operators take observation rows carrying ``listing_id`` (the number
after '/rooms/' in the URL) and ``page_id`` (null for stored history).
Grouped reductions use combinable aggregates (counts, min/max of ordered
structs) so hot keys, such as a location holding a third of the rows, are
reduced map-side before any shuffle. Windows only ever run over rows that
were first reduced to one per (key, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns of the latest-state listing table, after its key.
LATEST_COLUMNS = ["ds", "location_alias", "title", "type", "price", "avg_rating", "n_reviews"]


def price_by_location_day(obs: DataFrame) -> DataFrame:
    return obs.groupBy("location_alias", "search_filter", "ds_date").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def price_by_room_type(obs: DataFrame) -> DataFrame:
    """Nightly price by location, month and listing type over priced observations:
    distinct listings, observations and min / average / max price.

    All aggregates combine map-side; the distinct listing count is planned
    as a two-level aggregate keyed by listing, so a hot location still
    spreads over many tasks.
    """
    priced = obs.where(F.col("price").isNotNull()).select(
        "location_alias", F.trunc("ds_date", "month").alias("month"), "type", "listing_id", "price"
    )
    return priced.groupBy("location_alias", "month", "type").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("observations"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def approx_price_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of price per location and month (t-digest-like sketch).

    ``percentile_approx`` with accuracy ``A`` keeps each answer within
    ``1/A`` of the exact rank, far inside a 1% rank tolerance.
    """
    priced = obs.where(F.col("price").isNotNull()).select(
        "location_alias", F.trunc("ds_date", "month").alias("month"), "price"
    )
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    agg = priced.groupBy("location_alias", "month").agg(F.count(F.lit(1)).alias("priced"), q.alias("q"))
    return agg.select(
        "location_alias", "month", "priced", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def distinct_listings_per_location(obs: DataFrame) -> DataFrame:
    return obs.groupBy("location_alias", "ds_date").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("observations"),
    )


def listing_first_seen(obs: DataFrame) -> DataFrame:
    """First and last capture day of each listing in each location, the number
    of distinct days it was seen and its observation count.

    Keyed by location and listing, so a location holding a third of the rows
    still spreads over many tasks; every aggregate combines map-side.
    """
    return obs.where(F.col("listing_id").isNotNull()).groupBy("location_alias", "listing_id").agg(
        F.min("ds_date").alias("first_seen"),
        F.max("ds_date").alias("last_seen"),
        F.count_distinct("ds_date").alias("days_seen"),
        F.count(F.lit(1)).alias("observations"),
    )


def approx_distinct_listings(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct listings per location (default 1% error)."""
    return obs.groupBy("location_alias").agg(F.approx_count_distinct("listing_id", rsd).alias("listings_estimate"))


def _listing_offers(obs: DataFrame, flags: list[str], keys: list[str]) -> DataFrame:
    """One row per ``keys`` with each flag OR-ed over its observations."""
    return obs.where(F.col("listing_id").isNotNull()).groupBy(*keys).agg(
        *[F.max(F.col(c)).alias(c) for c in flags]
    )


def amenity_prevalence(obs: DataFrame, vocabulary: list[tuple[str, str]]) -> DataFrame:
    """Share of a location's distinct listings that offer each vocabulary amenity."""
    flags = [c for _, c in vocabulary]
    offers = _listing_offers(obs, flags, ["location_alias", "listing_id"])
    totals = offers.groupBy("location_alias").agg(
        F.count(F.lit(1)).alias("listings"), *[F.count_if(F.col(c)).alias(c) for c in flags]
    )
    cells = F.array(*[F.struct(F.lit(label).alias("amenity"), F.col(c).alias("offering")) for label, c in vocabulary])
    long = totals.select("location_alias", "listings", F.explode(cells).alias("x"))
    return long.select(
        "location_alias",
        "x.amenity",
        "listings",
        "x.offering",
        (F.col("x.offering") / F.col("listings")).alias("share"),
    )


def _pair_count_batches(batches, flags: list[str]):
    import numpy as np
    import pyarrow as pa

    k = len(flags)
    total = np.zeros((k, k), dtype=np.int64)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        cols = [batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False) for c in flags]
        x = np.stack([np.asarray(c, dtype=bool) for c in cols], axis=1).astype(np.int64)
        total += x.T @ x
    ii, jj = np.triu_indices(k, 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(ii.astype(np.int32)), pa.array(jj.astype(np.int32)), pa.array(total[ii, jj])],
        names=["i", "j", "listings"],
    )


def amenity_cooccurrence(obs: DataFrame, vocabulary: list[tuple[str, str]]) -> DataFrame:
    """Listings offering each pair of vocabulary amenities (earlier label first).

    The pairs are pairs of vocabulary columns, not of rows. Each listing is
    reduced to its flags (OR over its observations); each partition then
    multiplies its 0/1 listing-by-amenity matrix with itself (a k x k Gram
    matrix in NumPy), and the per-partition pair counts, k*(k-1)/2 small
    rows each, are summed by one grouped aggregate.
    """
    flags = [c for _, c in vocabulary]
    offers = _listing_offers(obs, flags, ["listing_id"]).select(*flags)
    schema = "i int, j int, listings bigint"
    partial = offers.mapInArrow(lambda it: _pair_count_batches(it, flags), schema)
    sums = partial.groupBy("i", "j").agg(F.sum("listings").alias("listings")).where(F.col("listings") > 0)
    labels = F.array(*[F.lit(label) for label, _ in vocabulary])
    return sums.select(
        F.element_at(labels, F.col("i") + 1).alias("amenity_a"),
        F.element_at(labels, F.col("j") + 1).alias("amenity_b"),
        F.col("listings").cast("bigint").alias("listings"),
    )


def presence_changes(obs: DataFrame, search_filter: str = "") -> DataFrame:
    """'new' and 'gone' listings of each location between consecutive capture days.

    One reduction to distinct (location, day, listing), checkpointed to the
    shared checkpoint folder, feeds everything.
    Each location's capture days (one row per day) get an index by a window;
    a second window per (location, listing) over the days it was present
    then shows, in one pass, whether the previous capture day also had it
    (else 'new') and whether the next capture day has it (else 'gone' on
    that next day). No self-joins of the presence rows.
    """
    from staytables.session import checkpoint_root

    checkpoint_root(obs.sparkSession)
    # Both branches read this small reduction; checkpointing it runs the
    # extraction below it once and cuts the lineage.
    base = (
        obs.where(F.col("search_filter") == search_filter)
        .select("location_alias", "ds_date", "listing_id")
        .distinct()
        .checkpoint()
    )
    by_day = Window.partitionBy("location_alias").orderBy("ds_date")
    days = base.select("location_alias", "ds_date").distinct().select(
        "location_alias",
        "ds_date",
        (F.row_number().over(by_day) - 1).alias("idx"),
        F.lag("ds_date").over(by_day).alias("prev_date"),
        F.lead("ds_date").over(by_day).alias("next_date"),
    )
    present = base.where(F.col("listing_id").isNotNull()).join(days, ["location_alias", "ds_date"])
    by_listing = Window.partitionBy("location_alias", "listing_id").orderBy("idx")
    steps = present.select(
        "location_alias",
        "listing_id",
        "ds_date",
        "idx",
        "prev_date",
        "next_date",
        F.lag("idx").over(by_listing).alias("prev_idx"),
        F.lead("idx").over(by_listing).alias("next_idx"),
    )
    is_new = (F.col("idx") > 0) & F.coalesce(F.col("prev_idx") != F.col("idx") - 1, F.lit(True))
    is_gone = F.col("next_date").isNotNull() & F.coalesce(F.col("next_idx") != F.col("idx") + 1, F.lit(True))
    changes = F.array_compact(
        F.array(
            F.when(is_new, F.struct(F.col("ds_date").alias("d"), F.col("prev_date").alias("p"), F.lit("new").alias("c"))),
            F.when(is_gone, F.struct(F.col("next_date").alias("d"), F.col("ds_date").alias("p"), F.lit("gone").alias("c"))),
        )
    )
    return steps.select("location_alias", "listing_id", F.explode(changes).alias("x")).select(
        "location_alias",
        F.col("x.d").alias("ds_date"),
        F.col("x.p").alias("previous_date"),
        "listing_id",
        F.col("x.c").alias("change"),
    )


def price_changes(obs: DataFrame) -> DataFrame:
    """Daily price per listing (latest priced observation, ties: lowest price) and its changes."""
    priced = obs.where(F.col("price").isNotNull() & F.col("listing_id").isNotNull())
    daily = priced.groupBy("listing_id", "ds_date").agg(
        F.max(F.struct(F.col("ds"), (-F.col("price")).alias("neg_price"))).alias("last")
    ).select("listing_id", "ds_date", (-F.col("last.neg_price")).alias("price"))
    w = Window.partitionBy("listing_id").orderBy("ds_date")
    steps = daily.select(
        "listing_id",
        "ds_date",
        F.lag("ds_date").over(w).alias("previous_date"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    return steps.where(F.col("previous_date").isNotNull() & (F.col("old_price") != F.col("new_price"))).select(
        "listing_id", "ds_date", "previous_date", "old_price", "new_price", (F.col("new_price") - F.col("old_price")).alias("change")
    )


def review_growth(obs: DataFrame) -> DataFrame:
    """Review count at a listing's first and last counted observation (ties: the larger count)."""
    counted = obs.where(F.col("n_reviews").isNotNull() & F.col("listing_id").isNotNull())
    agg = counted.groupBy("listing_id").agg(
        F.min(F.struct(F.col("ds"), (-F.col("n_reviews")).alias("neg"))).alias("first"),
        F.max(F.struct(F.col("ds"), F.col("n_reviews").alias("n"))).alias("last"),
    )
    return agg.select(
        "listing_id",
        F.col("first.ds").alias("first_ds"),
        F.col("last.ds").alias("last_ds"),
        (-F.col("first.neg")).alias("first_reviews"),
        F.col("last.n").alias("last_reviews"),
        (F.col("last.n") + F.col("first.neg")).alias("growth"),
    )


def _latest_order(df: DataFrame) -> Column:
    """Ascending key whose minimum is the latest observation: greatest ds, then
    greatest page_id, smallest search_filter, smallest card_pos, nulls last."""
    big = F.lit(9223372036854775807)
    # Local clock time as a number, without a time zone.
    minutes = (F.unix_date(F.to_date("ds")).cast("long") * 24 + F.hour("ds")) * 60 + F.minute("ds")
    micros = minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col("ds")) * 1_000_000).cast("long")
    return F.struct(
        (-micros).alias("k_ds"),
        F.coalesce(-F.col("page_id"), big).alias("k_page"),
        F.col("search_filter").isNull().alias("k_sf_null"),
        F.col("search_filter").alias("k_sf"),
        F.col("card_pos").isNull().alias("k_cp_null"),
        F.col("card_pos").alias("k_cp"),
    )


def latest_rows(obs: DataFrame) -> DataFrame:
    """Per listing, the whole latest observation (columns as given), by a grouped ``min_by``."""
    payload = F.struct(*[F.col(c) for c in obs.columns if c != "listing_id"])
    agg = obs.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.min_by(payload, _latest_order(obs)).alias("x")
    )
    return agg.select("listing_id", "x.*")


STATE_KEYS = ["page_id", "search_filter", "card_pos"]


def latest_state(obs: DataFrame) -> DataFrame:
    """The latest-state table: one row per listing with its tie-break keys."""
    return latest_rows(obs.select("listing_id", *LATEST_COLUMNS, *STATE_KEYS))


def merge_latest(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a latest-state table.

    A listing's row is replaced only when the update is later (by ds, then
    the tie-break keys). The merge is associative and commutative, so
    merging batches in any order equals recomputing over their union.
    """
    cols = ["listing_id", *LATEST_COLUMNS, *STATE_KEYS]
    return latest_rows(state.select(*cols).unionByName(updates.select(*cols)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salts: int = 64, salt_key: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a ``rank`` column.

    A group may be huge (one location can hold a third of the rows), so
    each group is first split into ``salts`` sub-groups by a hash of
    ``salt_key``; each sub-group keeps its own top ``k``; the final ranking
    then sees at most ``k * salts`` rows per group.
    """
    salt_col = F.abs(F.xxhash64(F.col(salt_key))) % salts if salt_key else F.lit(0)
    salted = df.withColumn("_salt", salt_col)
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return final.where(F.col("rank") <= k).drop("_salt", "_r")


def cross_location_listings(obs: DataFrame) -> DataFrame:
    """Listings seen under two or more location aliases (the alias set is catalog-bounded)."""
    pairs = obs.where(F.col("listing_id").isNotNull()).select("listing_id", "location_alias").distinct()
    agg = pairs.groupBy("listing_id").agg(F.sort_array(F.collect_list("location_alias")).alias("locations"))
    return agg.select("listing_id", F.size("locations").cast("bigint").alias("n_locations"), "locations").where(
        F.col("n_locations") >= 2
    )


def room_type_mix(latest: DataFrame) -> DataFrame:
    counts = latest.groupBy("location_alias", "type").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("location_alias"))
    return counts.select("location_alias", "type", "listings", (F.col("listings") / total).alias("share"))


#: The unfiltered search and the one for superhosts.
SUPERHOST_SEARCHES = ["", "super_hosts"]


def superhost_share(obs: DataFrame) -> DataFrame:
    """Per location and day, listings of the unfiltered search also found by the superhost search."""
    per_listing = obs.groupBy("location_alias", "ds_date", "listing_id").agg(
        F.max((F.col("search_filter") == "") & F.col("listing_id").isNotNull()).alias("in_all"),
        F.max(F.col("search_filter") == "super_hosts").alias("in_super"),
    )
    agg = per_listing.groupBy("location_alias", "ds_date").agg(
        F.count_if(F.col("in_all")).alias("all_listings"),
        F.count_if(F.col("in_all") & F.col("in_super")).alias("superhost_listings"),
    )
    share = F.when(F.col("all_listings") > 0, F.col("superhost_listings") / F.col("all_listings"))
    return agg.select("location_alias", "ds_date", "all_listings", "superhost_listings", share.alias("share"))


def filter_contradictions(obs: DataFrame, filters: DataFrame) -> DataFrame:
    """Observations, counted, whose type names another room type than their search asked for.

    A type names a room type by the whole words it begins with, in any case.
    Types that name none, and searches without a room type, contradict nothing.
    """
    asked = F.regexp_extract("query", r"(?:^|&)room_types\[\]=([^&]*)", 1)
    rooms = filters.select("search_filter", F.lower(F.substring_index(asked, " ", 1)).alias("asked")).where("asked != ''")
    named = F.lower(F.regexp_extract("type", r"(?iU)^\s*(?:entire|(?:private|shared|hotel) room)\b", 0))
    found = obs.where(F.col("listing_id").isNotNull()).withColumn("named", F.substring_index(F.trim(F.regexp_replace(named, r"(?U)\s+", " ")), " ", 1))
    wrong = found.where("named != ''").join(rooms.distinct(), "search_filter").where("named != asked")
    return wrong.groupBy("location_alias", "search_filter", "listing_id", "type").agg(F.count(F.lit(1)).alias("observations"))


def price_index(sightings: DataFrame) -> DataFrame:
    """Chained price index of each location, 100 on its first day with a price.

    ``sightings`` has location_alias, ds_date, listing_id and price. A listing's
    price of a day is its lowest above 0. Days are compared by listings priced on
    both, so that a changing mix is no price change; the geometric mean of
    their ratios moves the index, and days without such listings leave it as it is.

    Only the first window sees listings. It looks at one listing of a location at
    a time; all later steps work on a row per location and pair of days.
    """
    known = sightings.where("price > 0 and not isnan(price) and location_alias is not null and ds_date is not null and listing_id is not null")
    daily = known.groupBy("location_alias", "listing_id", "ds_date").agg(F.min("price").alias("price"))
    own = Window.partitionBy("location_alias", "listing_id").orderBy("ds_date")
    moves = daily.select(
        "location_alias", "ds_date", F.lag("ds_date").over(own).alias("before"), (F.log("price") - F.log(F.lag("price").over(own))).alias("step")
    )
    moves = moves.groupBy("location_alias", "ds_date", "before").agg(F.count(F.lit(1)).alias("matched"), F.avg("step").alias("step"))

    by_location = Window.partitionBy("location_alias").orderBy("ds_date")
    days = moves.select("location_alias", "ds_date").distinct().withColumn("before", F.lag("ds_date").over(by_location))
    steps = days.join(moves, ["location_alias", "ds_date", "before"], "left")
    total = F.sum(F.coalesce("step", F.lit(0.0))).over(by_location.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select(
        "location_alias", "ds_date", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), F.exp("step").alias("ratio"), (100 * F.exp(total)).alias("price_index")
    )
