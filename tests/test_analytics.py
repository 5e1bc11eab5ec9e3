"""Analytics checked against brute-force pandas versions on small invented observations."""

import datetime as dt
import itertools
import random

import pandas as pd
from pyspark.sql import functions as F

from staytables.operators import analytics as AN
from staytables.operators import graph
from staytables.operators import sampling

VOCAB = [("Wifi", "wifi_bool"), ("Pool", "pool_bool"), ("Gym", "gym_bool")]
SCHEMA = (
    "listing_id bigint, page_id bigint, location_alias string, search_filter string, ds timestamp_ntz, ds_date date, "
    "card_pos int, title string, type string, price double, avg_rating double, n_reviews double, "
    "wifi_bool boolean, pool_bool boolean, gym_bool boolean"
)


def observations(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        day = dt.date(2024, 3, 1) + dt.timedelta(days=rnd.randrange(4))
        ds = dt.datetime.combine(day, dt.time(rnd.randrange(24), rnd.choice([0, 30])))
        lid = rnd.choice([None] + list(range(1, 25)))
        loc = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c"])
        rows.append((
            lid, rnd.choice([None, 100 + rnd.randrange(5)]), loc, rnd.choice(["", "", "super_hosts"]), ds, day,
            rnd.choice([None, 0, 1]), f"t{lid}", rnd.choice(["Room", None]), rnd.choice([None, 50.0, 60.0, 70.0]),
            rnd.choice([None, 4.5]), rnd.choice([None, float(rnd.randrange(50))]),
            rnd.random() < 0.5, rnd.random() < 0.3, rnd.random() < 0.2,
        ))
    rows += rows[:20]  # repeated rows
    return rows


def frames(spark):
    rows = observations()
    return spark.createDataFrame(rows, SCHEMA), pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def as_set(df):
    return sorted((tuple(None if (isinstance(v, float) and v != v) else (round(v, 9) if isinstance(v, float) else v) for v in r) for r in df), key=repr)


def test_presence_changes(spark):
    sdf, pdf = frames(spark)
    got = as_set(AN.presence_changes(sdf).collect())
    p = pdf[pdf.search_filter == ""]
    want = []
    for loc, g in p.groupby("location_alias"):
        days = sorted(g.ds_date.unique())
        sets = {d: set(g[(g.ds_date == d) & g.listing_id.notna()].listing_id.astype(int)) for d in days}
        for prev, cur in zip(days, days[1:]):
            want += [(loc, cur, prev, lid, "new") for lid in sets[cur] - sets[prev]]
            want += [(loc, cur, prev, lid, "gone") for lid in sets[prev] - sets[cur]]
    assert got == as_set(want)


def test_price_changes_and_review_growth(spark):
    sdf, pdf = frames(spark)
    p = pdf[pdf.price.notna() & pdf.listing_id.notna()].copy()
    p["neg"] = -p.price
    daily = p.sort_values(["ds", "neg"]).groupby(["listing_id", "ds_date"]).tail(1).sort_values(["listing_id", "ds_date"])
    want = []
    for lid, g in daily.groupby("listing_id"):
        prev = None
        for _, r in g.iterrows():
            if prev is not None and prev.price != r.price:
                want.append((int(lid), r.ds_date, prev.ds_date, prev.price, r.price, r.price - prev.price))
            prev = r
    assert as_set(AN.price_changes(sdf).collect()) == as_set(want)
    c = pdf[pdf.n_reviews.notna() & pdf.listing_id.notna()]
    want = []
    for lid, g in c.groupby("listing_id"):
        first = g.sort_values(["ds", "n_reviews"], ascending=[True, False]).iloc[0]
        last = g.sort_values(["ds", "n_reviews"], ascending=[False, False]).iloc[0]
        want.append((int(lid), first.ds.to_pydatetime(), last.ds.to_pydatetime(), first.n_reviews, last.n_reviews, last.n_reviews - first.n_reviews))
    assert as_set(AN.review_growth(sdf).collect()) == as_set(want)


def test_latest_merge_equals_recompute(spark):
    sdf, _ = frames(spark)
    whole = AN.latest_state(sdf)
    a, b = sdf.randomSplit([0.5, 0.5], seed=7)
    merged = AN.merge_latest(AN.merge_latest(AN.latest_state(b), AN.latest_state(a)), AN.latest_state(a))
    assert as_set(merged.collect()) == as_set(whole.collect())
    assert whole.count() == sdf.where(F.col("listing_id").isNotNull()).select("listing_id").distinct().count()


def test_top_k_salted_equals_plain_ranking(spark):
    sdf, pdf = frames(spark)
    latest = AN.latest_state(sdf).where(F.col("n_reviews").isNotNull())
    top = AN.top_k_per_group(latest, ["location_alias"], [F.col("n_reviews").desc(), F.col("listing_id")], 3, salts=4, salt_key="listing_id")
    got = as_set(top.select("location_alias", "rank", "listing_id").collect())
    lp = latest.toPandas().sort_values(["location_alias", "n_reviews", "listing_id"], ascending=[True, False, True])
    want = []
    for loc, g in lp.groupby("location_alias"):
        want += [(loc, i + 1, int(lid)) for i, lid in enumerate(g.listing_id.head(3))]
    assert got == as_set(want)


def test_cooccurrence_and_prevalence(spark):
    sdf, pdf = frames(spark)
    p = pdf[pdf.listing_id.notna()]
    offers = p.groupby("listing_id")[["wifi_bool", "pool_bool", "gym_bool"]].any()
    want = []
    for (la, ca), (lb, cb) in itertools.combinations(VOCAB, 2):
        n = int((offers[ca] & offers[cb]).sum())
        if n:
            want.append((la, lb, n))
    assert as_set(AN.amenity_cooccurrence(sdf, VOCAB).collect()) == as_set(want)
    per_loc = p.groupby(["location_alias", "listing_id"])[["wifi_bool", "pool_bool", "gym_bool"]].any().reset_index()
    want = []
    for loc, g in per_loc.groupby("location_alias"):
        for label, c in VOCAB:
            want.append((loc, label, len(g), int(g[c].sum()), g[c].sum() / len(g)))
    assert as_set(AN.amenity_prevalence(sdf, VOCAB).collect()) == as_set(want)


def test_overlap_groups_against_union_find(spark):
    obs = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "d"), (4, "e"), (4, "f"), (5, "f"), (5, "a"), (6, None), (None, "g")],
        "listing_id bigint, location_alias string",
    ).where(F.col("location_alias").isNotNull())
    locations = spark.createDataFrame([(x,) for x in "abcdefgh"], "location_alias string")
    got = {r.location_alias: (r.group_alias, r.group_size) for r in graph.location_overlap_groups(locations, obs).collect()}
    assert got == {
        "a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "e": ("a", 5), "f": ("a", 5),
        "d": ("d", 1), "g": ("g", 1), "h": ("h", 1),
    }


def test_sample_is_repeatable_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(i % 37, f"x{i % 11}") for i in range(500)], "a int, b string")
    s1 = sorted(sampling.sample_rows(df, 25, 42).collect())
    s2 = sorted(sampling.sample_rows(df.repartition(7), 25, 42).collect())
    s3 = sorted(sampling.sample_rows(df, 25, 43).collect())
    assert s1 == s2 and s1 != s3 and len(s1) == 25
    counts = df.groupBy("a", "b").count().collect()
    got = pd.Series([tuple(r) for r in s1]).value_counts()
    assert all(got[(r.a, r.b)] <= r["count"] for r in counts if (r.a, r.b) in got)
    assert sampling.sample_rows(df, 10_000, 1).count() == 500


def test_slice_rows(spark):
    df = spark.createDataFrame([(i, f"u{i}") for i in range(20)], "k int, u string")
    assert [r.k for r in sampling.slice_rows(df, [F.col("k")], n=3).collect()] == [0, 1, 2]
    assert [r.k for r in sampling.slice_rows(df, [F.col("k")], n=2, offset=5).collect()] == [5, 6]
    assert [r.k for r in sampling.slice_rows(df, [F.col("k")], n=2, from_end=True).collect()] == [19, 18]


def test_listing_first_seen(spark):
    sdf, pdf = frames(spark)
    got = as_set(AN.listing_first_seen(sdf).collect())
    p = pdf[pdf.listing_id.notna()]
    want = []
    for (loc, lid), g in p.groupby(["location_alias", "listing_id"]):
        want.append((loc, int(lid), g.ds_date.min(), g.ds_date.max(), g.ds_date.nunique(), len(g)))
    assert got == as_set(want)


def test_price_by_room_type(spark):
    sdf, pdf = frames(spark)
    got = as_set(AN.price_by_room_type(sdf).collect())
    p = pdf[pdf.price.notna()].copy()
    p["month"] = p.ds_date.map(lambda d: d.replace(day=1))
    want = []
    for (loc, month, typ), g in p.groupby(["location_alias", "month", "type"], dropna=False):
        typ = None if typ != typ else typ
        want.append((loc, month, typ, g.listing_id.dropna().nunique(), len(g), g.price.min(), g.price.mean(), g.price.max()))
    assert got == as_set(want)


def test_prices_by_day_equal_a_plain_loop(spark):
    obs, _ = frames(spark)
    groups = {}
    for r in obs.collect():
        groups.setdefault((r.location_alias, r.search_filter, r.ds_date), []).append(r.price)
    rows = AN.price_by_location_day(obs).collect()
    assert len(rows) == len(groups)
    for *key, observations, priced, least, most, mean in rows:
        prices = [p for p in groups[tuple(key)] if p is not None]
        assert (observations, priced) == (len(groups[tuple(key)]), len(prices))
        assert (least, most) == ((min(prices), max(prices)) if prices else (None, None))
        assert mean is None if not prices else abs(mean - sum(prices) / len(prices)) < 1e-9


def test_room_type_shares_equal_a_plain_count(spark):
    rows = [("a", "Room"), ("a", "Room"), ("a", None), ("a", "Loft"), ("b", "Loft")]
    found = AN.room_type_mix(spark.createDataFrame(rows, "location_alias string, type string")).collect()
    assert {tuple(r) for r in found} == {("a", "Room", 2, 0.5), ("a", None, 1, 0.25), ("a", "Loft", 1, 0.25), ("b", "Loft", 1, 1.0)}


def test_superhost_share_equals_plain_sets(spark):
    obs, _ = frames(spark)
    found = {}
    for r in obs.collect():
        both = found.setdefault((r.location_alias, r.ds_date), {"": set(), "super_hosts": set()})
        both[r.search_filter].add(r.listing_id)
    rows = AN.superhost_share(obs).collect()
    assert len(rows) == len(found)
    for r in rows:
        both = found[r.location_alias, r.ds_date]
        listed = both[""] - {None}
        assert (r.all_listings, r.superhost_listings) == (len(listed), len(listed & both["super_hosts"]))
        assert r.share == (len(listed & both["super_hosts"]) / len(listed) if listed else None)
