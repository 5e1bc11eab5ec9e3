"""Stream jobs: restarts lose and repeat no pages, and match the batch jobs."""

import tempfile
from pathlib import Path

from pages import card_html, page_html, pages_frame, ts

from staytables.operators import analytics as AN
from staytables.operators import cards as C
from staytables.operators import observations as O
from staytables.operators.extract import extract_cards
from staytables.streaming import jobs as J

VOCAB = [("Wifi", "wifi_bool"), ("Hair dryer", "hair_dryer_bool")]


def batches(spark):
    def p(pid, day, hour, cards, loc="harbor"):
        return (pid, loc, "", 1, f"u{pid}", ts(day, hour), page_html(cards))

    first = [p(1, "2024-03-05", 10, [card_html(1), card_html(2)]), p(2, "2024-03-05", 11, [card_html(3)])]
    # a copy of page 1, a late page from an earlier day, an empty page
    second = [p(1, "2024-03-05", 10, [card_html(1), card_html(2)]), p(3, "2024-03-01", 9, [card_html(1, price="$50 / night")]),
              (4, "cove", "", 1, "u4", ts("2024-03-06"), None)]
    third = [p(5, "2024-03-07", 8, [card_html(2, price="$75 / night")], loc="cove")]
    return [first, second, third]


def test_ingest_stream_restarts_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="staytables-stream-")
    src = f"{base}/source"
    all_rows = []
    for i, rows in enumerate(batches(spark)):
        pages_frame(spark, rows).coalesce(1).write.parquet(f"{src}/arrival={i}")
        all_rows += rows
        # each run processes what has arrived so far, then stops
        J.ingest_stream(spark, f"{src}/*", f"{base}/sink", f"{base}/ck", VOCAB)
    J.ingest_stream(spark, f"{src}/*", f"{base}/sink", f"{base}/ck", VOCAB)
    got = J.read_sink(spark, f"{base}/sink", VOCAB)
    want = O.conform(O.listing_rows(extract_cards(pages_frame(spark, all_rows), keep=C.PAGE_COLUMNS), VOCAB), [c for _, c in VOCAB])
    assert got.count() == 5
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_and_counts_streams_match_batch(spark):
    base = tempfile.mkdtemp(prefix="staytables-stream-")
    src = f"{base}/source"
    all_rows = []
    for i, rows in enumerate(reversed(batches(spark))):
        pages_frame(spark, rows).coalesce(1).write.parquet(f"{src}/arrival={i}")
        all_rows += rows
        J.latest_listings_stream(spark, f"{src}/*", f"{base}/latest", f"{base}/ck1", VOCAB)
        J.capture_counts_stream(spark, f"{src}/*", f"{base}/counts", f"{base}/ck2")
    rows = O.listing_rows(extract_cards(pages_frame(spark, all_rows), keep=C.PAGE_COLUMNS), VOCAB)
    want = AN.latest_state(rows).select("listing_id", *AN.LATEST_COLUMNS)
    got = spark.read.parquet(f"{base}/latest").select("listing_id", *AN.LATEST_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    counts = {(r.location_alias, str(r.ds_date)): (r.pages, r.cards) for r in spark.read.parquet(J.latest_version(spark, f"{base}/counts")).collect()}
    assert counts == {("harbor", "2024-03-05"): (2, 3), ("harbor", "2024-03-01"): (1, 1), ("cove", "2024-03-06"): (1, 0), ("cove", "2024-03-07"): (1, 1)}
    assert {r.listing_id: r.price for r in got.collect()}[2] == 75.0


def test_latest_state_rewrites_only_parts_that_a_batch_touches(spark):
    base = tempfile.mkdtemp(prefix="staytables-stream-")
    run = lambda: J.latest_listings_stream(spark, f"{base}/source/*", f"{base}/latest", f"{base}/ck", VOCAB)
    many = [(i, "harbor", "", 1, f"u{i}", ts("2024-03-01"), page_html([card_html(20 * i + k) for k in range(20)])) for i in range(10)]
    pages_frame(spark, many).write.parquet(f"{base}/source/arrival=0")
    run()
    files = lambda: {p for p in Path(f"{base}/latest").rglob("*.parquet")}
    before = files()
    pages_frame(spark, [(99, "harbor", "", 1, "u", ts("2024-03-02"), page_html([card_html(7, price="$5 / night")]))]).write.parquet(f"{base}/source/arrival=1")
    run()
    assert len(before) > 30 and len(before - files()) == len(files() - before) == 1
    found = {r.listing_id: r.price for r in spark.read.parquet(f"{base}/latest").collect()}
    assert len(found) == 200 and found[7] == 5.0 and found[8] == 1250.0
