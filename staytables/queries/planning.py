"""Jobs that plan searches and check how complete the captures were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytables.operators.extract import extract_page_facts
from staytables.operators.observations import parse_ds
from staytables.plans import planning as P
from staytables.sources.tables import Tables


def _history_days(t: Tables) -> DataFrame:
    h = t.history().select("location_alias", "ds")
    return h.select("location_alias", F.to_date(parse_ds(F.col("ds"))).alias("ds_date"))


def default_run_date(spark: SparkSession, root: str) -> dt.date:
    """The latest capture date in the stored history (one scalar)."""
    row = _history_days(Tables(spark, root)).agg(F.max("ds_date")).first()
    return row[0]


def location_catalog(spark: SparkSession, root: str, site: str = P.SEARCH_SITE) -> DataFrame:
    return P.location_catalog(Tables(spark, root).locations(), site)


def search_plan(spark: SparkSession, root: str, site: str = P.SEARCH_SITE) -> DataFrame:
    t = Tables(spark, root)
    return P.search_plan(t.locations(), t.search_filters(), site)


def last_capture(spark: SparkSession, root: str) -> DataFrame:
    """Date of each location's latest stored observation."""
    return P.last_capture(_history_days(Tables(spark, root)))


def due_locations(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Catalog locations never captured or not captured on ``run_date``."""
    t = Tables(spark, root)
    run_date = run_date or default_run_date(spark, root)
    days = _history_days(t)
    return P.due_locations(t.locations(), P.last_capture(days), P.captured_on(days, run_date))


def _page_days(t: Tables) -> DataFrame:
    return t.pages().select("location_alias", F.to_date("ds").alias("ds_date"))


def plan_first_pages(
    spark: SparkSession, root: str, run_date: dt.date | None = None, site: str = P.SEARCH_SITE
) -> DataFrame:
    """First-page URLs of every filter of every location not yet captured on ``run_date``.

    A location counts as captured when the history or the captured pages
    hold anything of it dated ``run_date``.
    """
    t = Tables(spark, root)
    run_date = run_date or default_run_date(spark, root)
    captured = P.captured_on(_history_days(t), run_date).unionByName(P.captured_on(_page_days(t), run_date))
    due = t.locations().join(captured, "location_alias", "left_anti")
    plan = P.search_plan(due, t.search_filters(), site)
    return plan.select("location_alias", "search_filter", "search_alias", "page_url")


def first_page_banners(t: Tables) -> DataFrame:
    """Distinct first pages with their banner text and page count."""
    first = t.pages().where(F.col("page_no") == 1)
    facts = extract_page_facts(first, keep=["location_alias", "search_filter", "page_url", "ds"])
    return P.page_counts(facts.dropDuplicates(["page_id"]))


def page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of result pages of each search, from its first page's banner."""
    counts = first_page_banners(Tables(spark, root))
    return counts.select("page_id", "location_alias", "search_filter", "n_pages")


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.result_counts(first_page_banners(Tables(spark, root)))


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs of the pages after the first, for every captured first page."""
    return P.page_urls(first_page_banners(Tables(spark, root)))


def plan_next_pages(spark: SparkSession, root: str) -> DataFrame:
    urls = P.page_urls(first_page_banners(Tables(spark, root)), keep=["location_alias", "search_filter"])
    return urls.select("page_id", "location_alias", "search_filter", "page_no", "page_url")


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.missing_pages(first_page_banners(t), t.pages())


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per location and day: searches, pages, cards and empty or blocked pages."""
    t = Tables(spark, root)
    facts = extract_page_facts(t.pages(), keep=["location_alias", "search_filter", "page_no", "ds"])
    pages = facts.dropDuplicates(["page_id"]).withColumn("ds_date", F.to_date("ds"))
    return pages.groupBy("location_alias", "ds_date").agg(
        F.count_distinct(F.when(F.col("page_no") == 1, F.col("search_filter"))).alias("searches"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_cards").cast("bigint").alias("cards"),
        F.count_if(F.col("n_cards") == 0).alias("empty_pages"),
    )


def duplicate_page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Search pages captured more than once on one day.

    Only a digest of each page's html is shuffled, not the html itself.
    """
    pages = Tables(spark, root).pages().select(
        "location_alias",
        "search_filter",
        "page_url",
        F.to_date("ds").alias("ds_date"),
        "page_id",
        F.sha2(F.col("html"), 256).alias("digest"),
    )
    grouped = pages.groupBy("location_alias", "search_filter", "page_url", "ds_date").agg(
        F.count_distinct("page_id").alias("captures"),
        F.count(F.lit(1)).alias("rows"),
        F.min("digest").alias("lo"),
        F.max("digest").alias("hi"),
    )
    return grouped.where(F.col("captures") > 1).select(
        "location_alias",
        "search_filter",
        "page_url",
        "ds_date",
        "captures",
        (F.col("rows") - F.col("captures")).alias("repeated_rows"),
        F.coalesce(F.col("lo") == F.col("hi"), F.lit(True)).alias("same_html"),
    )


def recapture_plan(spark: SparkSession, root: str, run_date: dt.date | None = None, site: str = P.SEARCH_SITE) -> DataFrame:
    """Every page still to fetch to complete a capture day that was interrupted or blocked; the latest day by default."""
    t = Tables(spark, root)
    run_date = run_date or t.pages().agg(F.max(F.to_date("ds"))).first()[0]
    day = t.pages().where(F.to_date("ds") == F.lit(run_date))
    facts = extract_page_facts(day, keep=["location_alias", "search_filter", "page_no", "ds"])
    return P.recapture_plan(facts, P.search_plan(t.locations(), t.search_filters(), site))
