"""Search planning: which search pages to fetch, from the catalog and from
the banners of captured first pages.

Planning runs in two steps because the page count of a search is only known
from its first page: :func:`search_plan` lists first pages, a fetcher
captures them, then :func:`page_urls` lists the remaining pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Host of search pages.
SEARCH_SITE = "https://www.example.com"
# Listings per result page and the site's page cap for '300+' results.
PER_PAGE = 20
CAPPED_PAGES = 15

# '{start} – {end} of {total} places to stay', with an en dash.
BANNER_PATTERN = r"^(\S+) \x{2013} (\S+) of (\S+) places to stay$"


def location_catalog(locations: DataFrame, site: str = SEARCH_SITE) -> DataFrame:
    """Each location with its search base URL and display name (slug before the first '--')."""
    return locations.select(
        "position",
        "location_alias",
        F.concat(F.lit(site), F.lit("/s/"), F.col("slug"), F.lit("/homes")).alias("base_url"),
        F.substring_index(F.col("slug"), "--", 1).alias("display_name"),
    )


def search_alias(location_alias: F.Column, search_filter: F.Column) -> F.Column:
    """Location alias, plus '_' + label unless the label is empty."""
    return F.when(search_filter == "", location_alias).otherwise(F.concat(location_alias, F.lit("_"), search_filter))


def search_plan(locations: DataFrame, filters: DataFrame, site: str = SEARCH_SITE) -> DataFrame:
    """Every location expanded into one row per search filter.

    The filters are read once, as a scalar subquery holding all of them, and
    exploded within each location's row.
    """
    every = filters.agg(F.collect_list(F.struct("search_filter", "query"))).scalar()
    searches = locations.select("location_alias", "slug", every.alias("filters")).select(
        "location_alias", "slug", F.explode("filters").alias("f")
    )
    base = F.concat(F.lit(site), F.lit("/s/"), F.col("slug"), F.lit("/homes"))
    query = F.col("f.query")
    url = F.when(query == "", base).otherwise(F.concat(base, F.lit("?"), query))
    return searches.select(
        "location_alias",
        F.col("f.search_filter").alias("search_filter"),
        url.alias("page_url"),
        search_alias(F.col("location_alias"), F.col("f.search_filter")).alias("search_alias"),
    )


def result_counts(banners: DataFrame) -> DataFrame:
    """range_start, range_end, n_results and is_capped parsed from banner_text."""
    text = F.col("banner_text")
    ok = text.rlike(BANNER_PATTERN)

    def part(i: int) -> F.Column:
        return F.when(ok, F.regexp_extract(text, BANNER_PATTERN, i))

    def integer(s: F.Column) -> F.Column:
        return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))

    total = part(3)
    total_ok = total.rlike(r"^[0-9]+\+?$")
    n_results = F.when(total_ok, F.regexp_extract(total, r"^([0-9]+)", 1).try_cast("int"))
    return banners.select(
        "page_id",
        integer(part(1)).alias("range_start"),
        integer(part(2)).alias("range_end"),
        n_results.alias("n_results"),
        F.when(n_results.isNotNull(), total.endswith("+")).alias("is_capped"),
    )


def n_pages(banner_text: F.Column, per_page: int = PER_PAGE) -> F.Column:
    """15 for a '300+' total; ceil(total / per_page) for a plain integer total; else 1."""
    total = F.regexp_extract(banner_text, r"(?U) of (\S+) places to stay", 1)
    plain = total.rlike(r"^[0-9]+$")
    return (
        F.when(banner_text.contains("300+"), F.lit(CAPPED_PAGES))
        .when(plain, F.ceil(total.cast("double") / per_page).cast("int"))
        .otherwise(F.lit(1))
    )


def page_counts(first_pages: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """``n_pages`` of each first page from its banner (null banner gives 1)."""
    return first_pages.withColumn("n_pages", F.coalesce(n_pages(F.col("banner_text"), per_page), F.lit(1)))


def next_page_url(base: F.Column, offset: F.Column) -> F.Column:
    sep = F.when(base.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.concat(base, sep, F.lit("items_offset="), offset.cast("string"))


def page_urls(searches: DataFrame, per_page: int = PER_PAGE, keep: list[str] | None = None) -> DataFrame:
    """One row per page after the first: page_no, items_offset and URL.

    ``searches`` holds ``page_url`` (the first page) and ``n_pages``. The
    page index comes from ``sequence`` inside the row, so no join is needed.
    """
    keep = keep or []
    i = F.explode(F.when(F.col("n_pages") > 1, F.sequence(F.lit(1), F.col("n_pages") - 1)).otherwise(F.array().cast("array<int>")))
    exploded = searches.select("page_id", *keep, "page_url", i.alias("i"))
    offset = (F.col("i") * per_page).cast("int")
    return exploded.select(
        "page_id",
        *keep,
        (F.col("i") + 1).cast("int").alias("page_no"),
        offset.alias("items_offset"),
        next_page_url(F.col("page_url"), offset).alias("page_url"),
    )


def last_capture(observations: DataFrame) -> DataFrame:
    """Date of each location's latest observation (``ds_date`` column)."""
    return observations.groupBy("location_alias").agg(F.max("ds_date").alias("last_date"))


def captured_on(observations: DataFrame, run_date: dt.date) -> DataFrame:
    """Locations with an observation on ``run_date`` (one row each)."""
    return observations.where(F.col("ds_date") == F.lit(run_date)).select("location_alias").distinct()


def due_locations(locations: DataFrame, last: DataFrame, captured: DataFrame) -> DataFrame:
    """Catalog locations not captured on the run date, with their last capture date."""
    due = locations.join(captured, "location_alias", "left_anti")
    return due.join(last, "location_alias", "left").select("position", "location_alias", "last_date")


def missing_pages(first_pages: DataFrame, pages: DataFrame, window_hours: int = 6, per_page: int = PER_PAGE) -> DataFrame:
    """Expected later pages of each captured search that were never captured.

    ``first_pages`` carry page_id, location_alias, search_filter, page_url,
    ds and n_pages. A page is present when a capture with the same search,
    page number and URL lies within ``window_hours`` after the first page.
    """
    expected = page_urls(first_pages.withColumnRenamed("ds", "first_ds"), per_page, keep=["location_alias", "search_filter", "first_ds"])
    captured = pages.select(
        "location_alias", "search_filter", "page_no", F.col("page_url").alias("got_url"), F.col("ds").alias("got_ds")
    )
    cond = [
        expected["location_alias"] == captured["location_alias"],
        expected["search_filter"] == captured["search_filter"],
        expected["page_no"] == captured["page_no"],
        expected["page_url"] == captured["got_url"],
        captured["got_ds"] >= expected["first_ds"],
        captured["got_ds"] <= expected["first_ds"] + F.expr(f"INTERVAL {window_hours} HOURS"),
    ]
    absent = expected.join(captured, cond, "left_anti")
    return absent.select("page_id", "page_no", "page_url")


def recapture_plan(facts: DataFrame, plan: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Pages still to fetch so that every search of the plan is complete.

    ``facts`` are one day's captures with location_alias, search_filter, page_no,
    ds, page_id, banner_text and n_cards. A capture is usable if it shows a card or
    a result banner; access checks and empty pages show neither. A search's latest
    usable first page says how many pages it has. Without one, only the first page
    is listed, since the others are not known before it is captured.
    """
    search = ["location_alias", "search_filter"]
    usable = facts.where((F.col("n_cards") > 0) | F.col("banner_text").isNotNull())
    pages = F.coalesce(n_pages(F.col("banner_text"), per_page), F.lit(1))
    first = usable.where("page_no = 1").groupBy(*search).agg(F.max_by(pages, F.struct("ds", "page_id")).alias("n_pages"))
    later = F.when(F.col("n_pages") > 1, F.sequence(F.lit(2), F.col("n_pages"))).otherwise(F.array().cast("array<int>"))
    wanted = F.when(F.col("n_pages").isNull(), F.array(F.lit(1))).otherwise(later)
    expected = plan.join(first, search, "left").select(*search, "page_url", F.explode(wanted).alias("page_no"))
    missing = expected.join(usable.select(*search, "page_no").distinct(), [*search, "page_no"], "left_anti")
    url = F.when(F.col("page_no") == 1, F.col("page_url")).otherwise(next_page_url(F.col("page_url"), (F.col("page_no") - 1) * per_page))
    return missing.select(*search, "page_no", url.alias("page_url"))
