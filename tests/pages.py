"""Builds small search-result pages for tests. All content is made up for the tests."""

from __future__ import annotations

import datetime as dt
from html import escape

from staytables.schema import PAGES_SCHEMA


def card_html(
    listing_id: int = 17,
    title: str = "Quiet loft & patio - null - Harbor",
    top: str | None = "Entire loft in Harbor",
    room: str | None = "4 guests · 2 bedrooms · 3 beds · 1.5 baths",
    amenities: str | None = "Wifi · Hair dryer",
    price: str | None = "$1,250 / night",
    rating: str | None = "4.85&nbsp;(120)",
    legacy: bool = True,
    classes: str = "_8ssblpx",
) -> str:
    parts = [f'<div class="{classes}"><div>']
    parts.append(f'<meta itemprop="name" content="{escape(title)}">')
    parts.append(f'<a href="/rooms/{listing_id}?source_impression_id=x{listing_id}"></a>')
    if top is not None:
        parts.append(f'<div class="_1tanv1h">{top}</div>')
    if room is not None:
        room_html = room.replace(" · ", '<span aria-hidden="true"> · </span>')
        parts.append(f'<div class="_kqh46o">{room_html}</div>')
    if amenities is not None:
        parts.append(f'<div class="_kqh46o">{amenities}</div>')
    if price is not None:
        parts.append(f'<div class="_ls0e43"><div><span class="_krjbj">Price:</span><span>{price}</span></div></div>')
    if rating is not None:
        parts.append(f'<span class="_18khxk1"><span>{rating.split("&")[0]}</span>&{rating.split("&", 1)[1]}</span>')
        if legacy:
            r = rating.split("&")[0]
            c = rating.split("(")[1].rstrip(")")
            parts.append(f'<div class="_vaj62s">Rating {r} out of 5;{r}<span class="_krjbj">{c} reviews</span>&nbsp;({c})</div>')
    parts.append("</div></div>")
    return "".join(parts)


def page_html(cards: list[str], banner: str | None = "1 – 20 of 41 places to stay", script: str = "") -> str:
    head = f"<!DOCTYPE html><html><head><title>t</title><script>{script}</script></head><body><main>"
    ban = f'<div class="_1h559tl">{banner}</div>' if banner is not None else ""
    return head + ban + '<div class="_fhph4u">' + "".join(cards) + "</div></main></body></html>"


def pages_frame(spark, rows: list[tuple]):
    """rows: (page_id, location_alias, search_filter, page_no, page_url, ds, html)."""
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def ts(day: str, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour, minutes=minute)
