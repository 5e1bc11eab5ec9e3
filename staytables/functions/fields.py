"""Column expressions that clean raw card and snapshot text fields.

All functions take and return ``Column`` objects and compile to native Spark
expressions (no Python UDFs), so they run inside whole-stage codegen.
Regular expressions use ``(?U)`` where white space must include the
no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a listing's name and its area inside the card title.
TITLE_SEPARATOR = " - null - "
# Separator between listing type and location in the card's top row.
TOP_ROW_SEPARATOR = " in "
# Separator between room facts and between amenity labels on a card.
DOT_SEPARATOR = " · "

# An amount after '$': digits, optional thousands groups, optional decimals.
PRICE_PATTERN = r"\$([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)"
# '4.85<space>(1,024)', the space being any white space.
RATING_PATTERN = r"(?U)^([0-9]+(?:\.[0-9]+)?)\s+\(([0-9]+(?:,[0-9]{3})*)\)\z"
# 'Rating 4.67 out of 5;4.67333 reviews (333)' with a plain or no-break space.
LEGACY_RATING_PATTERN = (
    r"^Rating ([0-9]+(?:\.[0-9]+)?) out of 5;[0-9.,]+ reviews[ \x{00A0}]\(([0-9]+(?:,[0-9]{3})*)\)\z"
)
# The earlier notebook read the run-together score after ';' and needed a
# no-break space before a plain integer count.
LEGACY_RATING_COMPAT_PATTERN = r";([0-9]+(?:\.[0-9]+)?) reviews\x{00A0}\(([0-9]+)\)\z"

# A whole list literal of quoted strings, with an optional last comma.
_ITEM = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
LIST_PATTERN = rf"(?s)^\s*+\[\s*+(?:{_ITEM}\s*+(?:,\s*+{_ITEM}\s*+)*+(?:,\s*+)?+)?+\]\s*+\z"


def _group(text: Column, pattern: str, idx: int) -> Column:
    """Regex group, or null when the pattern does not match."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, idx))


def _number(text: Column) -> Column:
    """A plain decimal number with optional thousands commas, else null."""
    cleaned = F.regexp_replace(text, ",", "")
    return F.when(cleaned.rlike(r"^[0-9]+(\.[0-9]+)?\z"), cleaned.cast("double"))


def clean_url(href: Column, site: str) -> Column:
    """Site prefix plus the href, cut before the first '?' (tracking query)."""
    return F.substring_index(F.concat(F.lit(site), href), "?", 1)


def listing_id(url: Column) -> Column:
    """The digits after '/rooms/' as a bigint, null if none."""
    digits = F.regexp_extract(url, r"/rooms/([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def clean_title(title_text: Column) -> Column:
    """Text before the first ' - null - '; the whole title when absent."""
    return F.substring_index(title_text, TITLE_SEPARATOR, 1)


def listing_type(top_row_text: Column) -> Column:
    """Top row before the first ' in ' (the whole text when there is none)."""
    return F.substring_index(top_row_text, TOP_ROW_SEPARATOR, 1)


def listing_location(top_row_text: Column) -> Column:
    """Everything after the first ' in ', null when there is none."""
    pos = F.instr(top_row_text, TOP_ROW_SEPARATOR)
    return F.when(pos > 0, top_row_text.substr(pos + F.lit(len(TOP_ROW_SEPARATOR)), F.lit(1 << 30)))


def location_compat(top_row_text: Column) -> Column:
    """The earlier scraper's location: the piece between the first and second ' in '."""
    pieces = F.split(top_row_text, TOP_ROW_SEPARATOR)
    return F.get(pieces, 1)


def clean_price(price_text: Column) -> Column:
    """First '$' amount, commas removed; null without one."""
    return _number(_group(price_text, PRICE_PATTERN, 1))


def price_after_label(price_text: Column) -> Column:
    """Price text after the first 'Price:' label, null when the label is absent."""
    pos = F.instr(price_text, "Price:")
    return F.when(pos > 0, price_text.substr(pos + F.lit(len("Price:")), F.lit(1 << 30)))


def rating_parts(rating_text: Column) -> tuple[Column, Column]:
    """(avg_rating, n_reviews) from '4.85<space>(1,024)'; both null otherwise."""
    ok = rating_text.rlike(RATING_PATTERN)
    avg = F.when(ok, _number(F.regexp_extract(rating_text, RATING_PATTERN, 1)))
    count = F.when(ok, _number(F.regexp_extract(rating_text, RATING_PATTERN, 2)))
    return avg, count


def legacy_rating_parts(g: Column, compat: bool = False) -> tuple[Column, Column]:
    """(avg_rating, n_reviews) from legacy rating text.

    Default: the rating after 'Rating ' and the count in the final
    parentheses. ``compat``: the run-together score after ';' and the count,
    only when a no-break space precedes the parentheses.
    """
    pattern = LEGACY_RATING_COMPAT_PATTERN if compat else LEGACY_RATING_PATTERN
    ok = g.rlike(pattern)
    avg = F.when(ok, _number(F.regexp_extract(g, pattern, 1)))
    count = F.when(ok, _number(F.regexp_extract(g, pattern, 2)))
    return avg, count


def strip_spaces(text: Column) -> Column:
    """Text with every space character (U+0020) removed."""
    return F.translate(text, " ", "")


def decode_list(cell: Column) -> Column:
    """A list literal such as ['Wifi', "Chef's kitchen"] as array<string>.

    Items may be quoted with ' or ". Null stays null; an invalid literal
    gives null.
    """
    # JSON has no last comma, and only one outside of all items stands right before the end.
    literal = F.when(cell.rlike(LIST_PATTERN), F.regexp_replace(cell, r",\s*\]\s*\z", "]"))
    return F.from_json(literal, "array<string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
