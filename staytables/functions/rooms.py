"""Room facts: tokens of the room text and the seven room columns.

Room text such as ``4 guests · 2 bedrooms · 3 beds · 1.5 baths`` is split on
``' · '`` into tokens, each token into words on any white space. Each token
gets a key and a value; columns take the value of the last token with a
matching key. Everything is built from Spark higher-order array functions.

Two rule sets exist:

* the default, which reads singular and plural forms, '16+', private and
  shared baths, half baths as 1 and 'N total ...' bedroom counts;
* ``compat``, which reproduces the earlier scraper's stored values: only
  plural keys, guests copied from beds, half baths as 0, and three-word
  'total' tokens never reaching the bedroom rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staytables.functions.fields import DOT_SEPARATOR

# Keys of the default rules feeding each room column.
DEFAULT_KEYS = {
    "guests": ["guests", "guest"],
    "bedrooms": ["bedrooms", "bedroom", "Studio"],
    "beds": ["beds", "bed"],
    "baths": ["baths", "bath", "private-baths", "private-bath"],
    "half_baths": ["Half-bath"],
    "shared_baths": ["shared-baths", "shared-bath"],
}


def _words(token: Column) -> Column:
    return F.filter(F.split(token, r"(?U)\s+"), lambda w: w != "")


def _tokens(token_strings: Column) -> Column:
    """array<struct<token, words>> of an array of room tokens; null gives null."""
    return F.transform(token_strings, lambda t: F.struct(t.alias("token"), _words(t).alias("words")))


def split_room_text(room_text: Column) -> Column:
    """Room tokens of a room text, split on ' · '."""
    return F.split(room_text, DOT_SEPARATOR)


def _default_key_value(t: Column) -> Column:
    token, words = t["token"], t["words"]
    n = F.size(words)
    w1 = F.get(words, 0)
    w2 = F.get(words, 1)
    key = (
        F.when(token == "Studio", F.lit("Studio"))
        .when(token.endswith("alf-bath"), F.lit("Half-bath"))
        .when(n == 2, w2)
        .when((n >= 3) & (w2 == "total"), F.lit("bedrooms"))
        .when(n == 3, F.array_join(F.slice(words, 2, 2), "-"))
    )
    value = (
        F.when(token == "Studio", F.lit("0"))
        .when(token.endswith("alf-bath"), F.lit("1"))
        .when(n == 2, w1)
        .when((n >= 3) & (w2 == "total"), w1)
        .when(n == 3, w1)
    )
    return F.struct(t["token"].alias("token"), key.alias("key"), value.alias("value"))


def _compat_key_value(t: Column) -> Column:
    token, words = t["token"], t["words"]
    n = F.size(words)
    w1 = F.get(words, 0)
    w2 = F.get(words, 1)
    key = (
        F.when(token == "Studio", F.lit("Studio"))
        .when(token == "Half-bath", F.lit("Half-bath"))
        .when(n == 2, w2)
        .when(n == 3, F.array_join(F.slice(words, 2, 2), "-"))
        .when((n >= 4) & (w2 == "total"), F.lit("bedrooms"))
    )
    value = (
        F.when(token.isin("Studio", "Half-bath"), F.lit("0"))
        .when(n == 2, w1)
        .when(n == 3, w1)
        .when((n >= 4) & (w2 == "total"), w1)
    )
    return F.struct(t["token"].alias("token"), key.alias("key"), value.alias("value"))


def room_tokens(room_text: Column, compat: bool = False) -> Column:
    """array<struct<token, key, value>>: each token with its parsed key and value.

    Tokens the rules cannot read keep a null key and value.
    """
    return parse_tokens(split_room_text(room_text), compat)


def parse_tokens(token_strings: Column, compat: bool = False) -> Column:
    """Key and value of each token of an array<string> of room tokens."""
    rule = _compat_key_value if compat else _default_key_value
    return F.transform(_tokens(token_strings), rule)


def _last_value(tokens: Column, keys: list[str]) -> Column:
    """Value of the last token whose key is one of ``keys``."""
    hits = F.filter(tokens, lambda t: t["key"].isin(*keys))
    return F.try_element_at(hits, F.lit(-1))["value"]


def _count(value: Column, allow_plus: bool) -> Column:
    """A room count from its first word; '16+' reads 16 when allowed."""
    pattern = r"^([0-9]+(?:\.[0-9]+)?)\+?$" if allow_plus else r"^([0-9]+(?:\.[0-9]+)?)$"
    return F.when(value.rlike(pattern), F.regexp_extract(value, pattern, 1).cast("double"))


def room_columns(room_text: Column, compat: bool = False) -> dict[str, Column]:
    """The seven room columns of a room text, by name, in output order."""
    return token_columns(split_room_text(room_text), compat)


def token_columns(token_strings: Column, compat: bool = False) -> dict[str, Column]:
    """The seven room columns of an array<string> of room tokens."""
    return columns_of_tokens(parse_tokens(token_strings, compat), compat)


def columns_of_tokens(tokens: Column, compat: bool = False) -> dict[str, Column]:
    """The seven room columns of already parsed tokens (see :func:`parse_tokens`)."""
    is_studio = F.coalesce(F.exists(tokens, lambda t: t["token"] == "Studio"), F.lit(False))
    if not compat:
        cols = {name: _count(_last_value(tokens, keys), True) for name, keys in DEFAULT_KEYS.items()}
    else:
        def present(key: str) -> Column:
            return F.exists(tokens, lambda t: t["key"] == key)

        def value(key: str) -> Column:
            return _count(_last_value(tokens, [key]), False)

        bedrooms = (
            F.when(present("bedrooms"), value("bedrooms"))
            .when(present("bedroom"), value("bedroom"))
            .when(present("Studio"), value("Studio"))
        )
        baths = F.when(present("baths"), value("baths")).when(present("bath"), value("bath"))
        cols = {
            "guests": value("beds"),
            "bedrooms": bedrooms,
            "beds": value("beds"),
            "baths": baths,
            "half_baths": value("Half-bath"),
            "shared_baths": value("shared-baths"),
        }
    return {
        "guests": cols["guests"],
        "bedrooms": cols["bedrooms"],
        "beds": cols["beds"],
        "is_studio": is_studio,
        "baths": cols["baths"],
        "half_baths": cols["half_baths"],
        "shared_baths": cols["shared_baths"],
    }
