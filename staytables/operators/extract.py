"""Extraction of listing cards and result banners from captured HTML pages.

Pages are handed to a Python function a few at a time, so a worker's memory
follows the size of a page and not that of the table. Each page is tokenized once
with the regular-expression tokenizer, and every card becomes one output row of raw
text fields. Everything after this stage is native Spark column expressions.

Matching rules:

* A selector names a tag, optionally a class token, and which occurrence (1 is
  the first) to take inside its scope. A class matches any one token of the
  ``class`` attribute.
* A field is either an attribute of the matched element or all of its
  descendant text, entity-decoded, joined without separator and untrimmed.
* Markup inside ``<script>``/``<style>`` text and comments is not an element,
  and that text is not part of any field.
* End tags close the most recent open element of the same name; stray end
  tags are ignored; void elements never open a scope.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
import re
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Selector:
    """Which element a field comes from: ``tag.cls``, its ``nth`` match, and
    either an attribute (``attr``) or, when ``attr`` is None, its text."""

    tag: str
    cls: str | None = None
    nth: int = 1
    attr: str | None = None


# Default selectors of the search-result page layout: the card container,
# then each raw card field, then the page-level result banner.
CARD_SELECTOR = Selector("div", "_8ssblpx")
FIELD_SELECTORS: dict[str, Selector] = {
    "href": Selector("a", None, 1, "href"),
    "title_text": Selector("meta", None, 1, "content"),
    "top_row_text": Selector("div", "_1tanv1h"),
    "room_text": Selector("div", "_kqh46o", 1),
    "amenity_text": Selector("div", "_kqh46o", 2),
    "price_text": Selector("div", "_ls0e43"),
    "rating_text": Selector("span", "_18khxk1"),
    "legacy_rating_text": Selector("div", "_vaj62s"),
    "legacy_reviews_text": Selector("span", "_krjbj", 2),
}
BANNER_SELECTOR = Selector("div", "_1h559tl")

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen command basefont bgsound frame isindex".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])


class _Scope:
    """A region (the document or one card) with its own selector counters."""

    __slots__ = ("depth", "pos", "counts", "values")

    def __init__(self, depth: int, pos: int, n_fields: int):
        self.depth = depth
        self.pos = pos
        self.counts = [0] * n_fields
        self.values: list = [None] * n_fields


# Attribute text of a tag: runs of characters other than '>' and quotes, and
# quoted strings (which may hold '>'), written as one loop of quoted strings
# each followed by a run, so the engine does not alternate per character.
_ATTRS = r"[^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*"
# One token of markup: a comment, a script or style element with its raw
# text, an end tag, a start tag with its attribute text, or a declaration.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<script\b" + _ATTRS + r">.*?(?:</script\s*>|\Z)"
    r"|<style\b" + _ATTRS + r">.*?(?:</style\s*>|\Z)"
    r"|</([a-zA-Z][^\s/>]*)[^>]*>"
    r"|<([a-zA-Z][^\s/>]*)(" + _ATTRS + r")>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _attribute(attr_text: str, name: str) -> str | None:
    for m in _ATTR.finditer(attr_text):
        if m.group(1).lower() == name:
            value = m.group(2)
            if value is None:
                value = m.group(3)
            if value is None:
                value = m.group(4)
            return unescape(value) if value is not None else None
    return None


def _classes(attr_text: str) -> list[str]:
    if "class" not in attr_text.lower():
        return []
    return (_attribute(attr_text, "class") or "").split()


class _PageTokenizer:
    """One pass over a page collecting card scopes and page-level fields.

    Open elements are kept on a stack of tag names. Open captures and open
    cards always lie on the current path from the root, so each list is
    ordered by depth and closing only ever inspects its tail. A text capture
    remembers where its element's content starts and, when the element
    closes, strips the markup tokens from that slice.
    """

    def __init__(self, card: Selector | None, card_fields: list[Selector], page_fields: list[Selector]):
        self.card = card
        self.n_card_fields = len(card_fields)
        self.stack: list[str] = []
        self.root = _Scope(-1, -1, len(page_fields))
        self.open_cards: list[_Scope] = []
        self.done_cards: list[_Scope] = []
        self.captures: list[list] = []  # [depth, scope, field index, content start]
        self.next_pos = 0
        self.card_by_tag: dict[str, list[tuple[int, Selector]]] = {}
        for i, sel in enumerate(card_fields):
            self.card_by_tag.setdefault(sel.tag, []).append((i, sel))
        self.page_by_tag: dict[str, list[tuple[int, Selector]]] = {}
        for i, sel in enumerate(page_fields):
            self.page_by_tag.setdefault(sel.tag, []).append((i, sel))
        self.class_cache: dict[str, list[str]] = {}

    def _classes(self, attr_text: str) -> list[str]:
        got = self.class_cache.get(attr_text)
        if got is None:
            got = _classes(attr_text) if "class" in attr_text.lower() else []
            self.class_cache[attr_text] = got
        return got

    def _match(self, scope: _Scope, selectors, classes, attr_text: str, depth: int, void: bool, content_start: int):
        for i, sel in selectors:
            if sel.cls is not None and sel.cls not in classes:
                continue
            scope.counts[i] += 1
            if scope.counts[i] != sel.nth:
                continue
            if sel.attr is not None:
                scope.values[i] = _attribute(attr_text, sel.attr)
            elif void:
                scope.values[i] = ""
            else:
                scope.values[i] = ""
                self.captures.append([depth, scope, i, content_start])

    def _close_to(self, i: int, html: str, end: int):
        captures = self.captures
        while captures and captures[-1][0] >= i:
            depth, scope, field, start = captures.pop()
            scope.values[field] = _text(html[start:end])
        cards = self.open_cards
        while cards and cards[-1].depth >= i:
            self.done_cards.append(cards.pop())

    def feed(self, html: str):
        stack = self.stack
        captures = self.captures
        open_cards = self.open_cards
        card = self.card
        card_tag = card.tag if card is not None and card.tag not in VOID_TAGS else None
        card_by_tag = self.card_by_tag
        page_by_tag = self.page_by_tag
        # Tags that can start a card or match a field; others only move the stack.
        wanted = set(card_by_tag) | set(page_by_tag) | ({card_tag} if card_tag else set())
        void_tags = VOID_TAGS
        for m in _TOKEN.finditer(html):
            kind = m.lastindex
            if kind == 1:
                tag = m.group(1).lower()
                if tag in void_tags:
                    continue
                i = len(stack) - 1
                if i < 0:
                    continue
                if stack[i] != tag:
                    while i >= 0 and stack[i] != tag:
                        i -= 1
                    if i < 0:
                        continue
                del stack[i:]
                if (captures and captures[-1][0] >= i) or (open_cards and open_cards[-1].depth >= i):
                    self._close_to(i, html, m.start())
            elif kind is not None:
                tag, attr_text = m.group(2, 3)
                tag = tag.lower()
                depth = len(stack)
                void = tag in void_tags
                if tag in wanted:
                    page_sel = page_by_tag.get(tag)
                    card_sel = card_by_tag.get(tag) if open_cards else None
                    is_card_tag = tag == card_tag
                    if page_sel or card_sel or is_card_tag:
                        classes = self._classes(attr_text)
                        if page_sel:
                            self._match(self.root, page_sel, classes, attr_text, depth, void, m.end())
                        if card_sel:
                            for scope in open_cards:
                                self._match(scope, card_sel, classes, attr_text, depth, void, m.end())
                        if is_card_tag and (card.cls is None or card.cls in classes):
                            open_cards.append(_Scope(depth, self.next_pos, self.n_card_fields))
                            self.next_pos += 1
                if not void:
                    stack.append(tag)
                    if attr_text.endswith("/"):
                        del stack[depth:]
                        if captures or open_cards:
                            self._close_to(depth, html, m.end())
        self.html = html

    def finish(self):
        """Close captures and cards left open (a truncated page keeps them)."""
        html = getattr(self, "html", "")
        self._close_to(0, html, len(html))
        self.done_cards.sort(key=lambda s: s.pos)


def _text(segment: str) -> str:
    """Descendant text of a slice of markup: tokens removed, entities decoded."""
    if "<" in segment:
        segment = _TOKEN.sub("", segment)
    if "&" in segment:
        segment = unescape(segment)
    return segment


def parse_page(
    html: str | None,
    card: Selector | None = CARD_SELECTOR,
    card_fields: list[Selector] | None = None,
    page_fields: list[Selector] | None = None,
) -> tuple[list[list], list]:
    """Tokenize one page. Returns (cards as lists of field values, page field values)."""
    card_fields = list(FIELD_SELECTORS.values()) if card_fields is None else card_fields
    page_fields = [] if page_fields is None else page_fields
    if not html:
        return [], [None] * len(page_fields)
    tok = _PageTokenizer(card, card_fields, page_fields)
    tok.feed(html)
    tok.finish()
    cards = [s.values for s in tok.done_cards] if card is not None else []
    return cards, tok.root.values


#: Session setting that asks for pages to be dealt to so many tasks before they are tokenized.
PAGE_PARTITIONS = "spark.staytables.pagePartitions"


def spread_pages(pages: DataFrame) -> DataFrame:
    """The pages as they are read, or dealt out by page_id where the session asks for it.

    Tokenizing is bound by the processor, and an input of few large splits
    leaves cores idle. Dealing it out shuffles raw HTML, so it is the
    caller's choice; streams are never dealt out.
    """
    asked = pages.sparkSession.conf.get(PAGE_PARTITIONS, None)
    return pages.repartition(int(asked), "page_id") if asked and not pages.isStreaming else pages


def _page_function(read: Callable[[str | None], object], result: T.DataType) -> Callable[[str], Column]:
    """A function of the html column, called for few pages at a time and once for each page.

    Arrow would gather thousands of pages in one batch, and repeat that for every
    task of a machine. Spark calls a function again wherever its result is used,
    unless it is declared to be nondeterministic.
    """
    return F.udf(read, result, useArrow=False).asNondeterministic()


def extract_cards(
    pages: DataFrame,
    keep: list[str] | None = None,
    card: Selector = CARD_SELECTOR,
    fields: dict[str, Selector] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Flatten pages into one row per listing card, in document order.

    ``keep`` lists page columns carried onto every card (``page_id`` always is).
    Each page becomes one small row holding its cards; copies of a
    ``page_id`` are dropped on these rows and the cards then spread out.
    This holds for tables and streams of any size, and raw HTML is not
    shuffled. ``dedupe=False`` keeps the cards of every copy.
    """
    fields = FIELD_SELECTORS if fields is None else fields
    keep = ["page_id"] + [c for c in (keep or []) if c != "page_id"]
    selectors = list(fields.values())
    card_type = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(len(selectors))])
    read = _page_function(lambda html: parse_page(html, card, selectors, [])[0], T.ArrayType(card_type))
    narrow = spread_pages(pages.select(*keep, "html").where(F.length("html") > 0))
    found = narrow.select(*keep, read("html").alias("cards")).where(F.size("cards") > 0)
    if dedupe:
        found = found.dropDuplicates(["page_id"])
    cards = found.select(*keep, F.posexplode("cards").alias("card_pos", "card"))
    return cards.select(*keep, "card_pos", *[F.col(f"card.f{i}").alias(name) for i, name in enumerate(fields)])


def extract_page_facts(
    pages: DataFrame,
    keep: list[str] | None = None,
    banner: Selector = BANNER_SELECTOR,
    card: Selector = CARD_SELECTOR,
) -> DataFrame:
    """One row per input page row with its banner text and its number of cards.

    ``keep`` lists page columns carried through (``page_id`` always is). A
    null or empty page has a null banner and 0 cards. Copies of a page are
    not removed here; callers dedupe on the small result.
    """
    keep = ["page_id"] + [c for c in (keep or []) if c != "page_id"]
    fact_type = T.StructType([T.StructField("banner_text", T.StringType()), T.StructField("n_cards", T.IntegerType())])

    def facts(html: str | None) -> tuple[str | None, int]:
        cards, page_values = parse_page(html, card, [], [banner])
        return page_values[0], len(cards)

    read = _page_function(facts, fact_type)
    return spread_pages(pages.select(*keep, "html")).select(*keep, read("html").alias("found")).select(*keep, "found.*")
