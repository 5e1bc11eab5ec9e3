"""Reference card tokenizer built on the standard library's HTMLParser.

It is slower than the production tokenizer and exists only so tests can
compare the two on real and invented pages.
"""

from __future__ import annotations

from html.parser import HTMLParser

from staytables.operators.extract import CARD_SELECTOR, FIELD_SELECTORS, RAW_TEXT_TAGS, VOID_TAGS, Selector


class _Scope:
    """A region (the document or one card) with its own selector counters."""

    __slots__ = ("depth", "pos", "counts", "values")

    def __init__(self, depth: int, pos: int, n_fields: int):
        self.depth = depth
        self.pos = pos
        self.counts = [0] * n_fields
        self.values: list = [None] * n_fields


class _PageTokenizer(HTMLParser):
    """One pass over a page collecting card scopes and page-level fields."""

    def __init__(self, card: Selector | None, card_fields: list[Selector], page_fields: list[Selector]):
        super().__init__(convert_charrefs=True)
        self.card = card
        self.card_fields = card_fields
        self.page_fields = page_fields
        self.stack: list[str] = []
        self.root = _Scope(-1, -1, len(page_fields))
        self.open_cards: list[_Scope] = []
        self.done_cards: list[_Scope] = []
        self.captures: list[list] = []  # [depth, scope, field index, parts]
        self.raw_depth = -1
        self.next_pos = 0
        # Tags that any selector can match, to skip attribute work on others.
        self.watched = {s.tag for s in card_fields + page_fields}
        if card is not None:
            self.watched.add(card.tag)

    def _match(self, scope: _Scope, selectors: list[Selector], tag: str, classes, attrs, depth: int, void: bool):
        for i, sel in enumerate(selectors):
            if sel.tag != tag or (sel.cls is not None and sel.cls not in classes):
                continue
            scope.counts[i] += 1
            if scope.counts[i] != sel.nth:
                continue
            if sel.attr is not None:
                scope.values[i] = dict(attrs).get(sel.attr)
            elif void:
                scope.values[i] = ""
            else:
                parts: list[str] = []
                scope.values[i] = parts
                self.captures.append([depth, scope, i, parts])

    def handle_starttag(self, tag, attrs):
        if self.raw_depth >= 0:
            return
        depth = len(self.stack)
        void = tag in VOID_TAGS
        if tag in self.watched:
            classes = ()
            for k, v in attrs:
                if k == "class" and v:
                    classes = v.split()
                    break
            if self.page_fields:
                self._match(self.root, self.page_fields, tag, classes, attrs, depth, void)
            for scope in self.open_cards:
                self._match(scope, self.card_fields, tag, classes, attrs, depth, void)
            card = self.card
            if card is not None and not void and tag == card.tag and (card.cls is None or card.cls in classes):
                self.open_cards.append(_Scope(depth, self.next_pos, len(self.card_fields)))
                self.next_pos += 1
        if not void:
            self.stack.append(tag)
            if tag in RAW_TEXT_TAGS:
                self.raw_depth = depth

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.raw_depth < 0:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        stack = self.stack
        for i in range(len(stack) - 1, -1, -1):
            if stack[i] == tag:
                break
        else:
            return
        del stack[i:]
        if self.raw_depth >= i:
            self.raw_depth = -1
        if self.captures:
            keep = []
            for cap in self.captures:
                if cap[0] >= i:
                    cap[1].values[cap[2]] = "".join(cap[3])
                else:
                    keep.append(cap)
            self.captures = keep
        if self.open_cards:
            keep_cards = []
            for scope in self.open_cards:
                if scope.depth >= i:
                    self.done_cards.append(scope)
                else:
                    keep_cards.append(scope)
            self.open_cards = keep_cards

    def handle_data(self, data):
        if self.raw_depth >= 0:
            return
        for cap in self.captures:
            cap[3].append(data)

    def finish(self):
        """Flush the tokenizer; captures and cards left open (truncated page) are closed."""
        self.close()
        for cap in self.captures:
            cap[1].values[cap[2]] = "".join(cap[3])
        self.captures = []
        self.done_cards.extend(self.open_cards)
        self.open_cards = []
        self.done_cards.sort(key=lambda s: s.pos)


def reference_parse_page(html, card=CARD_SELECTOR, card_fields=None, page_fields=None):
    card_fields = list(FIELD_SELECTORS.values()) if card_fields is None else card_fields
    page_fields = [] if page_fields is None else page_fields
    if not html:
        return [], [None] * len(page_fields)
    tok = _PageTokenizer(card, card_fields, page_fields)
    tok.feed(html)
    tok.finish()
    cards = [s.values for s in tok.done_cards] if card is not None else []
    return cards, tok.root.values
