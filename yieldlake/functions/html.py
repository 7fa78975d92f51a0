"""Reading captured fund pages, run per Arrow batch on the executors.

Captured pages are ordinary HTML (unclosed tags, entities, ``<br>``, scripts holding
markup), which Spark's XPath functions reject, so each page is read once with the
standard library's tolerant ``html.parser`` into a small element tree.  Only the
fields the fund tables need are returned, as plain columns and arrays; all number
and date reading happens afterwards in Spark expressions.

Text of an element is its rendered text: tags dropped, entities decoded, script and
style content skipped, every run of white space (no-break space included) made one
space, and trimmed.  Classes match as whole tokens at any depth.  A page that cannot
be read gives a row with every element marked missing instead of failing the task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input",
    "link", "meta", "param", "source", "track", "wbr",
}
SKIPPED_TEXT = {"script", "style", "template"}
_WS = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.classes = set((attrs.get("class") or "").split())

    def iter(self):
        """Descendant elements in document order (not the element itself)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def by_class(self, cls: str) -> list["Element"]:
        return [e for e in self.iter() if cls in e.classes]

    def first_class(self, cls: str) -> "Element | None":
        return next((e for e in self.iter() if cls in e.classes), None)

    def by_tag(self, tag: str) -> list["Element"]:
        return [e for e in self.iter() if e.tag == tag]

    def first_tag(self, tag: str) -> "Element | None":
        return next((e for e in self.iter() if e.tag == tag), None)

    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in SKIPPED_TEXT:
                stack.extend(reversed(node.children))
        return _WS.sub(" ", "".join(parts).replace("\xa0", " ")).strip()


def _close_to(node: Element, tags: set[str], stop: set[str]) -> Element:
    """Return the parent of the nearest open element in ``tags``, not crossing ``stop``."""
    cur = node
    while cur.parent is not None and cur.tag not in stop:
        if cur.tag in tags:
            return cur.parent
        cur = cur.parent
    return node


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.cur = self.root
        self.ids: dict[str, Element] = {}

    def handle_starttag(self, tag, attrs):
        # Implied end tags of tables and paragraphs, as browsers apply them.
        if tag == "tr":
            self.cur = _close_to(self.cur, {"tr"}, {"table"})
        elif tag in ("td", "th"):
            self.cur = _close_to(self.cur, {"td", "th"}, {"tr", "table"})
        elif tag in ("thead", "tbody", "tfoot"):
            self.cur = _close_to(self.cur, {"thead", "tbody", "tfoot"}, {"table"})
        elif tag == "p":
            self.cur = _close_to(self.cur, {"p"}, {"div", "td", "table", "body"})
        node = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def _add(self, tag, attrs) -> Element:
        node = Element(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        ident = node.attrs.get("id")
        if ident is not None and ident not in self.ids:
            self.ids[ident] = node
        return node

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


class Document:
    """A parsed page: its root element and the first element of each id."""

    __slots__ = ("root", "ids")

    def __init__(self, root: Element, ids: dict[str, Element]):
        self.root = root
        self.ids = ids

    def by_id(self, ident: str) -> Element | None:
        return self.ids.get(ident)


def parse(html: str) -> Document:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return Document(builder.root, builder.ids)


def _text(e: Element | None) -> str | None:
    return None if e is None else e.text()


def _payout_rows(table: Element) -> list[dict]:
    body = table.first_tag("tbody")
    if body is not None:
        rows = body.by_tag("tr")
    else:
        rows = [r for r in table.by_tag("tr") if not _inside(r, table, {"thead", "tfoot"})]
    out = []
    for row in rows:
        cells = row.by_tag("td")
        texts = [c.text() for c in cells]
        out.append(
            {
                "cells": len(cells),
                "date_text": texts[0] if len(texts) > 0 else None,
                "price_text": texts[2] if len(texts) > 2 else None,
                "amount_text": texts[4] if len(texts) > 4 else None,
            }
        )
    return out


def _inside(node: Element, top: Element, tags: set[str]) -> bool:
    cur = node.parent
    while cur is not None and cur is not top:
        if cur.tag in tags:
            return True
        cur = cur.parent
    return False


def read_detail(run_id: str, url: str, html: str) -> dict:
    """Every field a fund page contributes, with presence flags for the checks.

    Any failure while reading gives the row of a page with no elements at all, which
    the checks report as a missing element, so one page never fails the task.
    """
    try:
        return _read_detail(run_id, url, html)
    except Exception:
        return _blank_detail(run_id, url)


def _blank_detail(run_id: str, url: str) -> dict:
    return {
        "run_id": run_id, "url": url,
        "has_basic": False, "has_indexes": False, "attributes": [],
        "name": None, "has_extra": False, "notes": None, "fees": None,
        "has_quotations": False, "has_quotation_item": False, "price_text": None,
        "has_payout_table": False, "payout_rows": [],
    }


def _read_detail(run_id: str, url: str, html: str) -> dict:
    row = _blank_detail(run_id, url)
    doc = parse(html)
    row["name"] = _text(doc.by_id("fund-name"))
    basic, indexes = doc.by_id("informations--basic"), doc.by_id("informations--indexes")
    row["has_basic"], row["has_indexes"] = basic is not None, indexes is not None
    pairs = []
    for block in (basic, indexes):
        if block is None:
            continue
        for item in block.by_class("item"):
            title, value = item.first_class("title"), item.first_class("value")
            if title is not None and value is not None:
                pairs.append({"label": title.text(), "value": value.text()})
    row["attributes"] = pairs
    extra = doc.by_id("informations--extra")
    if extra is not None:
        row["has_extra"] = True
        row["notes"] = _text(extra.first_class("notas"))
        row["fees"] = _text(extra.first_class("taxas"))
    quotes = doc.by_id("quotations--infos-wrapper")
    if quotes is not None:
        row["has_quotations"] = True
        item = quotes.first_class("item")
        if item is not None:
            row["has_quotation_item"] = True
            row["price_text"] = _text(item.first_class("value"))
    table = doc.by_id("last-revenues--table")
    if table is not None:
        row["has_payout_table"] = True
        row["payout_rows"] = _payout_rows(table)
    return row


def read_listing(run_id: str, url: str, html: str | None) -> dict:
    """The (ticker, absolute link) of every listing item, NULL where either is missing.

    A page that is missing or cannot be read marks its run's listing unreadable.
    """
    if html is None:
        return {"run_id": run_id, "url": url, "readable": False, "items": []}
    try:
        return _read_listing(run_id, url, html)
    except Exception:
        return {"run_id": run_id, "url": url, "readable": False, "items": []}


def _read_listing(run_id: str, url: str, html: str) -> dict:
    doc = parse(html)
    wrapper = doc.by_id("items-wrapper")
    items = []
    for item in wrapper.by_class("item") if wrapper is not None else []:
        ticker = item.first_class("ticker")
        link = item.first_tag("a")
        href = link.attrs.get("href") if link is not None else None
        items.append(
            {
                "ticker": None if ticker is None else ticker.text(),
                "url": None if href is None else urljoin(url, href.strip()),
            }
        )
    return {"run_id": run_id, "url": url, "readable": True, "items": items}


def detail_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (run_id, url, html) batches to parsed detail rows."""
    for batch in batches:
        cols = batch.to_pydict()
        rows = [read_detail(r, u, h) for r, u, h in zip(cols["run_id"], cols["url"], cols["html"])]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def listing_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: (run_id, url, html) batches to listing items per page."""
    for batch in batches:
        cols = batch.to_pydict()
        rows = [read_listing(r, u, h) for r, u, h in zip(cols["run_id"], cols["url"], cols["html"])]
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
