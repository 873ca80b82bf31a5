"""Tokenising of saved result-site pages, run inside Spark tasks over Arrow batches.

Python's standard ``html.parser`` turns each page into the few structures the
extraction jobs need: listing boxes, links, meta text, sub-event names and
result-table rows.  Text of an element is every text node below it, stripped,
joined with no separator, with entities decoded.  All selection rules beyond
that (which box is a running event, which link is a race tab, which columns
hold what) are Column expressions in the jobs.

The module is pickled by value, so executors need no installed copy of it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import types as T

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class _Element:
    __slots__ = ("tag", "attrs", "texts", "state")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.texts: list[str] | None = None
        self.state = None

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def text(self) -> str:
        return "".join(self.texts or ())


class _PageParser(HTMLParser):
    """Keeps the stack of open elements and feeds text to elements that capture it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.capturing: list[_Element] = []
        self.pending: list[str] = []

    # text handling
    def _flush(self) -> None:
        if self.pending:
            text = "".join(self.pending).strip()
            self.pending = []
            if text:
                for el in self.capturing:
                    el.texts.append(text)

    def capture(self, el: _Element) -> None:
        el.texts = []
        self.capturing.append(el)

    def handle_data(self, data: str) -> None:
        if self.capturing:
            self.pending.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()  # a comment parts the text around it

    # element handling
    def handle_starttag(self, tag, attrs):
        self._flush()
        el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.opened(el)
        if tag in _VOID:
            self._close(el)
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.opened(el)
        self._close(el)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def finish(self) -> None:
        self.close()
        self._flush()
        while self.stack:
            self._close(self.stack.pop())

    def _close(self, el: _Element) -> None:
        if el.texts is not None and el in self.capturing:
            self.capturing.remove(el)
        self.closed(el)

    def inside(self, el: _Element | None) -> bool:
        return el is not None and any(open_el is el for open_el in self.stack)

    def opened(self, el: _Element) -> None:
        pass

    def closed(self, el: _Element) -> None:
        pass


class ListingParser(_PageParser):
    """Event boxes of a listing page: ``div.listBox`` with sport, link and name."""

    def __init__(self):
        super().__init__()
        self.boxes: list[tuple[str, str | None, str | None]] = []
        self.box: _Element | None = None

    def opened(self, el):
        box = self.box if self.inside(self.box) else None
        if box is None:
            if el.tag == "div" and el.has_class("listBox"):
                el.state = {"area": None, "area_done": False, "sport": None,
                            "comp": None, "link": None}
                self.box = el
            return
        s = box.state
        if el.tag == "div" and el.has_class("area") and not s["area_done"]:
            s["area"] = el
            s["area_done"] = True
        elif el.tag == "img" and s["sport"] is None and self.inside(s["area"]):
            s["sport"] = el.attrs.get("alt", "")
        if el.tag == "div" and el.has_class("competition") and not self.inside(s["comp"]):
            s["comp"] = el
        elif el.tag == "a" and s["link"] is None and self.inside(s["comp"]):
            s["link"] = el
            self.capture(el)

    def closed(self, el):
        if el is self.box:
            s = el.state
            link = s["link"]
            self.boxes.append((
                s["sport"] if s["sport"] is not None else "",
                link.attrs.get("href", "") if link is not None else None,
                link.text() if link is not None else None,
            ))
            self.box = None


class EventPageParser(_PageParser):
    """Meta description, links, sub-event names and whether a results table exists."""

    def __init__(self):
        super().__init__()
        self.og: str | None = None
        self.links: list[tuple[str, str]] = []
        self.subevents: list[str] = []
        self.has_table = False
        self.sub: _Element | None = None

    def opened(self, el):
        if el.tag == "meta" and self.og is None and el.attrs.get("property") == "og:description":
            self.og = el.attrs.get("content")
        elif el.tag == "a" and "href" in el.attrs:
            self.capture(el)
        elif el.tag == "table" and el.attrs.get("id") == "resultsTable":
            self.has_table = True
        if el.tag == "div" and el.attrs.get("itemprop") == "subEvent" and not self.inside(self.sub):
            el.state = {"name": None}
            self.sub = el
        elif el.tag == "span" and el.attrs.get("itemprop") == "name" and self.inside(self.sub):
            if self.sub.state["name"] is None:
                self.sub.state["name"] = el
                self.capture(el)

    def closed(self, el):
        if el.tag == "a" and el.texts is not None:
            self.links.append((el.attrs.get("href", ""), el.text()))
        if el is self.sub:
            name = el.state["name"]
            if name is not None:
                self.subevents.append(name.text())
            self.sub = None


class ResultTableParser(_PageParser):
    """Rows of the first ``table#resultsTable``: header cells and data cells."""

    def __init__(self):
        super().__init__()
        self.table: _Element | None = None
        self.done = False
        self.rows: list[tuple[list[str], list[str]]] = []
        self.row_stack: list[_Element] = []

    def between_rows(self) -> bool:
        """Whether all text so far is parsed and the results table is open, but none of its rows and cells is."""
        busy = self.rawdata or self.cdata_elem or self.capturing or self.row_stack or self.done
        return not busy and self.inside(self.table)

    def opened(self, el):
        if self.done:
            return
        if self.table is None:
            if el.tag == "table" and el.attrs.get("id") == "resultsTable":
                self.table = el
            return
        if el.tag == "tr":
            el.state = ([], [])
            self.rows.append(el.state)
            self.row_stack.append(el)
        elif el.tag in ("td", "th"):
            self.capture(el)

    def closed(self, el):
        if el is self.table:
            self.done = True
            return
        if el.tag in ("td", "th") and el.texts is not None:
            row = next((r for r in reversed(self.row_stack) if self.inside(r) or r is el), None)
            if row is not None:
                (row.state[0] if el.tag == "th" else row.state[1]).append(el.text())
        elif el.tag == "tr" and el in self.row_stack:
            self.row_stack.remove(el)


def parse_listing(html: str | None) -> list[tuple[str, str | None, str | None]]:
    p = ListingParser()
    p.feed(html or "")
    p.finish()
    return p.boxes


def parse_event_page(html: str | None) -> EventPageParser:
    p = EventPageParser()
    p.feed(html or "")
    p.finish()
    return p


# Rows whose cells hold plain text, or plain text within one element.
_PLAIN_CELL = r'<td>(?:[^<&]*|<(b|span)(?: [a-z]+="[^<>&"]*")*>[^<&]*</\1>)</td>'
_PLAIN_ROWS = re.compile(rf"(?:<tr>(?:{_PLAIN_CELL})+</tr>\s*)+")
_CELL_TEXT = re.compile(r"<td>(?:<[^>]*>)?([^<]*)")


def parse_result_table(html: str | None) -> ResultTableParser:
    """Parse a results page.  Long runs of plain rows, most of a page, are read at once; the parser sees all the rest."""
    html, at = html or "", 0
    p = ResultTableParser()
    for run in _PLAIN_ROWS.finditer(html, max(html.find("resultsTable"), 0)):
        p.feed(html[at : run.start()])
        at = run.start()
        if not p.between_rows():
            break
        p.rows += [([], [c.strip() for c in _CELL_TEXT.findall(row)]) for row in run.group().split("</tr>")[:-1]]
        at = run.end()
    p.feed(html[at:])
    p.finish()
    return p


# Arrow batch functions for mapInArrow.  Each keeps the key columns of its input
# (every column but ``html``) and replaces ``html`` with the parsed structure.

LISTING_BOX = T.StructType([
    T.StructField("sport", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("name", T.StringType()),
])
LISTING_FIELDS = [T.StructField("boxes", T.ArrayType(LISTING_BOX))]

EVENT_FIELDS = [
    T.StructField("og_description", T.StringType()),
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType()),
    ]))),
    T.StructField("subevents", T.ArrayType(T.StringType())),
    T.StructField("has_table", T.BooleanType()),
]

RESULT_FIELDS = [
    T.StructField("has_table", T.BooleanType()),
    T.StructField("header_th", T.ArrayType(T.StringType())),
    T.StructField("header_td", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
]

_STR_LIST = pa.list_(pa.string())


def _keys(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name != "html"}


def listing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    box_type = pa.list_(pa.struct([("sport", pa.string()), ("href", pa.string()), ("name", pa.string())]))
    for batch in batches:
        out = _keys(batch)
        boxes = []
        for html in batch.column("html").to_pylist():
            boxes.append([{"sport": s, "href": h, "name": n} for s, h, n in parse_listing(html)])
        out["boxes"] = pa.array(boxes, type=box_type)
        yield pa.RecordBatch.from_pydict(out)


def event_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    link_type = pa.list_(pa.struct([("href", pa.string()), ("text", pa.string())]))
    for batch in batches:
        out = _keys(batch)
        og, links, subs, tables = [], [], [], []
        for html in batch.column("html").to_pylist():
            p = parse_event_page(html)
            og.append(p.og)
            links.append([{"href": h, "text": t} for h, t in p.links])
            subs.append(p.subevents)
            tables.append(p.has_table)
        out["og_description"] = pa.array(og, type=pa.string())
        out["links"] = pa.array(links, type=link_type)
        out["subevents"] = pa.array(subs, type=_STR_LIST)
        out["has_table"] = pa.array(tables, type=pa.bool_())
        yield pa.RecordBatch.from_pydict(out)


def result_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = _keys(batch)
        has, th, td, rows = [], [], [], []
        for html in batch.column("html").to_pylist():
            p = parse_result_table(html)
            first = p.rows[0] if p.rows else ([], [])
            has.append(p.table is not None)
            th.append(first[0])
            td.append(first[1])
            rows.append([cells for _, cells in p.rows if cells])
        out["has_table"] = pa.array(has, type=pa.bool_())
        out["header_th"] = pa.array(th, type=_STR_LIST)
        out["header_td"] = pa.array(td, type=_STR_LIST)
        out["rows"] = pa.array(rows, type=pa.list_(_STR_LIST))
        yield pa.RecordBatch.from_pydict(out)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
