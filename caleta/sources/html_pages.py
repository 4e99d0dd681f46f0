"""Structure of stored registry pages, extracted once per page on the executors.

Spark has no HTML parser, so one ``mapInArrow`` pass per page table walks each
page with the standard library's tokenizer and emits only structure: the
cells of the search-result table, and for each detail section its header
cells, row cells and note. Cell text cleanup, header-to-cell maps and every
derived table are native column expressions afterwards.

Listing cells are emitted as rendered text (tags dropped, entities decoded);
detail-section cells as their inner HTML with entities kept as written, which
``caleta.functions.text.html_cell_text`` turns into cell text.
"""

from __future__ import annotations

import html
import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caleta.config import SECTIONS

# The parsers below run inside Python workers; ship them with the task so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_TABLE_ID = "tResultado"
_HEADINGS = ("h1", "h2", "h3")


class _ListingParser(HTMLParser):
    """Rows of ``table#tResultado``: rendered text of every td and the href of its first link."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[list[tuple[str, str | None]]] = []
        self._table_depth = 0  # 1 inside the result table, more inside tables nested in it
        self._row = None
        self._cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self._table_depth:
                self._table_depth += 1
            elif dict(attrs).get("id") == LISTING_TABLE_ID:
                self._table_depth = 1
            return
        if not self._table_depth:
            return
        if self._table_depth == 1 and tag == "tr":
            self._close_row()
            self._row = []
        elif self._table_depth == 1 and tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = {"parts": [], "href": None, "linked": False, "tag": tag}
        elif tag == "a" and self._cell is not None and not self._cell["linked"]:
            self._cell["linked"] = True
            self._cell["href"] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if not self._table_depth:
            return
        if tag == "table":
            self._table_depth -= 1
            if not self._table_depth:
                self._close_row()
        elif self._table_depth == 1 and tag in ("td", "th"):
            self._close_cell()
        elif self._table_depth == 1 and tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell["parts"].append(data)

    def _close_cell(self):
        if self._cell is not None and self._row is not None and self._cell["tag"] == "td":
            self._row.append(("".join(self._cell["parts"]), self._cell["href"]))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None


# The parser would add a semicolon to an ampersand before a word, as in "R&D", so those are hidden from it.
BARE_AMPERSAND = "\ue000"
_BARE = re.compile(r"&(?=#?[A-Za-z0-9]+(?![A-Za-z0-9;]))")


class _DetailParser(HTMLParser):
    """First heading and, per section div, the first table's header and row cell HTML or the div's text."""

    def __init__(self, section_ids):
        super().__init__(convert_charrefs=False)
        self.section_ids = set(section_ids)
        self.heading: str | None = None
        self.sections: dict[str, dict] = {}
        self._heading_parts = None
        self._heading_done = False
        self._div_depth = 0
        self._open = []  # [section_id, div depth] of sections being read
        self._table = None  # section record whose table is being read
        self._table_depth = 0
        self._row = None
        self._cell = None  # [parts, is_header]

    # raw text of a cell, entities and tags as written
    def _emit_raw(self, text):
        if self._cell is not None:
            self._cell[0].append(text)

    def _emit_text(self, text):
        for sid, _ in self._open:
            self.sections[sid]["text"].append(text)
        if self._heading_parts is not None:
            self._heading_parts.append(text)

    def handle_starttag(self, tag, attrs):
        if self._cell is not None and tag not in ("td", "th", "tr", "table"):
            self._emit_raw(self.get_starttag_text())
        if tag in _HEADINGS and not self._heading_done and self._heading_parts is None:
            self._heading_parts = []
        if tag == "div":
            self._div_depth += 1
            sid = dict(attrs).get("id")
            if sid in self.section_ids and sid not in self.sections:
                self.sections[sid] = {"text": [], "headers": [], "rows": [], "has_table": False}
                self._open.append([sid, self._div_depth])
        elif tag == "table":
            if self._table is not None:
                self._table_depth += 1
            elif records := [r for r in (self.sections[sid] for sid, _ in self._open) if not r["has_table"]]:
                # the first table of every open section, so an outer section shares it with an inner one
                self._table = records[-1]
                self._table_depth = 1
                for record in records:
                    record |= {"has_table": True, "headers": self._table["headers"], "rows": self._table["rows"]}
        elif self._table is not None and tag == "tr":
            self._close_row()
            self._row = []
        elif self._table is not None and tag in ("td", "th"):
            self._close_cell()
            self._cell = [[], tag == "th"]

    def handle_startendtag(self, tag, attrs):
        if self._cell is not None:
            self._emit_raw(self.get_starttag_text())

    def handle_endtag(self, tag):
        if self._cell is not None and tag not in ("td", "th", "tr", "table"):
            self._emit_raw(f"</{tag}>")
        if tag in _HEADINGS and self._heading_parts is not None:
            self.heading = " ".join("".join(self._heading_parts).split()) or ""
            self._heading_parts = None
            self._heading_done = True
        if tag == "div" and self._div_depth:
            if self._open and self._open[-1][1] == self._div_depth:
                self._open.pop()
            self._div_depth -= 1
        elif tag == "table" and self._table is not None:
            self._table_depth -= 1
            if not self._table_depth:
                self._close_row()
                self._table = None
        elif self._table is not None and tag in ("td", "th"):
            self._close_cell()
        elif self._table is not None and tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if BARE_AMPERSAND in data:
            data = data.replace(BARE_AMPERSAND, "&")
            self._emit_raw(data)
            self._emit_text(html.unescape(data))
            return
        self._emit_raw(data)
        self._emit_text(data)

    def handle_entityref(self, name):
        self._emit_raw(f"&{name};")
        self._emit_text(html.unescape(f"&{name};"))

    def handle_charref(self, name):
        self._emit_raw(f"&#{name};")
        self._emit_text(html.unescape(f"&#{name};"))

    def _close_cell(self):
        if self._cell is not None:
            parts, is_header = self._cell
            text = "".join(parts)
            if is_header:
                self._table["headers"].append(text)
            elif self._row is not None:
                self._row.append(text)
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row:
            self._table["rows"].append(self._row)
        self._row = None


LISTING_CELLS_TYPE = T.ArrayType(
    T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())]))
)

SECTION_STRUCT = T.StructType(
    [
        T.StructField("section_id", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("has_table", T.BooleanType()),
        T.StructField("text", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

_ARROW_LISTING = pa.list_(pa.list_(pa.struct([("text", pa.string()), ("href", pa.string())])))
_ARROW_SECTIONS = pa.list_(
    pa.struct(
        [
            ("section_id", pa.string()),
            ("found", pa.bool_()),
            ("has_table", pa.bool_()),
            ("text", pa.string()),
            ("headers", pa.list_(pa.string())),
            ("rows", pa.list_(pa.list_(pa.string()))),
        ]
    )
)


def parse_listing_html(page: str) -> list[list[dict]]:
    """Rows of the result table; each row is its td cells as {text, href}."""
    parser = _ListingParser()
    parser.feed(page or "")
    parser.close()
    parser._close_row()
    return [[{"text": t, "href": h} for t, h in row] for row in parser.rows]


def parse_detail_html(page: str, section_ids) -> tuple[str | None, list[dict]]:
    """First heading text and one structure record per requested section id."""
    parser = _DetailParser(section_ids)
    parser.feed(_BARE.sub(BARE_AMPERSAND, page or ""))
    parser.close()
    out = []
    for sid in section_ids:
        rec = parser.sections.get(sid)
        if rec is None:
            out.append({"section_id": sid, "found": False, "has_table": False, "text": None, "headers": [], "rows": []})
        else:
            out.append(
                {
                    "section_id": sid,
                    "found": True,
                    "has_table": rec["has_table"],
                    "text": "".join(rec["text"]),
                    "headers": rec["headers"],
                    "rows": rec["rows"],
                }
            )
    return parser.heading, out


def listing_structure(pages: DataFrame) -> DataFrame:
    """Per stored result page: its key columns plus ``cells``, the result-table rows as td cells."""
    keep = [c for c in pages.columns if c != "html"]
    fields = [f for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(fields + [T.StructField("cells", LISTING_CELLS_TYPE)])

    def run(batches):
        for batch in batches:
            pages_html = batch.column("html").to_pylist()
            cells = pa.array([parse_listing_html(h) for h in pages_html], type=_ARROW_LISTING)
            arrays = [batch.column(c) for c in keep] + [cells]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["cells"])

    return pages.mapInArrow(run, schema)


def detail_structure(pages: DataFrame, sections=SECTIONS) -> DataFrame:
    """Per stored detail page: its key columns, ``heading`` and ``parts`` (one record per section id)."""
    section_ids = [sid for sid, _ in sections]
    keep = [c for c in pages.columns if c != "html"]
    fields = [f for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(
        fields
        + [T.StructField("heading", T.StringType()), T.StructField("parts", T.ArrayType(SECTION_STRUCT))]
    )

    def run(batches):
        for batch in batches:
            headings, parts = [], []
            for page in batch.column("html").to_pylist():
                heading, recs = parse_detail_html(page, section_ids)
                headings.append(heading)
                parts.append(recs)
            arrays = [batch.column(c) for c in keep] + [
                pa.array(headings, type=pa.string()),
                pa.array(parts, type=_ARROW_SECTIONS),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + ["heading", "parts"])

    return pages.mapInArrow(run, schema)


def section_labels(sections=SECTIONS):
    """Column mapping a section id to its label."""
    return F.create_map(*[F.lit(x) for pair in sections for x in pair])
