"""Extract anchors from fetched HTML pages on the executors.

The standard library's ``html.parser`` tokenizes leniently (malformed markup never fails),
decodes entities in text and attribute values, and is driven here to collect every ``<a>``
element that carries an ``href``: its position among such anchors, the raw ``href`` and
the concatenated text of the element and all its descendants, unstripped. As in a
browser, an ``<a>`` start tag closes an anchor that is still open.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

LINKS_SCHEMA = "page_id long, page_url string, link_pos int, href string, anchor_text string"
_ARROW_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("page_url", pa.string()),
        ("link_pos", pa.int32()),
        ("href", pa.string()),
        ("anchor_text", pa.string()),
    ]
)
_BATCH_ROWS = 8192


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, str]] = []
        self._open: list[str] | None = None
        self._href: str | None = None
        self._has_href = False

    def _close(self):
        if self._open is not None and self._has_href:
            self.links.append((self._href, "".join(self._open)))
        self._open = None
        self._href = None
        self._has_href = False

    def parse_html_declaration(self, i):
        # Marked sections such as <![if IE]> mean nothing in HTML: skip to their end, as browsers do.
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        self._close()
        self._open = []
        for name, value in attrs:
            if name == "href":
                self._has_href = True
                self._href = value if value is not None else ""
                break

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag == "a":
            self._close()

    def handle_endtag(self, tag):
        if tag == "a":
            self._close()

    def handle_data(self, data):
        if self._open is not None:
            self._open.append(data)

    def finish(self) -> list[tuple[str, str]]:
        self.close()
        self._close()
        return self.links


def anchors_of(html: str) -> list[tuple[str, str]]:
    """``(href, text)`` of each anchor with an href, in document order."""
    parser = _AnchorCollector()
    parser.feed(html or "")
    return parser.finish()


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = {name: [] for name in _ARROW_SCHEMA.names}
    for batch in batches:
        cols = batch.to_pydict()
        for page_id, url, html in zip(cols["page_id"], cols["url"], cols["html"]):
            for pos, (href, text) in enumerate(anchors_of(html), start=1):
                out["page_id"].append(page_id)
                out["page_url"].append(url)
                out["link_pos"].append(pos)
                out["href"].append(href)
                out["anchor_text"].append(text)
            if len(out["page_id"]) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
                out = {name: [] for name in _ARROW_SCHEMA.names}
    if out["page_id"]:
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href in every page: ``(page_id, page_url, link_pos, href,
    anchor_text)``. ``pages`` needs ``page_id``, ``url`` and ``html``."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, LINKS_SCHEMA)
