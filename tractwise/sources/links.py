"""Extract links from HTML pages."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from tractwise.functions.arrow import flat_map_rows
from tractwise.functions.urls import resolve_url

_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{8,})")


def extract_links(pages: DataFrame) -> DataFrame:
    """Return ``(page_url, pos, href, url, link_text)`` for every anchor with an ``href`` in ``(url, body)`` pages."""
    schema = "page_url string, pos int, href string, url string, link_text string"
    return flat_map_rows(pages.select("url", "body"), _parse_page_links, schema)


class _AnchorParser(HTMLParser):
    """Collects each anchor's ``href`` and its text fragments, split at nested markup."""

    def __init__(self):
        super().__init__()
        self.anchors: list[tuple[str, list[str]]] = []
        self._pieces: list[str] | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_endtag(tag)
        if tag == "a" and (
            hrefs := [value or "" for name, value in attrs if name == "href"]
        ):
            self._pieces = [""]
            self.anchors.append((hrefs[0].strip(), self._pieces))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._pieces = None
        self._end_piece()

    def handle_comment(self, data: str) -> None:
        self._end_piece()

    def parse_html_declaration(self, start: int) -> int:
        """Treat a marked section, such as ``<![if ...]>``, as a comment up to the next ``>``, as browsers do."""
        if self.rawdata.startswith("<![", start):
            return self.parse_bogus_comment(start)
        return super().parse_html_declaration(start)

    def handle_data(self, data: str) -> None:
        if self._pieces is not None and self.cdata_elem not in ("script", "style"):
            self._pieces[-1] += data

    def _end_piece(self) -> None:
        if self._pieces is not None:
            self._pieces.append("")


def _parse_page_links(page_url: str, body: str | None) -> Iterator[tuple]:
    parser = _AnchorParser()
    # Truncate character references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: "&#0" + match[1].lstrip("0")[:8], body or ""
        )
    )
    parser.close()
    for pos, (href, fragments) in enumerate(parser.anchors):
        yield page_url, pos, href, resolve_url(page_url, href), "".join(
            fragment.strip() for fragment in fragments
        )
