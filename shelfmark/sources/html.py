"""Links of fetched catalogue listing pages.

Pages are tokenised by the standard library's HTML parser in a vectorised
function, so quoted ``>``, comments and links without an end tag are read as a
browser reads them.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHORS_TYPE = "array<struct<href: string, text: string>>"


class _Anchors(HTMLParser):
    """Collects ``[href, text]`` of every ``<a>``; a link ends at its end tag, the next link or the page's end."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self.inside = False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            names = {}
            for name, value in attrs:
                names.setdefault(name, value or "")
            self.found.append([names.get("href"), ""])
            self.inside = True

    def handle_endtag(self, tag):
        if tag == "a":
            self.inside = False

    def handle_data(self, data):
        if self.inside:
            self.found[-1][1] += data


def page_anchors(page: str | None) -> list[dict]:
    """Links with an href of one page, in document order, character references decoded."""
    parser = _Anchors()
    parser.feed(page or "")
    parser.close()
    return [{"href": href, "text": text} for href, text in parser.found if href is not None]


def anchors(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per ``<a>`` with an href: page id, 1-based position, decoded href and text."""
    @F.pandas_udf(ANCHORS_TYPE)
    def find(values: pd.Series) -> pd.Series:
        return values.map(page_anchors)

    return (pages.select(id_col, F.posexplode(find(html_col)).alias("_pos", "_a"))
            .select(id_col, (F.col("_pos") + 1).cast("int").alias("anchor_pos"), "_a.href", "_a.text"))
