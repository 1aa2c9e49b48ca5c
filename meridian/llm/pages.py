"""Visible text of web pages, laid out as a reader sees it.

A page is built into a tree with the end tags that HTML implies, hidden parts are left out, and the rest is rendered:
blocks on lines of their own, blank lines around paragraphs and headings, marked lists and aligned tables.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|textarea|title|xmp|iframe|noembed|noframes)\b((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>(.*?)(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"([^\s/=][^\s/=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
_HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
_START = re.compile(r"\s*(\d{1,9})")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head template noscript script style title iframe noembed noframes object svg math datalist audio video canvas".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | set("address article aside body dd details div dt fieldset figcaption footer form header hr html legend li main nav section summary tr caption option".split())
#: A start tag ends these open elements, as far as none of the elements after the bar stands between.
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCKS - {"html", "body", "li", "dd", "dt", "tr", "caption", "option", "legend"}, ("p", "button table td th")),
    "li": ("li p", "ul ol"), "dt": ("dt dd p", "dl"), "dd": ("dt dd p", "dl"), "option": ("option", "select"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr td th", "table"), "caption": ("caption", "table"),
    "tbody": ("thead tbody tfoot tr td th", "table"), "thead": ("thead tbody tfoot tr td th", "table"),
    "tfoot": ("thead tbody tfoot tr td th", "table"), "body": ("head", ""),
}
_ENDS = {tag: (set(ends.split()), set(bar.split())) for tag, (ends, bar) in IMPLIED_ENDS.items()}
#: What elements nested deeper than this contain becomes their sibling, as in browsers; hidden ones still hide it.
DEEPEST = 200


class Element:
    __slots__ = ("tag", "hidden", "start", "children", "content")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        values: dict[str, str] = {}
        for m in _ATTRIBUTE.finditer(attributes):
            values.setdefault(m[1].lower(), unescape(m[2] or m[3] or m[4] or ""))
        self.hidden = tag in HIDDEN or "hidden" in values or bool(_HIDING_STYLE.search(values.get("style", "")))
        self.start = int(m[1]) if tag == "ol" and (m := _START.match(values.get("start", ""))) else 1
        self.children: list[Element | str] = []
        self.content = self.children  # where the next text or element inside this one goes


def build_tree(html: str) -> Element:
    root = Element("html")
    open_elements, open_tags = [root], Counter()

    def put(element: Element) -> None:
        open_elements[-1].content.append(element)
        if element.tag not in VOID:
            if len(open_elements) >= DEEPEST and not element.hidden:
                element.content = open_elements[-1].content
            open_elements.append(element)
            open_tags[element.tag] += 1

    def close(tags: set[str], bar: set[str], implied: bool = True) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for k in range(len(open_elements) - 1, 0, -1):
            if open_elements[k].tag in tags:
                outermost = k
                while implied and outermost > 1 and open_elements[outermost - 1].tag in tags:
                    outermost -= 1
                ended = open_elements[outermost]
                open_tags.subtract(e.tag for e in open_elements[outermost:])
                del open_elements[outermost:]
                if ended.content is not ended.children and ended.tag in BLOCKS:
                    open_elements[-1].content.append(Element("div"))  # what follows starts on a new line
                return
            if open_elements[k].tag in bar:
                return

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            open_elements[-1].content.append(unescape(html[at : token.start()]))
        at = token.end()
        if token[1]:
            if token[1].lower() == "textarea":
                open_elements[-1].content.append(unescape(token[3]))
        elif token[5] and token[4]:
            tag = token[5].lower()
            close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else {"table"} - {tag}, implied=False)
        elif token[5]:
            tag = token[5].lower()
            if tag in _ENDS:
                close(*_ENDS[tag])
            if tag in ("html", "body") and not token[6].strip():
                continue
            if tag in ("td", "th") and next((e.tag for e in reversed(open_elements) if e.tag in ("tr", "table")), "") == "table":
                put(Element("tr"))
            put(Element(tag, token[6]))
    if at < len(html):
        open_elements[-1].content.append(unescape(html[at:]))
    return root


class Page:
    """Lines of text; ``gap`` is the number of blank lines due before the next one."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = 0
        self.mark = ""

    def text(self, value: str) -> None:
        self.words.append(value)

    def end_line(self, gap: int = 0, indent: str = "") -> None:
        line = " ".join("".join(self.words).split())
        self.words = []
        if line:
            self.put(indent[: len(indent) - len(self.mark)] + self.mark + line)
        self.gap = max(self.gap, gap)

    def put(self, line: str) -> None:
        self.lines += [""] * (self.gap if self.lines else 0) + [line.rstrip()]
        self.gap, self.mark = 0, ""


def _take_cells(part: Element, rows: list[list[Element]], row: list[Element] | None = None) -> Element:
    """Add the visible cells of a table's ``part`` to ``rows``, and return the part without them."""
    rest = Element(part.tag)
    rest.start = part.start
    for child in part.children:
        if isinstance(child, str) or child.hidden or child.tag in ("table", "pre"):
            rest.children.append(child)
        elif child.tag in ("td", "th"):
            if row is None:
                rows.append(row := [])
            row.append(child)
            rest.children.append(" ")
        elif child.tag == "tr":
            rows.append(cells := [])
            rest.children.append(_take_cells(child, rows, cells))
        else:
            rest.children.append(_take_cells(child, rows, row))
    return rest


def _render(element: Element, page: Page, indent: str = "") -> None:
    number = element.start
    for child in element.children:
        if isinstance(child, str):
            page.text(child)
            continue
        if child.hidden:
            continue
        tag, gap = child.tag, int(child.tag in SPACED and not indent)
        if tag == "br":
            page.end_line(indent=indent)
        elif tag not in BLOCKS:
            if tag in ("td", "th"):
                page.text(" ")
            _render(child, page, indent)
        elif tag == "pre":
            page.end_line(gap, indent)
            for line in _plain(child).strip("\n").split("\n"):
                page.put(indent + line)
            page.gap = gap
        elif tag == "table":
            page.end_line(gap, indent)
            cells: list[list[Element]] = []
            _render(_take_cells(child, cells), page, indent)  # what stands between the cells comes before the table
            page.end_line(indent=indent)
            rows = [[" ".join(_visible(c).split()) for c in row] for row in cells] or [[]]
            widths = [max(len(row[k]) if k < len(row) else 0 for row in rows) for k in range(max(map(len, rows)))] if len(rows) > 1 else [0] * len(rows[0])
            for row in rows:
                if any(row):
                    page.put(indent + " | ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)))
            page.gap = max(page.gap, gap)
        else:
            page.end_line(gap, indent)
            inner = indent
            if tag == "li":
                page.mark, inner = (f"{number}. " if element.tag == "ol" else "- "), indent + "  "
                inner = indent + " " * len(page.mark)
                number += 1
            _render(child, page, inner)
            page.end_line(gap, inner)


def _plain(element: Element) -> str:
    return "".join(c if isinstance(c, str) else "" if c.hidden else "\n" if c.tag == "br" else _plain(c) for c in element.children)


def _visible(element: Element) -> str:
    page = Page()
    _render(element, page)
    page.end_line()
    return " ".join(page.lines)


def page_text(html: str) -> str:
    """All visible text of a page."""
    page = Page()
    _render(build_tree(html), page)
    page.end_line()
    return "\n".join(page.lines)


def with_page_text(df: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add ``output``, the visible text of the page in ``html``: null for a null, empty for a page without visible text.

    Every row is kept, and an existing column named ``output`` is replaced.
    """

    @F.pandas_udf("string")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(page_text, na_action="ignore")

    return df.withColumn(output, render(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every crawled page."""
    return with_page_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"])).drop("html")
