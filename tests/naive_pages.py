"""Naive reference implementation of page extraction, built on ``html.parser``, used to compute expected results."""

import math
import re
import unicodedata
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.support import table_rows


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def walk(self):
        for node in self.children:
            yield node
            if isinstance(node, Element):
                yield from node.walk()

    def select(self, selector: str) -> list["Element"]:
        tag, *classes = selector.split(".")
        elements = (
            node
            for node in self.walk()
            if isinstance(node, Element) and node.tag == tag
        )
        return [
            elem
            for elem in elements
            if set(classes) <= set((elem.attributes.get("class") or "").split())
        ]

    def cell_text(self) -> str:
        return unicodedata.normalize(
            "NFC",
            "".join(node.strip() for node in self.walk() if isinstance(node, str)),
        )

    def text_of(self, selector: str) -> str | None:
        for element in self.select(selector):
            text = "".join(node for node in element.walk() if isinstance(node, str))
            return unicodedata.normalize("NFC", re.sub(r"\s+", " ", text).strip())
        return None


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attributes):
        element = Element(tag, dict(attributes))
        self.path[-1].children.append(element)
        if tag not in ("br", "hr", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        self.path[-1].children.append(None)
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, text):
        self.path[-1].children.append(None)

    handle_decl = handle_comment

    def handle_data(self, text):
        parent = self.path[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += text
        elif parent.tag not in ("script", "style"):
            parent.children.append(text)


def tree(body: str | None) -> Element:
    builder = TreeBuilder()
    builder.feed(body or "")
    builder.close()
    return builder.path[0]


def strict_amount(text: str | None) -> float | None:
    text = (text or "").strip().replace(",", "")
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def statement_lines(page: Element, url: str) -> list[tuple]:
    layout_attrs = ("width", "border", "cellspacing", "cellpadding")
    tables = [
        table
        for table in page.select("table")
        if list(map(table.attributes.get, layout_attrs)) == ["100%", *"000"]
    ]
    if not tables or not tables[0].select("tr"):
        return []
    header, *rows = tables[0].select("tr")
    headings = [cell.cell_text() for cell in header.select("th")[1:]]
    years = [
        heading.partition("Năm")[2].split() for heading in headings if "Năm" in heading
    ]
    lines = []
    for row in rows if all(years) else []:
        cells = [
            cell
            for cell in row.select("td")
            if cell.attributes.get("style") == "text-align: right"
        ]
        for label in row.select("td.col1")[:1]:
            for year, cell in zip(years, cells, strict=False):
                if cell.cell_text() not in ("", "-"):
                    lines.append(
                        (label.cell_text(), year[0], strict_amount(cell.cell_text()))
                    )
    return lines


def overview_pairs(page: Element, url: str) -> list[tuple]:
    pairs = []
    for table in page.select("table"):
        for row in table.select("tr"):
            label, amount, *_ = [cell.cell_text() for cell in row.select("td")] + [
                "",
                "",
            ]
            label = label.translate({10: " ", 13: None})
            is_boilerplate = amount.startswith("Hãy đăng nhập") or re.search(
                "trang|xem|đăng nhập", label.lower()
            )
            if label and amount and not is_boilerplate:
                pairs.append((label, strict_amount(amount)))
    return pairs


def news_items(page: Element, url: str) -> list[tuple]:
    items = []
    for item in page.select("div.knswli"):
        texts = list(
            map(item.text_of, ("a.knswli-title", "span.knswli-time", "div.knswli-sapo"))
        )
        if None not in texts:
            link = item.select("a.knswli-title")[0].attributes.get("href")
            items.append((*texts, None if link is None else urljoin(url, link)))
    return items


def profile(page: Element, url: str) -> list[tuple]:
    texts = map(page.text_of, ("h1.title", "div.business-type", "div.industry"))
    amounts = map(
        page.text_of, ("div.market-cap", "div.revenue", "div.profit", "div.employees")
    )
    return [(*texts, *map(strict_amount, amounts))] if page.select("div.knswli") else []


@dataclass(frozen=True)
class ExtractedPage:
    page: dict
    found: list[tuple]

    @property
    def day(self):
        return self.page["fetched_at"].date()


@cache
def extract(input_dir: str, kind: str, rule) -> list[ExtractedPage]:
    """Deduplicate pages of the given kind by page ID and apply ``rule`` to each, oldest first."""
    pages_by_id = {
        page["page_id"]: page
        for page in table_rows(input_dir, "raw_pages")
        if page["kind"] == kind
    }
    sorted_pages = sorted(
        pages_by_id.values(), key=lambda page: (page["fetched_at"], page["page_id"])
    )
    return [
        ExtractedPage(page, rule(tree(page["body"]), page["url"]))
        for page in sorted_pages
    ]


def get_latest_nonempty_extractions(
    input_dir: str, kind: str, rule
) -> dict[str, ExtractedPage]:
    return {
        result.page["symbol"]: result
        for result in extract(input_dir, kind, rule)
        if result.found
    }
