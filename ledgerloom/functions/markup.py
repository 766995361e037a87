"""Extract elements from stored HTML. This is the only per-row Python code in the extraction jobs.

The three ``*_parts`` functions extract raw text from a page. Years, amounts and article completeness
are validated downstream in Spark by :mod:`ledgerloom.operators.pages`.
"""

import html
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict

# Attributes of the yearly statement table, and the style of its amount cells.
STATEMENT_TABLE = {
    "width": "100%",
    "border": "0",
    "cellspacing": "0",
    "cellpadding": "0",
}
AMOUNT_STYLE = "text-align: right"

# (tag, CSS class) selectors for news items, their fields and the profile fields.
NEWS_ITEM = ("div", "knswli")
NEWS_FIELDS = {
    "title": ("a", "knswli-title"),
    "date": ("span", "knswli-time"),
    "summary": ("div", "knswli-sapo"),
}
PROFILE_FIELDS = {
    "company_name": ("h1", "title"),
    "business_type": ("div", "business-type"),
    "industry": ("div", "industry"),
    "market_cap": ("div", "market-cap"),
    "revenue": ("div", "revenue"),
    "profit": ("div", "profit"),
    "employees": ("div", "employees"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | script(?=[\s/>]).*?(?:</script[^>]*>|\Z)
           | style(?=[\s/>]).*?(?:</style[^>]*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >
           | [a-z!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_TERMINATED_ENTITY_PATTERN = re.compile(r"&#?\w+;")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_URL_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)
_OBJECT_BYTES = 64


class PageIndex:
    """Index of a page's HTML elements, each identified by the position of its opening tag.

    An unclosed element ends with its parent, or at the end of the page. Comments, scripts
    and styles are skipped. Text and attributes are decoded lazily, only for the requested elements,
    which makes this several times faster than building a tree with ``html.parser``.
    """

    def __init__(self, body: str):
        tokens = _MARKUP_PATTERN.split(body)
        self._texts = tokens[0::3]
        tags = tokens[1::3]
        self._attributes = tokens[2::3]
        self._decoded: dict[str, dict[str, str]] = {}
        self._ends = ends = [len(tags)] * len(tags)
        self._by_tag = by_tag = defaultdict(list)
        open_tags, depths = [], defaultdict(int)
        for index, tag in enumerate(tags):
            if tag is None or (tag := tag.lower()) in _VOID_TAGS:
                continue
            if tag[0] != "/":
                by_tag[tag].append(index)
                open_tags.append((tag, index))
                depths[tag] += 1
            elif depths[tag := tag[1:]]:
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, start = open_tags.pop()
                    depths[closed_tag] -= 1
                    ends[start] = index

    def find(
        self, tag: str, css_class: str | None = None, *, inside: int | None = None
    ) -> list[int]:
        """Return the elements matching the tag and CSS class at any depth, in document order."""
        elements = self._by_tag[tag]
        if inside is not None:
            elements = elements[
                bisect_right(elements, inside) : bisect_left(
                    elements, self._ends[inside]
                )
            ]
        if css_class is None:
            return elements
        return [
            element
            for element in elements
            if css_class in self.attributes(element).get("class", "").split()
        ]

    def attributes(self, element: int) -> dict[str, str]:
        """Return the element's attributes keyed by lowercase name. Attribute strings repeat, so parsing is cached."""
        raw_attributes = self._attributes[element]
        if raw_attributes not in self._decoded:
            self._decoded[raw_attributes] = _parse_attributes(raw_attributes)
        return self._decoded[raw_attributes]

    def cell_text(self, element: int) -> str:
        """Return the element's text fragments, individually trimmed and joined without a separator."""
        return unicodedata.normalize(
            "NFC", "".join(map(str.strip, self._fragments(element)))
        )

    def prose(self, element: int) -> str:
        """Return the element's display text, trimmed and with whitespace collapsed."""
        return unicodedata.normalize(
            "NFC", " ".join("".join(self._fragments(element)).split())
        )

    def _fragments(self, element: int) -> map:
        return map(html.unescape, self._texts[element + 1 : self._ends[element] + 1])


def statement_parts(page: PageIndex, url: str) -> dict:
    """Extract the yearly statement table's column headings, and the label and amounts of each data row."""
    tables = (
        element
        for element in page.find("table")
        if STATEMENT_TABLE.items() <= page.attributes(element).items()
    )
    table = next(tables, None)
    table_rows = [] if table is None else page.find("tr", inside=table)
    headings = [
        page.cell_text(cell)
        for row in table_rows[:1]
        for cell in page.find("th", inside=row)[1:]
    ]
    rows = []
    for row in table_rows[1:]:
        if labels := page.find("td", "col1", inside=row):
            cells = page.find("td", inside=row)
            amounts = [
                cell
                for cell in cells
                if page.attributes(cell).get("style") == AMOUNT_STYLE
            ]
            rows.append(
                {
                    "label": page.cell_text(labels[0]),
                    "amounts": list(map(page.cell_text, amounts)),
                }
            )
    return {"headings": headings, "rows": rows}


def overview_parts(page: PageIndex, url: str) -> dict:
    """Extract the first two cells of every table row. Nested rows are emitted once per enclosing table."""
    rows = (
        page.find("td", inside=row)
        for table in page.find("table")
        for row in page.find("tr", inside=table)
    )
    pairs = (map(page.cell_text, cells[:2]) for cells in rows if len(cells) >= 2)
    return {"rows": [{"label": label, "amount": amount} for label, amount in pairs]}


def news_parts(page: PageIndex, url: str) -> dict:
    """Extract the news items, including incomplete ones, and the profile fields. Missing elements are omitted."""

    def extract_fields(
        selectors: dict[str, tuple[str, str]], inside: int | None = None
    ) -> dict[str, str]:
        matches = {
            name: page.find(*selector, inside=inside)
            for name, selector in selectors.items()
        }
        return {
            name: page.prose(elements[0])
            for name, elements in matches.items()
            if elements
        }

    items = []
    for item in page.find(*NEWS_ITEM):
        titles = page.find(*NEWS_FIELDS["title"], inside=item)
        link = page.attributes(titles[0]).get("href") if titles else None
        items.append(
            {
                **extract_fields(NEWS_FIELDS, item),
                "url": None if link is None else resolve_url(url, link),
            }
        )
    return {"items": items, "profile": extract_fields(PROFILE_FIELDS)}


def parts_size(parts: dict | list | str | None) -> int:
    """Estimate the in-memory size of a page's extracted parts in bytes, assuming one byte per character."""
    if isinstance(parts, str):
        return _OBJECT_BYTES + len(parts)
    children = parts.values() if isinstance(parts, dict) else parts or ()
    return _OBJECT_BYTES + sum(map(parts_size, children))


def resolve_url(base_url: str, link: str) -> str:
    """Resolve a link against a base URL according to RFC 3986, section 5.2.

    Articles are keyed by their exact URL, so ``urljoin`` is unsuitable: it drops empty segments
    and a bare ``?``, and raises on a malformed host.
    """
    scheme, host, path, query, fragment = _URL_PATTERN.match(
        link.strip(" \t\r\n\f")
    ).groups("")
    base_scheme, base_host, base_path, base_query, _ = _URL_PATTERN.match(
        base_url
    ).groups("")
    if not scheme and not host:
        host = base_host
        if not path:
            return base_scheme + host + base_path + (query or base_query) + fragment
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1] or ("/" if host else "")
            ) + path
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return (
        (scheme or base_scheme)
        + host
        + root
        + "/".join(resolved_segments)
        + query
        + fragment
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse attributes as a browser does: keep the first of duplicate names and leave ``&copy=1`` undecoded."""
    attributes = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(raw_attributes):
        decoded = _TERMINATED_ENTITY_PATTERN.sub(
            lambda entity: html.unescape(entity[0]), "".join(value_groups)
        )
        attributes.setdefault(name.lower(), decoded)
    return attributes
