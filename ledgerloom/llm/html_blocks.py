"""Parse an HTML page into leaf blocks and build a feature vector for each block.

A leaf block is the text between two block-level tags. Its features are the tags and cues on its path from the
root, a hashed bag of words, and its position relative to the page's other text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.words import Words

WORD_BUCKETS = 64

# Non-rendered elements never display as text, void elements have no content, and inline elements do not end a block.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_SUBHEADING_TAGS = frozenset(["h2", "h3", "h4", "h5", "h6"])
_PATH_TAGS = "article aside blockquote div figure footer form h1 h2 h3 header li main nav p pre section td".split()

# Tags and class, id and role keywords that indicate main content or boilerplate.
CONTENT_TAGS = ("article", "main")
CONTENT_WORDS = ("article", "body", "content", "entry", "main", "post", "story", "text")
BOILERPLATE_TAGS = (
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
)
BOILERPLATE_WORDS = tuple(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header"
    " legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " recommended related replies reply respond responses search share sharing side sidebar signup social sponsor"
    " sponsored subscribe teaser toolbar topbar widget".split()
)
# Boilerplate keywords that could also be an article's topic, and keywords that only describe layout.
_AMBIGUOUS_WORDS = frozenset(
    "alert complementary consent cookie cookies copyright dialog discussion foot legal navigation notice recommended"
    " related replies reply respond responses search share sharing side social widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons container form icons inline inner item left links list"
    " page panel posts right section site slot stories this tools top unit wrap wrapper".split()
)
# Comment section headings, in the same languages as the stop words.
COMMENT_HEADINGS = tuple(
    "bình luận, comentarios, comentários, comment, commentaires, commenti, comments, join the discussion, kommentare,"
    " leave a comment, leave a reply, reacties, reader comments, replies, responses, your comments".split(
        ", "
    )
)

_TAG_BITS = {tag: 1 << i for i, tag in enumerate(_PATH_TAGS)}
# FURNITURE flags boilerplate. DOUBTFUL flags a name whose boilerplate keyword is ambiguous, as in "social-history".
CONTENT, FURNITURE, DOUBTFUL, _HIDDEN, _INNER_ARTICLE = (
    1 << len(_PATH_TAGS) + i for i in range(5)
)
_N_BITS = len(_PATH_TAGS) + 5
_N_NUMERIC_FEATURES = 25
VECTOR_SIZE = 2 * _N_BITS + _N_NUMERIC_FEATURES + WORD_BUCKETS

_LAYOUT_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# Boilerplate keywords that are unambiguous even inside compound names such as "topnav" or "commentlist".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|comment(?!ary)|cookie...|footer|header|menu$|nav$|sidebar|sponsor"
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Numeric character references far outside the Unicode range, which can exceed Python's integer parsing limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{640,};?")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"hidden=|aria-hidden=true|style=.*(display\s*:\s*none|visibility\s*:\s*hidden)"
)


@dataclass(slots=True, eq=False)
class Element:
    """An open or closed HTML element. ``prose`` counts the non-link characters in all descendant blocks."""

    tag: str = ""
    parent: "Element | None" = None
    own_bits: int = 0
    path_bits: int = 0
    depth: int = 0
    furniture: "Element | None" = None
    doubtful: "Element | None" = None
    prose: int = 0
    paragraph_prose: int = 0
    has_headline: bool = False
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class Block:
    """A leaf text block. ``fork_depth`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_chars: int
    element: Element
    fork_depth: int


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    parser = _BlockParser()
    # Browsers treat marked sections such as <![if IE]> as comments, but some of them make HTMLParser raise.
    markup = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<!_[")
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", markup))
    parser.close()
    return parser.blocks


def is_doubtful(name: str) -> bool:
    """Return whether a class or id is ambiguous between boilerplate and main content."""
    return _cue(name) == DOUBTFUL


def flag_comment_blocks(page: Sequence[Block]) -> Iterator[bool]:
    """Yield whether each block is a comment section heading or follows one within the section's container."""
    section_depth = None
    for i, block in enumerate(page):
        if section_depth is not None and block.fork_depth < section_depth:
            section_depth = None
        if (
            block.element.tag in _SUBHEADING_TAGS
            and block.text.strip("0123456789():, ").lower() in COMMENT_HEADINGS
        ):
            section_depth = min(
                block.element.depth - 1, page[min(i + 1, len(page) - 1)].fork_depth
            )
        yield section_depth is not None


def build_block_vectors(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block, in page and block order."""
    blocks = [block for page in pages for block in page]
    bits = np.array(
        [(block.element.path_bits, block.element.own_bits) for block in blocks],
        np.int64,
    ).reshape(-1, 2, 1)
    path_features = (bits >> np.arange(_N_BITS) & 1).reshape(-1, 2 * _N_BITS)
    numeric_features = np.array(
        [row for page in pages for row in _compute_numeric_features(page)]
    ).reshape(-1, _N_NUMERIC_FEATURES)
    words = Words.of(
        pc.utf8_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    flat_indices = words.owners * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).view(
        np.int64
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    return np.hstack(
        [
            path_features,
            numeric_features,
            bucket_counts / np.maximum(words.counts(), 4)[:, None],
        ],
        dtype=np.float32,
    )


def _compute_numeric_features(page: Sequence[Block]) -> list[tuple[float, ...]]:
    if not page:
        return []
    total_prose = max(1, sum(len(block.text) - block.link_chars for block in page))
    densest = max(
        (block.element.parent for block in page),
        key=lambda element: element.paragraph_prose,
    )
    has_content_cue = any(
        block.element.path_bits & (CONTENT | FURNITURE) == CONTENT for block in page
    )
    next_fork_depths = [block.fork_depth for block in page[1:]] + [0]
    rows = []
    headline_depth = None
    under_headline = False
    empty_element = Element()
    for i, (block, next_fork_depth, is_comment) in enumerate(
        zip(page, next_fork_depths, flag_comment_blocks(page), strict=True)
    ):
        element, text = block.element, block.text
        parent = element.parent
        boilerplate = element.furniture or empty_element
        ambiguous = element.doubtful or empty_element
        # A headline's scope lasts until its lowest common ancestor with the next block closes.
        if element.tag == "h1":
            headline_depth = next_fork_depth
            under_headline = True
        else:
            under_headline = under_headline and block.fork_depth >= headline_depth
        rows.append(
            (
                math.log(len(text)) / 3 - 1,
                block.link_chars / len(text),
                text.endswith((".", "!", "?", '"', "”", "。")),
                "©" in text,
                i / len(page),
                element.prose / total_prose,
                parent.paragraph_prose / total_prose,
                parent.prose / total_prose,
                (parent.parent or parent).prose / total_prose,
                parent.has_headline,
                under_headline,
                headline_depth is not None and not under_headline,
                densest.first_block <= i < densest.end_block,
                parent is densest,
                boilerplate.prose / total_prose,
                boilerplate.has_headline,
                boilerplate.has_headline
                and boilerplate.first_block
                <= densest.first_block
                < boilerplate.end_block,
                ambiguous.prose / total_prose,
                math.log1p(
                    ambiguous.prose
                    / max(ambiguous.end_block - ambiguous.first_block, 1)
                )
                / 5,
                ambiguous.tag == "section",
                ambiguous.first_block <= densest.first_block < ambiguous.end_block,
                is_comment,
                has_content_cue,
                min(element.depth - block.fork_depth, 4) / 2,
                min(element.depth - next_fork_depth, 4) / 2,
            )
        )
    return rows


@lru_cache(maxsize=4096)
def _name_cue_bits(names: str) -> int:
    cues = set(map(_cue, _LAYOUT_CLASS_PATTERN.sub("", names).split()))
    return FURNITURE if FURNITURE in cues else sum(cues)


def _cue(name: str) -> int:
    words = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
    boilerplate_matches = words.intersection(BOILERPLATE_WORDS)
    if boilerplate_matches - _AMBIGUOUS_WORDS or any(
        map(_BOILERPLATE_STEM_PATTERN.search, words)
    ):
        return FURNITURE
    if boilerplate_matches:
        # "widget" alone is ambiguous because page builders use it for everything, including the article.
        return (
            DOUBTFUL
            if boilerplate_matches == {"widget"}
            or words - boilerplate_matches - _LAYOUT_WORDS
            else FURNITURE
        )
    return 0 if words.isdisjoint(CONTENT_WORDS) else CONTENT


def _element_bits(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    bits = (
        _TAG_BITS.get(tag, 0)
        | CONTENT * (tag in CONTENT_TAGS)
        | FURNITURE * (tag in BOILERPLATE_TAGS)
    )
    for name, value in attributes if tag not in ("html", "body") else ():
        if name in ("class", "id", "itemprop", "role") and value:
            bits |= _name_cue_bits(value)
        elif name in (
            "hidden",
            "aria-hidden",
            "style",
        ) and _HIDDEN_ATTRIBUTE_PATTERN.match(f"{name}={value}"):
            bits |= _HIDDEN | FURNITURE
    return bits


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._root = Element(parent=Element())
        self._open = self._root
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._fork_depth = 0
        self._in_link = False
        self._unshown, self._unshown_tags = "", Counter()
        # Track the open inline boilerplate element and whether the block has any text outside such elements.
        self._marked_tag = ""
        self._marked_depth = 0
        self._has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown or tag in _NON_RENDERED_TAGS:
            self._unshown = self._unshown or tag
            self._unshown_tags[tag] += 1
            return
        self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        if tag in _VOID_TAGS:
            self._parts.append("" if tag in _INLINE_TAGS else " ")
            return
        bits = _element_bits(tag, attrs) if attrs or tag not in _INLINE_TAGS else 0
        if tag in _INLINE_TAGS:
            # Inline tags never split a block. Ignore their class names in <pre>, where they are syntax highlighting.
            if bits & _HIDDEN:
                self._unshown, self._unshown_tags = tag, Counter([tag])
            elif self._marked_depth:
                self._marked_depth += tag == self._marked_tag
            elif bits & FURNITURE and not self._open_tags["pre"]:
                self._marked_tag, self._marked_depth = tag, 1
            return
        self._end_block()
        while self._open.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_element()
        self._open_element(
            tag, bits | _INNER_ARTICLE * (tag == "article" and self._open_tags[tag] > 0)
        )

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            is_inner = self._unshown_tags[tag] > 0
            self._unshown_tags[tag] -= is_inner
            # An unclosed non-rendered element ends when its enclosing element closes.
            if (
                not self._unshown_tags[self._unshown]
                or not is_inner
                and self._open_tags[tag]
            ):
                self._unshown, self._unshown_tags = "", Counter()
            if is_inner or self._unshown:
                return
        if self._open_tags[tag] or tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self._end_block()
            self._in_link = False
        while self._open_tags[tag] and self._close_element().tag != tag:
            continue
        self._in_link &= tag != "a"
        self._marked_depth -= self._marked_depth > 0 and tag == self._marked_tag

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._parts.append(data)
            self._has_plain_text |= not (self._marked_depth or data.isspace())
            self._link_chars += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._open.parent:
            self._close_element()
        self._open.end_block = len(self.blocks)

    def _open_element(self, tag: str, bits: int) -> None:
        parent = self._open
        self._open = Element(
            tag,
            parent,
            bits,
            parent.path_bits | bits,
            parent.depth + 1,
            first_block=len(self.blocks),
        )
        self._open.furniture = self._open if bits & FURNITURE else parent.furniture
        self._open.doubtful = self._open if bits & DOUBTFUL else parent.doubtful
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        """Flush buffered text as a block, flagged as boilerplate if it is all inside inline boilerplate elements."""
        if self._parts and (text := " ".join("".join(self._parts).split())):
            if not self._has_plain_text:
                self._open_element(self._marked_tag, FURNITURE)
            element = self._open
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, link_chars, element, self._fork_depth))
            element.prose += len(text) - link_chars
            element.parent.paragraph_prose += len(text) - link_chars
            element.has_headline |= element.tag == "h1"
            self._fork_depth = element.depth
            if not self._has_plain_text:
                self._close_element()
        self._parts, self._link_chars, self._marked_depth, self._has_plain_text = (
            [],
            0,
            0,
            False,
        )

    def _close_element(self) -> Element:
        element, self._open = self._open, self._open.parent
        element.end_block = len(self.blocks)
        self._open.prose += element.prose
        self._open.has_headline |= element.has_headline
        self._open_tags[element.tag] -= 1
        self._fork_depth = min(self._fork_depth, self._open.depth)
        return element
