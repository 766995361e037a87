"""Generate labelled synthetic pages to train the block classifier on more layouts than a single crawl contains.

The vocabulary comes from the crawl itself. A layout marks its sections with semantic tags, with class names or not
at all, and some class names are misleading. This forces the classifier to learn from link density, text length and
neighbouring blocks as well as from markup cues.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from ledgerloom.llm.html_blocks import (
    COMMENT_HEADINGS,
    CONTENT_TAGS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Block,
    is_doubtful,
    extract_leaf_blocks,
)

# Private-use sentinel character that marks main content. It is removed after parsing.
_FLAG = chr(0xE000)
_AMBIGUOUS_NAMES = tuple(
    filter(is_doubtful, (f"some-{word}" for word in BOILERPLATE_WORDS))
)
_NOTICES = (
    "We use cookies to improve your experience. By using this site you accept our privacy policy.",
    "Subscribe to our newsletter and never miss a story.",
    "Advertisement",
    "Sponsored content",
    "Please enable JavaScript or sign in to continue.",
)


def generate_random_page(
    vocabulary: Sequence[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a page from ``vocabulary`` and return its blocks and their labels (True for main content)."""
    blocks = extract_leaf_blocks(_LayoutGenerator(vocabulary, Random(seed)).page())
    labels = [_FLAG in block.text for block in blocks]
    for block in blocks:
        block.text = block.text.replace(_FLAG, "") or "."
    return blocks, labels


def _render_table(*rows: Sequence[str]) -> str:
    """Render a table with one cell per non-empty fragment, replacing the fragment's plain ``div`` wrapper."""
    rendered_rows = (
        "".join(
            f"<td>{fragment.removeprefix('<div>')}</td>" for fragment in row if fragment
        )
        for row in rows
    )
    return f"<table><tr>{'<tr>'.join(rendered_rows)}</table>"


class _LayoutGenerator:
    def __init__(self, vocabulary: Sequence[str], rng: Random):
        self._words, self._random = vocabulary, rng
        self._marks_furniture = rng.choice((0, 0, 0.5, 1, 1, 1))
        self._marks_content = rng.random() < 0.25 + 0.6 * self._marks_furniture
        self._uses_tags = rng.choice((0, 0.5, 1))
        self._misleads = rng.choice((0, 0, 0.3, 0.6))

    def page(self) -> str:
        body = (
            self._article() if self._marks_furniture < 1 or self._chance(0.95) else ""
        )
        if self._chance(0.08):
            return body
        body = (
            self._maybe(0.2, self._menu)
            + body
            + self._maybe(0.3, self._links)
            + self._maybe(0.6, self._comments)
        )
        body = self._content(body) if self._chance(0.4) else body
        columns = self._shuffled(
            body, self._maybe(0.5, self._sidebar), self._maybe(0.25, self._notice)
        )
        top = [
            self._maybe(0.6, self._header),
            self._maybe(0.8, self._menu),
            self._maybe(0.4, self._notice),
        ]
        top = self._shuffled(*top)
        bottom = [self._maybe(0.85, self._footer), self._maybe(0.2, self._notice)]
        if self._chance(0.3 - 0.25 * self._marks_furniture):
            page = _render_table(top, columns, bottom)
        else:
            page = self._nested(
                "".join([*top, self._nested("".join(columns)), *bottom])
            )
        if self._chance(0.06) and "<h1>" in body:
            page = self._random.choice(
                ("<form>{}</form>", '<div class="sidebar-right">{}</div>')
            ).format(page)
        return f"<html><body>{page}</body></html>"

    def _article(self) -> str:
        rng = self._random
        paragraph_template = rng.choice(
            ("<p>{}</p>",) * 6 + ("<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>")
        )
        max_paragraph_words = rng.choice((8, 30, 60, 120))

        def render_main_text(min_words: int, max_words: int) -> str:
            return _FLAG + self._prose(min_words, max_words)

        def render_items(template: str) -> str:
            return "".join(
                template.format(render_main_text(1, 9), render_main_text(1, 3))
                for _ in range(rng.randint(2, 4))
            )

        def render_section() -> str:
            paragraphs = "".join(
                f"<p>{render_main_text(5, max_paragraph_words)}</p>"
                for _ in range(rng.randint(1, 3))
            )
            heading = f"<h2>{_FLAG}{self._text(1, 6)}</h2>" * self._chance(0.7)
            return f"<section{self._doubtful_name() * self._chance(self._misleads)}>{heading}{paragraphs}</section>"

        extra_renderers = (
            lambda: "<h{0}>{1}</h{0}>".format(
                rng.randint(2, 4), _FLAG + self._text(1, 7)
            ),
            lambda: f"<ul>{render_items('<li>{}</li>')}</ul>",
            lambda: f"<table>{render_items('<tr><td>{}</td><td>{}</td></tr>')}</table>",
            lambda: f"<blockquote>{'<p>' * self._chance(0.5)}{render_main_text(4, 40)}</blockquote>",
            lambda: f"<pre>{render_main_text(3, 20)}</pre>",
            lambda: f"<figure><figcaption>{render_main_text(3, 20)}</figcaption></figure>",
            render_section,
            lambda: f"<div{self._doubtful_name()}>{self._anchors()}</div>",
            lambda: f'<div><span class="{rng.choice(BOILERPLATE_WORDS)}">{self._text(1, 8)}</span></div>',
            lambda: f"<p>{render_main_text(1, 2)}</p>",
            lambda: f"<p>{render_items('{1} <a href=/>{0}</a> ')}</p>",
            lambda: self._marked(
                "<p>" * self._chance(0.5) + self._prose(2, 60),
                rng.choice(BOILERPLATE_TAGS),
            ),
            lambda: self._marked(self._anchors(), rng.choice(BOILERPLATE_TAGS)),
            lambda: f'<p class="{rng.choice(BOILERPLATE_WORDS)}">{self._prose(2, 30)}</p>',
        )
        fragments = [
            paragraph_template.format(render_main_text(1, max_paragraph_words))
            for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 14)))
        ]
        if self._chance(0.15):
            fragments[rng.randint(0, 1) :] = [
                render_section() for _ in range(rng.randint(2, 4))
            ]
        elif self._chance(0.2):
            fragments = list(map(self._misnamed, fragments))
        for _ in range(rng.choice((0, 0, 1, 2, 4))):
            fragments.insert(
                rng.randint(1, len(fragments)), rng.choice(extra_renderers)()
            )
        body = self._misnamed(
            self._content("".join(fragments))
            if self._chance(0.3)
            else "".join(fragments)
        )

        title = "<a href=/>" * self._chance(0.1) + _FLAG + self._text(1, 12)
        headline = "<h{0}>{1}</h{0}>".format(rng.choice((1, 1, 1, 1, 2)), title)
        if self._marks_content and self._chance(0.2):
            headline = f"<header>{headline}</header>"
        comments = (
            self._marked(self._comments(), "section") if self._chance(0.1) else ""
        )
        if not comments and self._chance(0.15):
            comments = "<{0}>{1}</{0}>".format(
                rng.choice(("section", "div")), self._thread(headed=True)
            )
        headline = self._misnamed(headline) * self._chance(0.85)
        if self._chance(0.1):
            return f"<div>{headline}{self._content(body + comments)}</div>"
        return self._misnamed(self._nested(self._content(headline + body + comments)))

    def _header(self) -> str:
        site_name_template = self._random.choice(
            (
                "<h1><a href=/>{}</a></h1>",
                "<div>{}</div>",
                "<a href=/>{}</a>",
                "<h1>{}</h1>",
            )
        )
        slogan = f"<p>{self._prose(3, 12)}</p>" * self._chance(0.4)
        return self._furniture(
            site_name_template.format(self._text(1, 3))
            + slogan
            + self._maybe(0.4, self._menu),
            "header",
        )

    def _menu(self) -> str:
        return self._furniture(self._anchors(), "nav")

    def _links(self) -> str:
        return self._furniture(
            f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.7) + self._anchors(9),
            "aside",
        )

    def _sidebar(self) -> str:
        about = (
            f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.7)
            + f"<p>{self._prose(5, 50)}</p>"
        )
        form = f"<form><label>{self._text(1, 5)}</label><p>{self._prose(2, 12)}</p><button>Send</button></form>"
        fragments = self._shuffled(
            about * self._chance(0.6),
            self._maybe(0.8, self._links),
            form * self._chance(0.3),
        )
        return self._furniture("".join(fragments), "aside")

    def _notice(self) -> str:
        text = (
            self._random.choice(_NOTICES) if self._chance(0.4) else self._prose(3, 30)
        )
        template = self._random.choice(
            ("{}", "<p>{}</p>", "<p>{}</p><button>OK</button>", "{} <a href=/>More</a>")
        )
        return self._furniture(template.format(text), "div")

    def _comments(self) -> str:
        return self._furniture(self._thread(headed=self._chance(0.6)), "section")

    def _thread(self, headed: bool) -> str:
        template = self._random.choice(
            (
                "<div><b>{}</b><p>{}</p><a href=/>Reply</a></div>",
                "<div><a href=/>{}</a> says:<div>{}</div></div>",
                "<li><span>{}</span><p>{}</p></li>",
                '<article class="comment"><footer>{}</footer><div class="content"><p>{}</p></div></article>',
                '<div class="comment"><p>{1}</p></div>',
                "<div><div>{}</div><div><p>{}</p></div></div>",
                "<p><b>{}:</b> {}</p>",
                "<div><p>{1}</p></div>",
                "<article><p>{1}</p></article>",
                "<article>{1}</article>",
            )
        )
        max_words = self._random.choice((15, 40, 120))
        n_comments = self._random.randint(1, 6)
        comments = [
            template.format(self._text(1, 2), self._prose(2, max_words))
            for _ in range(n_comments)
        ]
        heading = "<h{0}>{1}</h{0}>".format(
            self._random.randint(2, 4), self._random.choice(COMMENT_HEADINGS)
        )
        return heading * headed + "".join(comments)

    def _footer(self) -> str:
        template = self._random.choice(
            ("© {}", "<p>© {} All rights reserved.</p>", "<p>{}</p>")
        )
        fragments = self._shuffled(
            template.format(self._prose(2, 25)), self._anchors() * self._chance(0.5)
        )
        return self._furniture("".join(fragments), "footer")

    def _anchors(self, max_words: int = 2) -> str:
        links = [
            f"<a href=/>{self._text(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _furniture(self, inner_html: str, tag: str) -> str:
        if self._chance(self._misleads * self._marks_furniture / 2):
            return f"<div{self._doubtful_name()}>{self._nested(inner_html)}</div>"
        return (
            self._marked(self._nested(inner_html), tag)
            if self._chance(self._marks_furniture)
            else f"<div>{inner_html}</div>"
        )

    def _marked(self, inner_html: str, tag: str) -> str:
        if tag not in ("div", "section") and self._chance(self._uses_tags):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = tag if self._chance(self._uses_tags) else "div"
        attribute = (
            "hidden"
            if self._chance(0.05)
            else f'class="{self._random.choice(BOILERPLATE_WORDS)}"'
        )
        return f"<{tag} {attribute}>{inner_html}</{tag}>"

    def _misnamed(self, inner_html: str) -> str:
        return (
            f"<div{self._doubtful_name()}>{inner_html}</div>"
            if self._chance(self._misleads)
            else inner_html
        )

    def _doubtful_name(self) -> str:
        return f' class="{self._random.choice(_AMBIGUOUS_NAMES)}"'

    def _content(self, inner_html: str) -> str:
        if not self._marks_content:
            return f"<div>{inner_html}</div>" if self._chance(0.85) else inner_html
        if self._chance(self._uses_tags):
            return "<{0}>{1}</{0}>".format(
                self._random.choice(CONTENT_TAGS), inner_html
            )
        tag = self._random.choice(("div", "div", "section"))
        return (
            f'<{tag} class="{self._random.choice(CONTENT_WORDS)}">{inner_html}</{tag}>'
        )

    def _nested(self, inner_html: str) -> str:
        depth = self._random.choice((0, 0, 0, 1, 2))
        return "<div>" * depth + inner_html + "</div>" * depth

    def _prose(self, min_words: int, max_words: int) -> str:
        link = f" <a href=/>{self._text(1, 4)}</a>" if self._chance(0.15) else ""
        return self._text(min_words, max_words) + link + "." * self._chance(0.8)

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._random.choices(
                    self._words, k=self._random.randint(min_words, max_words)
                )
            )
        )

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance(probability) else ""

    def _shuffled(self, *fragments: str) -> list[str]:
        return self._random.sample(fragments, len(fragments))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
