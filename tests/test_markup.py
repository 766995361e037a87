"""Tests for the HTML helpers, checked against ``html.parser`` and the RFC 3986 examples."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.markup import PageIndex, resolve_url
from tests.naive_pages import tree

MARKUP_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<TD class='a b'>",
        "<td CLASS=a>",
        '<td title="1 > 0" class = "ab">',
        "</td >",
    ),
    *(
        "<p>",
        "</p>",
        "<br>",
        "</br>",
        "<img src=/x.png>",
        "<!DOCTYPE html>",
        "<!-- <td> -->",
    ),
    *(
        "<script>'<td>'</script>",
        "<STYLE>td{}</style>",
        " x ",
        "\n",
        "1 < 2",
        "&nbsp;",
        "&lt;td&gt;",
        "o&#795;",
    ),
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25).map("".join))
def test_elements_and_text_match_reference_parser(body):
    page, root = PageIndex(body), tree(body)
    assert [page.cell_text(cell) for cell in page.find("td", "a")] == [
        cell.cell_text() for cell in root.select("td.a")
    ]
    assert next(map(page.prose, page.find("div")), None) == root.text_of("div")
    nested_cell_counts = [len(page.find("td", inside=div)) for div in page.find("div")]
    assert nested_cell_counts == [len(div.select("td")) for div in root.select("div")]


@pytest.mark.parametrize(
    "ending", ["", "<td cla", '<a href="x', "<!-- note", "<script>var", "</"]
)
def test_truncated_page_preserves_text(ending):
    page = PageIndex(f"<td>12{ending}")
    assert [page.cell_text(cell) for cell in page.find("td")] == ["12"]


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script ", "<li></td>", "<a b='>"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    PageIndex(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_query_parameter_is_not_decoded_as_html_entity():
    page = PageIndex('<a href="?a=1&amp;b=2&copy=3">')
    assert page.attributes(page.find("a")[0]) == {"href": "?a=1&b=2&copy=3"}


@pytest.mark.parametrize(
    ("link", "resolved"),
    {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//h?": "http://a/b/c/g//h?",
        "https://[x/./y": "https://[x/y",
    }.items(),
)
def test_resolve_url_follows_rfc_3986(link, resolved):
    assert resolve_url("http://a/b/c/d;p?q", link) == resolved
