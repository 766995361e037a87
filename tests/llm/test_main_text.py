"""Tests for block parsing of malformed HTML, LSTM gradients, and main text extraction from synthetic page layouts."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.html_blocks import build_block_vectors, extract_leaf_blocks
from ledgerloom.llm.lstm import BiLstm
from ledgerloom.llm.main_text import (
    extract_main_texts,
    train_block_labeller,
    with_main_text,
)
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.session import create_small_dataframe
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, records, table_rows

MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a href=/> </a> <li> <td> <script> </script> <!-- --> <![ <span class=ad> </span> < & x"
MENU = "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(5))
ARTICLE = "<nav><ul>{{menu}}</ul></nav><article><h1>{{0}}</h1>{}</article><footer>© Site</footer>"
# Each template has a headline {0} and paragraphs {1} to {3}. {4} and {5} are prose that is not part of the article.
PAGE_TEMPLATES = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{0}</h1></header><p>{1}"
    "<aside>{4}</aside><p>{2}<p>{3}</article><section id=comments><article><p>{5}</article></section></main>"
    "<footer>© Site</footer>",
    "classes": "<div class=cookie-notice>{4}</div><ul class=mainMenu>{menu}</ul><div class='post has-comments'>"
    "<h1>{0}</h1><p>{1}</p><div class=advert>Buy now</div><p>{2}</p><p>{3}</p></div><div id=sidebar><p>{5}</div>",
    "unmarked": "<div><ul>{menu}</ul></div><div><div><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div><div><h3>Comments"
    "</h3><div><a href=/u>kim</a> says:<p>{4}</p></div></div></div><div>© Site. All rights reserved.</div>",
    "meaningless names": "<div class=x1>{4}</div><div class=x2><ul>{menu}</ul></div><div class=x3><div class=x4>"
    "<h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div><div class=x5><div><p>{5}</p></div><div><p>{4}</p></div></div>"
    "</div><div class=x6>Site, since 1999</div>",
    "run-together names": "<div id=topnav>{4}</div><div><h1>{0}</h1><div class=entry-content><p>{1}<p>{2}<p>{3}</div>"
    "</div><ol class=commentlist><li><p>{5}<li><p>{1}<li><p>{1}</ol>",
    "table": "<table><tr><td><ul>{menu}</ul><td><h1>{0}</h1>{1}<br><br>{2}<br><br>{3}<tr><td>© Site</table>",
    "inside a form": "<form><div id=nav>{menu}</div><div id=content><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div>"
    "<div id=footer>{4}</div></form>",
    "with a form": "<article><h1>{0}</h1><p>{1}<ul><li>{2}</ul><div hidden>{4}</div><blockquote>{3}</blockquote>"
    "<form><p>{5}</p><input name=q><button>Send</button></form></article>",
    "page builder": ARTICLE.format(
        "<div class=elementor-widget-container><p>{1}</p><p>{2}</p><p>{3}</p></div>"
    ),
    "misleading id": ARTICLE.format(
        "<section><p>{1}</section><section id=social-history><p>{2}</section><p>{3}</p>"
    ),
    "inner comments": ARTICLE.format(
        "<p>{1}<p>{2}<p>{3}<section><h2>Comments</h2><article><p>{5}</article></section>"
    ),
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir) -> BiLstm:
    return train_block_labeller(read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P>a <B>b</B>c&amp;lt;&#233;&nbsp;\n d<p>e<br>f", ["a bc&lt;é d", "e f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->text",
            ["text"],
        ),
        (
            "<svg><svg></svg><text>s</text></svg>a<![if x]>b<![endif]></div>c < d",
            ["ab", "c < d"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul><a href='>'>e", ["a", "b", "c", "d", "e"]),
        (
            "<div>a<video><div>x</div>y</div>b<noscript></i><p>z</noscript>c",
            ["a", "bc"],
        ),
        (
            "<p>un<mark class=search-hit>believ</mark>a<span class=search>b</span>le<i hidden>x</i>",
            ["unbelievable"],
        ),
        pytest.param(
            f"a &#{'9' * 5000}; &#xD800;",
            ["a \ufffd \ufffd"],
            id="impossible references",
        ),
    ],
)
def test_extracts_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(re.findall(r"<[a-z/][^>]*>|\S+", MARKUP_FRAGMENTS)), max_size=30
    ).map("".join)
)
def test_block_vectors_are_finite_for_arbitrary_markup(page):
    assert np.isfinite(build_block_vectors([extract_leaf_blocks(page)])).all()


def test_probabilities_match_naive_bidirectional_lstm():
    model = BiLstm(3, n_embedded=4, n_hidden=2)
    inputs = np.random.default_rng(0).normal(size=(9, 3))
    weights = model.parameters

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    def run_lstm(sequence: np.ndarray, direction: int):
        hidden = cell = np.zeros(2)
        for x in sequence:
            gates = (
                x @ weights["input"][direction]
                + hidden @ weights["recurrent"][direction]
                + weights["gate_bias"][direction, 0]
            )
            input_gate, forget_gate, output_gate, candidate = gates.reshape(4, 2)
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            yield (hidden := sigmoid(output_gate) * np.tanh(cell))

    pages = np.split(
        np.tanh(inputs @ weights["embedding"] + weights["embedding_bias"]), [2, 8]
    )
    features = np.vstack(
        [
            np.hstack(
                [list(run_lstm(page, 0)), list(run_lstm(page[::-1], 1))[::-1], page]
            )
            for page in pages
        ]
    )
    expected = sigmoid(features @ weights["output"] + weights["output_bias"])
    assert model.probabilities(inputs, np.array([0, 2, 8, 9])) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(3, n_embedded=4, n_hidden=2)
    model.parameters = {
        name: values.astype(float) for name, values in model.parameters.items()
    }
    inputs = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def perturb_and_compute_loss(
        values: np.ndarray, index: tuple, delta: float
    ) -> float:
        values[index] += delta
        return -np.log(np.abs(1 - labels - model.probabilities(inputs, offsets))).mean()

    for name, gradient in model.gradients(inputs, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_plus, loss_minus, _ = (
                perturb_and_compute_loss(model.parameters[name], index, delta)
                for delta in (1e-6, -2e-6, 1e-6)
            )
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-7
            )


def test_learns_long_range_dependencies_in_both_directions():
    def make_example(seed: int) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.zeros((12, 2), np.float32)
        start, end = np.random.default_rng(seed).integers(12, size=2)
        inputs[start, 0] = inputs[end, 1] = 1
        return inputs, np.float32((start < np.arange(12)) & (np.arange(12) < end))

    model = BiLstm(2).fit([make_example(seed) for seed in range(600)], epochs=12)
    inputs, labels = map(
        np.concatenate, zip(*map(make_example, range(1000, 1050)), strict=True)
    )
    assert (
        np.mean((model.probabilities(inputs, np.arange(51) * 12) > 0.5) == labels)
        > 0.99
    )


@pytest.mark.parametrize("design", PAGE_TEMPLATES)
def test_extracts_article_from_unseen_layouts(labeller, design):
    page_contents = [
        [prose(size, 9 * seed + size) for size in (6, 70, 25, 45, 20, 35)]
        for seed in range(10)
    ]
    pages = pa.array(
        [PAGE_TEMPLATES[design].format(*parts, menu=MENU) for parts in page_contents]
    )
    assert extract_main_texts(pages, labeller).to_pylist() == [
        " ".join(parts[:4]) for parts in page_contents
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        queries.page_texts(spark, sample_dir),
        map(build_expected_row, table_rows(sample_dir, "pages")),
    )


def test_handles_edge_case_pages(spark, labeller, empty_corpus):
    paragraphs = [prose(12, seed) for seed in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>© Site</footer>", ""),
        *[("no markup at all", "no markup at all")] * 2,
        ("<div>" * 20_000 + paragraphs[0], paragraphs[0]),
        (
            f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>x",
            " ".join(paragraphs),
        ),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, "html string, expected string", cases), "text"
    )
    rows = records(with_main_text(pages, labeller))
    assert [row["text"] == row["expected"] for row in rows] == [True] * len(cases)
    assert queries.page_texts(spark, empty_corpus).isEmpty()
