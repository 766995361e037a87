"""Main text extraction from web pages with a recurrent block labeller (after Leonhardt, Anand and Khosla, 2020).

A bidirectional LSTM reads a page's leaf blocks in order and labels each one using the whole page as context.
No manual labels are needed: it trains on a bounded sample of pages whose markup identifies their main content,
and on synthetic layouts. Its few thousand weights are shipped in the task closure, so pages are never shuffled.
"""

from collections.abc import Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from ledgerloom.llm.batches import map_text_batches, sizes_to_offsets
from ledgerloom.llm.frames import bounded_sample
from ledgerloom.llm.html_blocks import (
    CONTENT,
    DOUBTFUL,
    FURNITURE,
    VECTOR_SIZE,
    Block,
    build_block_vectors,
    extract_leaf_blocks,
    flag_comment_blocks,
)
from ledgerloom.llm.html_layouts import generate_random_page
from ledgerloom.llm.lstm import BiLstm
from ledgerloom.llm.stop_words import STOP_WORDS

SAMPLE_PAGES = 160
SAMPLE_PAGE_BYTES = 64 * 1024
RANDOM_LAYOUTS = 2000

_PAGES_PER_BATCH = 64


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> BiLstm:
    """Train on up to ``sample_pages`` distinct ``html`` values of up to ``sample_page_bytes`` each, sampled by hash."""
    small_pages = pages.select("html").where(octet_length("html") <= sample_page_bytes)
    sample = bounded_sample(small_pages, "html", sample_pages, pages.count())
    return fit_block_labeller([row.html for row in sample.collect()])


def fit_block_labeller(
    sample: Sequence[str], n_layouts: int = RANDOM_LAYOUTS, epochs: int = 6
) -> BiLstm:
    """Fit on the sample's weakly labelled pages and on synthetic layouts of its words. The sample may be empty."""
    parsed = [extract_leaf_blocks(html) for html in sample]
    words = [
        word for page in parsed for block in page for word in block.text.split()
    ] + sorted(STOP_WORDS)
    labelled = [
        (page, labels) for page in parsed if any(labels := _derive_weak_labels(page))
    ]
    labelled += [generate_random_page(words, seed) for seed in range(n_layouts)]
    examples = []
    for start in range(0, len(labelled), _PAGES_PER_BATCH):
        pages, labels = zip(*labelled[start : start + _PAGES_PER_BATCH], strict=True)
        vectors = np.split(build_block_vectors(pages), _page_offsets(pages)[1:-1])
        examples += zip(vectors, map(np.float32, labels), strict=True)
    return BiLstm(VECTOR_SIZE).fit(examples, epochs)


def with_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add or replace ``text`` with the main content blocks of each full ``html`` document, joined by single spaces.

    Character references are decoded, and whitespace within a block is collapsed to one space. A page that is null,
    empty or has no main text yields an empty string. Markup may be malformed and of any length or depth. Pages are
    processed independently, so duplicate rows get identical text and empty input yields empty output. Other columns
    pass through unchanged.
    """
    return pages.withColumn(
        "text",
        map_text_batches(
            "html", lambda htmls: extract_main_texts(htmls, labeller), "string"
        ),
    )


def extract_main_texts(htmls: pa.Array, labeller: BiLstm) -> pa.Array:
    """Extract the main text of each page in a batch. Runs on the executors."""
    pages = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
    offsets = _page_offsets(pages)
    is_main = labeller.probabilities(build_block_vectors(pages), offsets) > 0.5
    texts = [block.text for page in pages for block in page]
    return pa.array(
        [
            " ".join(compress(texts[start:end], is_main[start:end]))
            for start, end in pairwise(offsets)
        ],
        pa.string(),
    )


def _page_offsets(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    return sizes_to_offsets(np.array([len(page) for page in pages]))


def _derive_weak_labels(page: Sequence[Block]) -> list[bool]:
    """Label blocks inside content markup and outside boilerplate as main text. An ``h1`` counts even in a header.

    If any positive block is ambiguous or is a comment, return no labels, which excludes the page from training.
    """
    markup = [(block.element.path_bits, block.element.tag) for block in page]
    labels = [
        bool(bits & CONTENT and (tag == "h1" or not bits & FURNITURE))
        for bits, tag in markup
    ]
    is_ambiguous = (
        bits & DOUBTFUL or is_comment
        for (bits, _), is_comment in zip(markup, flag_comment_blocks(page), strict=True)
    )
    return [] if any(compress(is_ambiguous, labels)) else labels
