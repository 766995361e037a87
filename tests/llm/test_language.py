"""Tests for language identification on held-out documents, saturated filters and edge-case texts."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.language import train_language_filters, with_language
from ledgerloom.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, table_rows


def make_random_text(letters: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=6)) for _ in range(n_words))


def train_filters(spark, rows: list[tuple], **options):
    return train_language_filters(
        create_small_dataframe(spark, "lang string, text string", rows), **options
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in table_rows(sample_dir, "documents")
    }
    rows = records(queries.languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    filters = train_filters(
        spark,
        [
            ("rich", make_random_text("abcdefg", 3000)),
            ("poor", make_random_text("xy", 200)),
        ],
        slot_bits=12,
    )
    unseen_hashes = (
        np.random.default_rng(0).integers(2**63, size=50_000).astype(np.uint64)
    )
    assert filters.false_positive_rates[0] > 0.6
    assert (filters.masks(unseen_hashes)[:, 0] & 1).mean() == pytest.approx(
        filters.false_positive_rates[0], abs=0.02
    )
    greek = make_random_text("αβγδεζηθικλμνξοπρστυφχψω", 700)
    cyrillic = make_random_text("абвгдежзиклмнопрстуф", 900)
    partly_known, unknown = filters.predict(
        pa.array([f"{make_random_text('xy', 300, 1)} {greek}", cyrillic])
    ).to_pylist()
    assert partly_known == {"lang_pred": "poor", "score": pytest.approx(0.3, abs=0.02)}
    assert unknown["score"] < 0.2


def test_supports_more_than_eight_languages(spark):
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 5 * n + offset) for offset in range(5))
        for n in range(19)
    }
    filters = train_filters(
        spark,
        [(lang, make_random_text(letters, 300)) for lang, letters in alphabets.items()],
        slot_bits=16,
    )
    predicted = filters.predict(
        pa.array([make_random_text(letters, 5, 1) for letters in alphabets.values()])
    )
    assert predicted.field("lang_pred").to_pylist() == list(alphabets)


def test_300_languages_fit_within_model_size_budget(spark):
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 3 * n + offset) for offset in range(3))
        for n in range(300)
    }
    filters = train_filters(
        spark,
        [(lang, make_random_text(letters, 40)) for lang, letters in alphabets.items()],
        model_bytes=2**20,
    )
    assert 2**19 < filters.slots.nbytes <= 2**20
    predicted = filters.predict(
        pa.array([make_random_text(letters, 5, 1) for letters in alphabets.values()])
    )
    assert predicted.field("lang_pred").to_pylist() == list(alphabets)


def test_scores_match_exact_ngram_sets(spark):
    def extract_ngrams(text: str) -> list[str]:
        words = [f" {word} " for word in text.split()]
        ngrams = [
            word[i : i + n]
            for word in words
            for n in (1, 2, 3, 4)
            for i in range(len(word) - n + 1)
        ]
        return [ngram for ngram in ngrams if ngram.strip()]

    texts = {
        "one": make_random_text("abcdef", 80),
        "two": make_random_text("defghi", 60),
    }
    freqs = {lang: Counter(extract_ngrams(text)) for lang, text in texts.items()}
    freqs = {
        lang: Counter({ngram: n / counts.total() for ngram, n in counts.items()})
        for lang, counts in freqs.items()
    }
    max_freqs = freqs["one"] | freqs["two"]
    ngram_sets = {
        lang: {
            ngram for ngram in lang_freqs if lang_freqs[ngram] >= max_freqs[ngram] / 4
        }
        for lang, lang_freqs in freqs.items()
    }
    test_texts = [
        make_random_text(letters, 30, 1)
        for letters in ("abc", "cdef", "defg", "ghixyz")
    ]
    hit_rates = [
        {
            lang: np.mean([ngram in ngram_sets[lang] for ngram in extract_ngrams(text)])
            for lang in ngram_sets
        }
        for text in test_texts
    ]
    expected = [
        {
            "lang_pred": max(rates, key=rates.get),
            "score": pytest.approx(max(rates.values())),
        }
        for rates in hit_rates
    ]
    assert (
        train_filters(spark, list(texts.items()))
        .predict(pa.array(test_texts))
        .to_pylist()
        == expected
    )


def test_handles_ties_unknown_scripts_and_texts_without_letters(spark):
    filters = train_filters(
        spark,
        [*((lang, "same words") for lang in "azz"), ("digits", "12"), (None, "x")],
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, ["SAME words", "漢字", "1 + 1", "\u0301", "", None]),
        "score",
        "lang_pred",
    )
    predicted = (
        with_language(docs, filters)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert filters.languages == ("z", "a")
    assert list(map(tuple, predicted)) == [("z", 1), ("z", 0), *[("und", 0)] * 4]
    assert_same_rows(
        with_language(docs, train_filters(spark, []))
        .select("lang_pred", "salt")
        .distinct(),
        [("und", "mine")],
    )


def test_handles_edge_case_documents(spark, odd_corpus, empty_corpus):
    expected = [
        (doc_id, "en" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    predicted = queries.languages(spark, odd_corpus).where("score BETWEEN 0 AND 1")
    assert_same_rows(predicted.select("doc_id", "lang_pred"), expected)
    assert queries.languages(spark, empty_corpus).isEmpty()
