"""Tests for PII detection against naive regexes and injected examples. All names, numbers and keys are synthetic."""

import hashlib
import re
import time
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.personal_data import SpanModel, candidates, redact, train_span_model
from ledgerloom.llm.personal_spans import KINDS, LABELERS, TRAITS
from ledgerloom.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    prose,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, table_rows

NAIVE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "é",
    "🙂",
    "@",
    "b.c",
    ".",
    "+",
    "_",
    "-",
    " ",
    "(",
    "1",
    "0.",
    "256",
    "1.2.",
    "4111 1111",
    "11111111",
]


def is_valid(kind: str, matched_text: str) -> bool:
    digits = [int(char) for char in matched_text if char.isdigit()]
    luhn = sum(digits[::-2]) + sum(
        (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in matched_text.split("."))
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def naive_spans(text: str) -> list[str]:
    matches = (
        (kind, match)
        for kind, pattern in NAIVE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in matches
        if is_valid(kind, match[0])
    ]


def detect_personal_data(model: SpanModel, text: str) -> list[tuple[str, str]]:
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in model.spans(pa.array([text]))[0].as_py()
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> SpanModel:
    return train_span_model(read_corpus_table(spark, sample_dir, "documents"))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=18).map("".join))
def test_rule_based_spans_match_naive_patterns(model, text):
    spans = [
        span
        for span in model.spans(pa.array([text]))[0].as_py()
        if span["kind"] in NAIVE_PATTERNS
    ]
    assert ["{kind}:{start}:{end}".format(**span) for span in spans] == naive_spans(
        text
    )


@pytest.mark.parametrize(
    ("before", "span", "kind"),
    [
        ("paid with ", "4111 1111 1111 1111", "card"),
        ("paid with ", "9807915762804491", "account"),
        ("my account no. ", "123456789012", "account"),
        ("send it to ", "GB82 WEST 1234 5698 7654 32", "iban"),
        ("ring ", "(202) 555-0143", "local_phone"),
        ("or ", "+1 (202) 555-0143", "phone"),
        ("filed as ", "078-05-1120", "national_id"),
        ("seen from ", "2001:db8::8a2e:370:7334", "ipv6"),
        ('token = "', "04dbebab91ab85687d33eeaaf9ac699e1188f962", "secret"),
        ("password: ", "hunter2hunter2", "secret"),
        ("ask ", "kim [at] example [dot] org", "spelled_email"),
        ("was born on ", "1984-03-07", "birth_date"),
        ("moved to ", "12 Example Tree Road", None),
        ("moved to ", "12 Elm Tree Road", "address"),
        ("we met ", "Maria Okafor", "name"),
        ("we met Dr. ", "Tendai Okafor", "name"),
        ("we met ", "Brown University", None),
        ("we met ", "Dow Jones", None),
        ("we met ", "Taylor Series", None),
        ("order number ", "9807915762804491", None),
        ("the time was ", "1700000000000", None),
        ("commit: ", "04dbebab91ab85687d33eeaaf9ac699e1188f962", None),
        ("api_key = ", "your_key_here", None),
        ("published on ", "1984-03-07", None),
        ("under the GNU General ", "Public License", None),
        ("send it to ", "GB83 WEST 1234 5698 7654 32", None),
    ],
)
def test_detects_injected_pii_and_ignores_lookalikes(model, before, span, kind):
    assert detect_personal_data(model, f"So {before}{span} then.") == [
        (kind, span)
    ] * bool(kind)


def test_context_cue_applies_to_every_name_in_list(model):
    detected = detect_personal_data(
        model, "Report by Olivia Okafor and Kenji Watanabe, with Priya Sharma."
    )
    assert [span for _, span in detected] == [
        "Olivia Okafor",
        "Kenji Watanabe",
        "Priya Sharma",
    ]


def test_classifier_outperforms_majority_vote_on_unseen_names(spark):
    def make_example(seed: int) -> tuple[str, bool]:
        """Return a labeled sentence naming a person (even seeds) or a company. Some of each use a known first name."""
        rng, is_person = Random(seed), seed % 2 == 0
        first, last = (
            "".join(rng.choices("aeioubdgklmnrst", k=6)).title() for _ in range(2)
        )
        if rng.random() < (0.4 if is_person else 0.15):
            first = rng.choice(["Maria", "John", "Sophie", "Peter"])
        if not is_person and rng.random() < 0.5:
            last = rng.choice(["Bank", "Group", "Company"])
        templates = [
            "says {}, who",
            "asked {} about",
            "when {} smiled",
            "her friend {} told",
        ]
        if not is_person:
            templates = [
                "shares of {} fell",
                "acquired {} for",
                "when {} merged",
                "its rival {} sells",
            ]
        return (
            f"{prose(8, seed)} {rng.choice(templates).format(f'{first} {last}')} {prose(8, -seed)}",
            is_person,
        )

    def compute_precision_recall(predicted: np.ndarray) -> np.ndarray:
        return (predicted & true_labels).sum() / np.array(
            [predicted.sum(), sum(true_labels)]
        )

    trained_model = train_span_model(
        make_documents_df(spark, [make_example(seed)[0] for seed in range(2000)])
    )
    texts, true_labels = zip(*map(make_example, range(2000, 3000)), strict=True)
    votes = candidates(pa.array(texts))[1][:, 1 : 1 + len(LABELERS)] - 1
    model_metrics = compute_precision_recall(
        trained_model.spans(pa.array(texts)).value_lengths().to_numpy() > 0
    )
    assert (model_metrics > 0.95).all() and (
        model_metrics > compute_precision_recall(votes.sum(axis=1) > 0) + 0.1
    ).all()


def test_expectation_maximisation_recovers_labeler_reliabilities():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.65])
    true_labels = np.where(rng.random((20_000, 1)) < 0.25, 1, -1)
    shape = (len(true_labels), len(LABELERS))
    votes = np.where(rng.random(shape) < reliabilities, true_labels, -true_labels) * (
        rng.random(shape) < 0.7
    )
    features = rng.random((len(true_labels), len(TRAITS))) < 0.5 + 0.4 * true_labels * (
        np.arange(len(TRAITS)) == 0
    )
    evidence = np.column_stack(
        [np.full(len(true_labels), len(KINDS) - 1), votes + 1, features]
    )
    model = SpanModel.fit(*np.unique(evidence, axis=0, return_counts=True))
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.weights.argmax() == len(KINDS)
    is_personal = true_labels[:, 0] > 0
    assert np.mean((model.labels(evidence) > 0.5) == is_personal) > np.mean(
        (votes.sum(1) > 0) == is_personal
    )


@pytest.mark.parametrize("filler", ["a", "1", "1 ", "a.", "Aa", "= "])
def test_scans_long_repetitive_input_in_linear_time(model, filler):
    start_time = time.process_time()
    detected = detect_personal_data(
        model,
        f"{filler * 300_000}, [at] Elm Road x@example.org 10.0.0.1 a:: 1.2.3."
        + "0" * 5000,
    )
    assert [kind for kind, _ in detected] == ["email", "ip", "ip"]
    assert time.process_time() - start_time < 20


def test_report_includes_naive_spans_and_has_none_for_clean_documents(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample_dir, "documents")}
    for row in records(queries.personal_data_report(spark, sample_dir)):
        expected = naive_spans(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(expected))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in NAIVE_PATTERNS
        )
        assert bool(row["spans"]) == bool(
            expected or re.search(r'\d{16}|= "\w{40}"', texts[row["doc_id"]])
        )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    texts = ["🙂 mail a@10.0.0.1.example.org or +44 20 7946 0958.", "clean", "", None]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "spans")
    redacted = redact(docs, model).orderBy("doc_id")
    assert redacted.columns == docs.columns
    assert [row["text"] for row in records(redacted)] == [
        "🙂 mail [EMAIL] or [PHONE].",
        *texts[1:],
    ]


def test_handles_edge_case_documents(spark, odd_corpus, empty_corpus):
    empty_report = (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert_same_rows(
        queries.personal_data_report(spark, odd_corpus),
        [(row[0], *empty_report) for row in EDGE_CASE_DOCUMENTS],
    )
    assert queries.personal_data_report(spark, empty_corpus).isEmpty()
