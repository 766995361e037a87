"""Tests for SpotSigs fingerprint properties, and fingerprint matching against brute-force Jaccard similarity."""

from fractions import Fraction

import pyarrow as pa
import pytest

from ledgerloom.llm import spot_signatures
from ledgerloom.llm.spot_signatures import (
    SpotSigs,
    cluster_by_fingerprint,
    jaccard_similarity,
    with_fingerprint,
)
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    prose,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.llm.pairs import brute_force_clusters
from tests.support import assert_same_rows, records


def fingerprint(text: str | None, scheme: SpotSigs = SpotSigs()) -> set[int]:
    return set(scheme.signatures(pa.array([text or ""]))[0].as_py())


def test_signature_combines_antecedent_with_following_content_words():
    scheme = SpotSigs(chain_length=2)
    assert fingerprint("the cat sat on a warm mat", scheme) == (
        fingerprint("the cat sat", scheme)
        | fingerprint("on warm mat", scheme)
        | fingerprint("a warm mat", scheme)
    )
    assert fingerprint("The cat, sat!", scheme) == fingerprint(
        "the cat sat down", scheme
    )
    assert fingerprint("the cat sat", scheme).isdisjoint(
        fingerprint("the sat cat a cat sat", scheme)
    )
    strided_scheme = SpotSigs(chain_length=2, spot_distance=2)
    assert fingerprint("the cat sat down", strided_scheme) == fingerprint(
        "the cat lay down", strided_scheme
    )


def test_fingerprint_is_robust_to_boilerplate_and_missing_stop_words():
    article = prose(200, 1)
    assert (
        len(
            fingerprint(f"Home News Sport Weather Login {article}")
            ^ fingerprint(article)
        )
        <= 2
    )
    content_only_text = " ".join(f"word{i}" for i in range(300))
    assert (
        len(
            fingerprint(content_only_text)
            & fingerprint(replace_random_words(content_only_text, 5, 0))
        )
        > 0.8 * len(fingerprint(content_only_text))
        > 50
    )


@pytest.mark.parametrize("floor", [0.05, 0.5, 1])
def test_pruning_preserves_similarities_at_or_above_threshold(spark, floor):
    pairs = [
        (set(range(a)), set(range(a // 9, b)))
        for a in range(1, 45)
        for b in range(0, 120, 2)
    ]
    rows = [*(map(sorted, pair) for pair in pairs), ([], []), (None, [])]
    df = create_small_dataframe(spark, "x array<long>, y array<long>", rows)
    exact_similarities = [len(x & y) / len(x | y) for x, y in pairs]
    expected = [value * (value >= floor) for value in exact_similarities] + [1, 0]
    assert [
        row[0] for row in df.select(jaccard_similarity("x", "y", floor)).collect()
    ] == pytest.approx(expected)


def test_batched_fingerprints_match_per_document_results_on_edge_cases(
    spark, odd_corpus, empty_corpus
):
    docs = with_conflicting_columns(
        read_corpus_table(spark, odd_corpus, "documents"), "fingerprint"
    )
    rows = records(with_fingerprint(docs))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert (
            row["fingerprint"] == sorted(fingerprint(row["text"]))
            and row["dotted.name"] == "mine"
        )
        assert bool(row["fingerprint"]) == bool(split_words(row["text"]))
    assert not records(
        with_fingerprint(read_corpus_table(spark, empty_corpus, "documents"))
    )


def test_clusters_from_pruned_index_match_brute_force(spark):
    texts = [
        replace_random_words(prose(60 + 9 * (seed % 7), seed % 12), seed % 9, seed)
        for seed in range(120)
    ] + [None, "", ""]
    expected = brute_force_clusters(
        list(enumerate(map(fingerprint, texts))), Fraction("0.7")
    )
    assert 15 < len({component for *_, component in expected}) < 110
    assert_same_rows(
        cluster_by_fingerprint(make_documents_df(spark, texts), 0.7), expected
    )


def test_clusters_edge_case_documents_with_conflicting_columns(
    spark, odd_corpus, empty_corpus
):
    docs = with_conflicting_columns(
        read_corpus_table(spark, odd_corpus, "documents"),
        "elements",
        "size",
        "component_id",
    )
    signature_sets = [
        (row["doc_id"], set(row["fingerprint"]))
        for row in records(with_fingerprint(docs))
    ]
    assert_same_rows(
        cluster_by_fingerprint(docs),
        brute_force_clusters(signature_sets, Fraction("0.8")),
    )
    assert cluster_by_fingerprint(
        read_corpus_table(spark, empty_corpus, "documents")
    ).isEmpty()


def test_shared_boilerplate_does_not_generate_candidate_pairs(spark, monkeypatch):
    texts = [
        " ".join([prose(60, 0), *(f"the topic{n}x{i}" for i in range(30))])
        for n in range(80)
    ]
    candidate_ids = set()
    original_join_few = spot_signatures.join_few

    def spy_join_few(signature_sets, ids, *args):
        candidate_ids.update(row.doc_id for row in ids.collect())
        return original_join_few(signature_sets, ids, *args)

    monkeypatch.setattr(spot_signatures, "join_few", spy_join_few)
    clusters = cluster_by_fingerprint(
        make_documents_df(spark, [*texts, f"{texts[0]} more"])
    )
    assert_same_rows(
        clusters.where("doc_id != component_id").select("doc_id", "component_id"),
        [(80, 0)],
    )
    assert candidate_ids == {0, 80}
